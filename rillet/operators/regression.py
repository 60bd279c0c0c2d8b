"""Online least-squares regression trained batch by batch.

The model is a weight vector without intercept, started at zero.  For a
batch of ``n`` examples let ``G = XᵀX/n`` and ``h = Xᵀy/n``; gradient descent
runs ``w ← w − (step/√t)(G·w − h)`` for ``t = 1..iterations`` and stops from
``t = 2`` once the change has norm below ``tol·max(‖w‖, 1)``.  The next batch
continues from the result.

Spark does all the work that grows with the data: one hash aggregate per
batch computes ``n``, ``XᵀX`` and ``Xᵀy`` (combined map-side), and a join of
the final weights back to the examples scores them.  Only the recurrence
itself – one small row per batch, in time order – is folded sequentially,
because each batch starts from the previous batch's weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import ship_library


class DivergenceError(RuntimeError):
    """Raised when a batch's updates increase its loss or leave finite numbers."""


def batch_moments(examples: DataFrame, dim: int, batch: str = "batch_start",
                  features: str = "features", label: str = "label") -> DataFrame:
    """Per batch: ``n``, the upper triangle of ``XᵀX``, ``Xᵀy`` and ``yᵀy``."""
    x = [F.get(F.col(features), i) for i in range(dim)]
    y = F.col(label)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(dim) for j in range(i, dim)]
    aggs += [F.sum(x[i] * y).alias(f"xy_{i}") for i in range(dim)]
    aggs.append(F.sum(y * y).alias("yy"))
    return examples.groupBy(batch).agg(*aggs)


def descend(w: list[float], gram: np.ndarray, target: np.ndarray, step: float,
            iterations: int, tol: float) -> tuple[list[float], int]:
    """Run the gradient-descent recurrence on one batch; returns (weights, last t)."""
    dim = len(w)
    rates = [step / math.sqrt(t) for t in range(1, iterations + 1)]
    if dim == 2:
        g00, g01, g11 = float(gram[0, 0]), float(gram[0, 1]), float(gram[1, 1])
        h0, h1 = float(target[0]), float(target[1])
        w0, w1 = w
        t = 0
        for t in range(1, iterations + 1):
            eta = rates[t - 1]
            d0 = eta * (g00 * w0 + g01 * w1 - h0)
            d1 = eta * (g01 * w0 + g11 * w1 - h1)
            w0 -= d0
            w1 -= d1
            if t > 1 and math.sqrt(d0 * d0 + d1 * d1) < tol * max(math.sqrt(w0 * w0 + w1 * w1), 1.0):
                break
        return [w0, w1], t
    cur = np.asarray(w, dtype=float)
    t = 0
    for t in range(1, iterations + 1):
        delta = rates[t - 1] * (gram @ cur - target)
        cur = cur - delta
        if t > 1 and np.linalg.norm(delta) < tol * max(np.linalg.norm(cur), 1.0):
            break
    return cur.tolist(), t


def _loss(w: Sequence[float], gram: np.ndarray, target: np.ndarray, yy: float) -> float:
    """Mean squared error of ``w`` from the batch moments: wᵀGw − 2wᵀh + yᵀy/n."""
    if len(w) == 2:
        w0, w1 = w
        quad = gram[0, 0] * w0 * w0 + 2.0 * gram[0, 1] * w0 * w1 + gram[1, 1] * w1 * w1
        return float(quad - 2.0 * (w0 * target[0] + w1 * target[1]) + yy)
    v = np.asarray(w, dtype=float)
    return float(v @ gram @ v - 2.0 * v @ target + yy)


def _descend2(w0: float, w1: float, g00: float, g01: float, g11: float, h0: float, h1: float,
              rates: list[float], tol: float) -> tuple[float, float, int]:
    """The recurrence for two features in plain floats."""
    t = 0
    for t, eta in enumerate(rates, start=1):
        d0 = eta * (g00 * w0 + g01 * w1 - h0)
        d1 = eta * (g01 * w0 + g11 * w1 - h1)
        w0 -= d0
        w1 -= d1
        if t > 1 and math.sqrt(d0 * d0 + d1 * d1) < tol * max(math.sqrt(w0 * w0 + w1 * w1), 1.0):
            break
    return w0, w1, t


def _loss2(w0: float, w1: float, g00: float, g01: float, g11: float, h0: float, h1: float,
           yy: float) -> float:
    return (g00 * w0 * w0 + 2.0 * g01 * w0 * w1 + g11 * w1 * w1
            - 2.0 * (w0 * h0 + w1 * h1) + yy)


def fold_batches(moments: Iterator[pd.DataFrame], dim: int, initial: Sequence[float],
                 step: float, iterations: int, tol: float, check_divergence: bool,
                 stop_on_divergence: bool, batch: str = "batch_start") -> Iterator[pd.DataFrame]:
    """Fold per-batch moments in batch order into the weights after each batch."""
    w = [float(v) for v in initial]
    done = False
    pairs = [(i, j) for i in range(dim) for j in range(i, dim)]
    rates = [step / math.sqrt(t) for t in range(1, iterations + 1)]
    columns = [batch, "n", "iterations", "weights", "loss_before", "loss_after", "diverged"]
    for pdf in moments:
        rows = []
        keys = pdf[batch].tolist()
        counts = pdf["n"].tolist()
        xx = {p: pdf[f"xx_{p[0]}_{p[1]}"].tolist() for p in pairs}
        xy = [pdf[f"xy_{i}"].tolist() for i in range(dim)]
        yys = pdf["yy"].tolist()
        for r in range(len(keys)):
            if done:
                break
            n = float(counts[r])
            yy = yys[r] / n
            if dim == 2:
                g = (xx[(0, 0)][r] / n, xx[(0, 1)][r] / n, xx[(1, 1)][r] / n)
                h = (xy[0][r] / n, xy[1][r] / n)
                before = _loss2(w[0], w[1], *g, *h, yy)
                n0, n1, t = _descend2(w[0], w[1], *g, *h, rates, tol)
                new_w = [n0, n1]
                after = _loss2(n0, n1, *g, *h, yy)
            else:
                gram = np.empty((dim, dim))
                for i, j in pairs:
                    gram[i, j] = gram[j, i] = xx[(i, j)][r] / n
                target = np.array([xy[i][r] / n for i in range(dim)])
                before = _loss(w, gram, target, yy)
                new_w, t = descend(w, gram, target, step, iterations, tol)
                after = _loss(new_w, gram, target, yy)
            diverged = bool(not all(math.isfinite(v) for v in new_w)
                            or not math.isfinite(after)
                            or after > before * (1 + 1e-6) + 1e-9 * yy)
            if diverged and check_divergence and not stop_on_divergence:
                raise DivergenceError(
                    f"batch {pd.Timestamp(keys[r], unit='us')} UTC: loss rose from {before:.6g} to {after:.6g}; "
                    "scale the features or lower the step")
            rows.append((keys[r], int(counts[r]), t, None if diverged and stop_on_divergence else new_w, before,
                         after, diverged))
            if diverged and stop_on_divergence:
                done = True
            else:
                w = new_w
        if rows:
            yield pd.DataFrame(rows, columns=columns)


def train_online(examples: DataFrame, dim: int, batch: str = "batch_start",
                 initial: Sequence[float] | None = None, step: float = 0.1,
                 iterations: int = 50, tol: float = 1e-3, check_divergence: bool = False,
                 stop_on_divergence: bool = False) -> DataFrame:
    """Weights after every batch: ``batch, n, iterations, weights, loss_before, loss_after, diverged``.

    ``examples`` has ``label`` and ``features`` (``dim`` doubles) and the batch
    column.  Training goes on whatever the loss does.  With ``check_divergence`` a
    batch whose loss rises, by more than rounding at the size of its labels, raises
    :class:`DivergenceError`; with ``stop_on_divergence`` the model history
    instead ends at the first such batch, which is reported and not applied.
    """
    ship_library(examples.sparkSession)
    initial = list(initial) if initial is not None else [0.0] * dim
    moments = batch_moments(examples, dim, batch)
    # Python sees batch times as integers, so the session time zone cannot move them.
    ordered = (moments.withColumn(batch, F.unix_micros(batch)).repartition(1)
               .sortWithinPartitions(batch))
    schema = (f"{batch} bigint, n bigint, iterations int, weights array<double>, "
              "loss_before double, loss_after double, diverged boolean")

    def fold(it):
        return fold_batches(it, dim, initial, step, iterations, tol, check_divergence,
                            stop_on_divergence, batch)

    return ordered.mapInPandas(fold, schema).withColumn(batch, F.timestamp_micros(batch))


def predict(weights: str = "weights", features: str = "features") -> F.Column:
    """``w·x`` as a column expression."""
    return F.aggregate(F.zip_with(F.col(features), F.col(weights), lambda a, b: a * b),
                       F.lit(0.0), lambda acc, v: acc + v)


def score(examples: DataFrame, history: DataFrame, batch: str = "batch_start") -> DataFrame:
    """Each example with ``prediction`` from the weights after its own batch.

    Spark broadcasts ``history`` (one row per batch) where it is measured to be small.
    """
    model = history.select(batch, "weights")
    joined = examples.join(model, on=batch)
    return joined.withColumn("prediction", predict()).drop("weights")


def batch_errors(scored: DataFrame, batch: str = "batch_start") -> DataFrame:
    """``mse`` and ``sse`` of ``(label − prediction)²`` per batch."""
    sq = F.pow(F.col("label") - F.col("prediction"), 2)
    return scored.groupBy(batch).agg(F.avg(sq).alias("mse"), F.sum(sq).alias("sse"))
