"""Streaming k-means: nearest-centre assignment and per-batch centre updates.

Assignment is a column expression: the squared distance to every centre in
an array, and the index of its first minimum, so ties go to the lowest
index.  Centres travel with the rows as a literal (fixed centres) or as one
array column joined by model version, never by a cross join.

The update rule per batch, in batch order:

1. assign the batch's points to the current centres;
2. multiply every cluster weight by ``decay``;
3. a cluster with ``m`` points summing to ``s``: ``c ← (w·c + s)/(w + m)``,
   ``w ← w + m``;
4. if the smallest weight is below ``1e-8`` times the largest, the heaviest
   cluster splits into the lightest one's slot: both get the mean of the two
   weights, the centres become ``x + p`` and ``x − p`` with
   ``p = 1e-14·max(|x|, 1)`` per coordinate.

Each batch needs the centres left by the one before, but only the per-cluster
counts and sums of its points.  So training guesses the centres that every
batch starts from, and lets Spark assign and sum all points under that guess.
A guess need not be exact: few points lie so near the border of two clusters that
a slightly different centre would win them.  They are not summed.

Without decay, the centres after a run of batches are running sums over running
counts.  So one task only folds the batches with points near a border, which it assigns itself,
and the totals of the runs between them.  This gives the model before every run, and the
models inside the runs are then running sums that Spark works out run by run.

All batches before the first one whose centres are farther from the guess than
allowed, or that splits a cluster inside a run, are settled, at least one more in
every pass, and the next pass starts after them with the new models as its
guess.  The models are the ones that batch-by-batch training gives.
One task sees about ``BORDER_POINTS`` points and the runs between them, however
many points and batches there are.  With a decay, it sees the sums of every batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.neighbours import nearest_reference
from rillet.session import checkpoint_root, ship_library

SPLIT_RATIO = 1e-8
SPLIT_OFFSET = 1e-14
# Points that the first guess is trained on. It decides the number of passes, not the result.
FIRST_GUESS_POINTS = 20_000
# About so many points near a border are left to the fold. It decides the number of passes, not the result.
BORDER_POINTS = 100_000
# Batches that are folded at once. It decides the time, not the result.
RUN_BATCHES = 1_000
# A guess is interpolated from so many of the first models, and again in every doubling of their number. It decides the number of passes, not the result.
GUESS_MODELS = 5_000
# Sorts before every batch.
BEFORE_ALL = -2**63
# Centres this close, relative to their size, differ by the order of summation only.
SAME_CENTER = 1e-9
# Small clusters that stand for all points while the number of clusters is chosen.
SUMMARY_CENTERS = 256


def random_centers(spark: SparkSession, k: int, dim: int, seed: int = 0) -> DataFrame:
    """``k`` centres of standard-normal coordinates: ``cluster, center``.

    Drawn on one partition in order, so a seed gives the same centres as
    MLlib's random initialisation with that seed.
    """
    draws = spark.range(0, k * dim, 1, 1).select("id", F.randn(seed).alias("v"))
    grouped = draws.groupBy((F.col("id") / dim).cast("int").alias("cluster")).agg(
        F.array_sort(F.collect_list(F.struct("id", "v"))).alias("cells"))
    return grouped.select("cluster", F.transform("cells", lambda c: c["v"]).alias("center"))


def squared_distances(features: Column, centers: Column) -> Column:
    """Array of squared Euclidean distances from the point to every centre."""
    return F.transform(centers, lambda c: F.aggregate(
        F.zip_with(features, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
        lambda acc, v: acc + v))


def nearest(features: Column, centers: Column) -> Column:
    """0-based index of the nearest centre; ties go to the lowest index."""
    d = squared_distances(features, centers)
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def literal_centers(centers: Sequence[Sequence[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])


def assign_clusters(points: DataFrame, centers: Sequence[Sequence[float]] | Column,
                    features: str = "features", name: str = "cluster") -> DataFrame:
    """Add the index of the nearest centre."""
    cols = centers if isinstance(centers, Column) else literal_centers(centers)
    return points.withColumn(name, nearest(F.col(features), cols))


def assign_to_many(points: DataFrame, centers: DataFrame, features: str = "features", name: str = "cluster") -> DataFrame:
    """Add the nearest of very many centres, as :func:`assign_clusters` does, but skip those that are far away.

    ``centers`` has ``cluster`` and ``center``.
    """
    known = centers.select(F.col("cluster").alias(name), F.col("center").alias(features))
    return (nearest_reference(points, known, features).withColumn(name, F.col(f"nearest.{name}"))
            .drop("distance", "nearest"))


def move_centers(centers: np.ndarray, weights: np.ndarray, counts: np.ndarray, sums: np.ndarray,
                 decay: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Steps 2 to 4 of the update rule, from one batch's count and sum per cluster."""
    centers = centers.copy()
    weights = weights * decay
    touched = counts > 0
    grown = weights + counts
    centers[touched] = ((weights[touched, None] * centers[touched] + sums[touched])
                        / grown[touched, None])
    weights = grown
    heavy, light = int(weights.argmax()), int(weights.argmin())
    if weights[light] < SPLIT_RATIO * weights[heavy]:
        x = centers[heavy].copy()
        p = SPLIT_OFFSET * np.maximum(np.abs(x), 1.0)
        mean = (weights[heavy] + weights[light]) / 2.0
        weights[heavy] = weights[light] = mean
        centers[heavy] = x + p
        centers[light] = x - p
    return centers, weights


def _labels(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)


def update_model(centers: np.ndarray, weights: np.ndarray, points: np.ndarray,
                 decay: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """One batch of the update rule; returns new (centres, weights)."""
    label = _labels(points, centers)
    counts = np.bincount(label, minlength=len(centers)).astype(float)
    sums = np.zeros_like(centers)
    np.add.at(sums, label, points)
    return move_centers(centers, weights, counts, sums, decay)


def update_from_sums(centers: np.ndarray, weights: np.ndarray, rows: np.ndarray,
                     decay: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """One batch of the update rule, from rows of ``cluster, count, sums…``; equal points of cluster -1 are assigned here."""
    counts, sums = np.zeros(len(centers)), np.zeros_like(centers)
    cluster = rows[:, 0].astype(int)
    border = cluster < 0
    if border.any():
        cluster[border] = _labels(rows[border, 2:] / rows[border, 1:2], centers)
    np.add.at(counts, cluster, rows[:, 1])
    np.add.at(sums, cluster, rows[:, 2:])
    return move_centers(centers, weights, counts, sums, decay)


def whole_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frames sorted by their first column, cut anew so that rows with an equal value there stay together."""
    kept = None
    for frame in frames:
        if frame.empty:
            continue
        kept = frame if kept is None else pd.concat((kept, frame))
        last = int(np.searchsorted(kept.iloc[:, 0], kept.iloc[-1, 0]))
        if last:
            yield kept.iloc[:last]
            kept = kept.iloc[last:]
    if kept is not None:
        yield kept


def _run_of_batches(centers: np.ndarray, weights: np.ndarray, counts: np.ndarray,
                    sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The models after each batch of a run without decay, up to the first batch that splits a cluster."""
    grown = weights + np.cumsum(counts, axis=0)
    split = grown.min(axis=1) < SPLIT_RATIO * grown.max(axis=1)
    grown = grown[:int(split.argmax())] if split.any() else grown
    moved = (weights[:, None] * centers + np.cumsum(sums[:len(grown)], axis=0)) / grown[:, :, None]
    return np.where((grown > weights)[:, :, None], moved, centers), grown


def _assign_border(centers: np.ndarray, weights: np.ndarray, counts: np.ndarray, sums: np.ndarray,
                   batch: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counts and sums of a run of batches with ``rows`` of ``count, sums…`` added to the cluster nearest at their time.

    ``batch`` is the sorted place of each row in the run. Clusters must not split before the last of them.
    """
    had = weights + np.cumsum(np.vstack((np.zeros_like(counts[:1]), counts[:-1])), axis=0)
    total = weights[:, None] * centers + np.cumsum(np.concatenate((np.zeros_like(sums[:1]), sums[:-1])), axis=0)
    counts, sums = counts.copy(), sums.copy()
    more, further = np.zeros_like(weights), np.zeros_like(centers)
    points = rows[:, None, 1:] / rows[:, None, :1]
    starts = np.flatnonzero(np.r_[True, batch[1:] != batch[:-1]]) if len(batch) else batch
    for first, last in zip(starts.tolist(), [*starts[1:].tolist(), len(batch)]):
        at = batch[first]
        grown = (had[at] + more)[:, None]
        now = (total[at] + further) / grown if grown.all() else np.where(
            grown > 0, (total[at] + further) / np.where(grown > 0, grown, 1), centers)
        for i, label in enumerate(((points[first:last] - now) ** 2).sum(axis=2).argmin(axis=1).tolist(), first):
            for n, s in ((more, further), (counts[at], sums[at])):
                n[label] += rows[i, 0]
                s[label] += rows[i, 1:]
    return counts, sums


def _lists(values: np.ndarray) -> pa.Array:
    """An array of two or more dimensions as Arrow lists, nested where needed."""
    found = pa.array(values.ravel())
    for axis in range(values.ndim - 1, 0, -1):
        ends = np.arange(math.prod(values.shape[:axis]) + 1, dtype=np.int32) * np.int32(values.shape[axis])
        found = pa.ListArray.from_arrays(pa.array(ends), found)
    return found


def fold_batches(frames: Iterator[pd.DataFrame], centers: np.ndarray, weights: np.ndarray,
                 decay: float) -> Iterator[pa.RecordBatch]:
    """Apply the update rule per batch in order; yield the model before and after each.

    Frames hold ``batch, cluster, count, sums…`` as :func:`update_from_sums` takes them, sorted by batch.
    """
    k, dim = centers.shape
    for frame in whole_keys(frames):
        keys, rows = frame.iloc[:, 0].to_numpy(np.int64), frame.iloc[:, 1:].to_numpy(dtype=float)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        number = np.repeat(np.arange(len(starts)), ends - starts)
        cluster = rows[:, 0].astype(int)
        known = cluster >= 0
        counts, sums = np.zeros((len(starts), k)), np.zeros((len(starts), k, dim))
        np.add.at(counts, (number[known], cluster[known]), rows[known, 1])
        np.add.at(sums, (number[known], cluster[known]), rows[known, 2:])
        border, near = number[~known], rows[~known, 1:]
        first = centers, weights
        after, weight = np.empty_like(sums), np.empty_like(counts)
        at = 0
        while at < len(starts):
            if decay == 1:
                run = slice(at, at + RUN_BATCHES)
                part = slice(*np.searchsorted(border, (at, at + RUN_BATCHES)))
                moved, grown = _run_of_batches(centers, weights, *_assign_border(
                    centers, weights, counts[run], sums[run], border[part] - at, near[part]))
                after[at:at + len(grown)], weight[at:at + len(grown)] = moved, grown
                at += len(grown)
                if len(grown):
                    centers, weights = moved[-1], grown[-1]
                    continue
            centers, weights = update_from_sums(centers, weights, rows[starts[at]:ends[at]], decay)
            after[at], weight[at] = centers, weights
            at += 1
        before, had = np.concatenate((first[0][None], after[:-1])), np.concatenate((first[1][None], weight[:-1]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[starts]), _lists(after), _lists(weight), _lists(before), _lists(had)],
            names=["batch", "centers", "weights", "before", "weights_before"])


class Guess:
    """Centres at any time from the batch ``first`` on, between those of a few models."""

    def __init__(self, models: DataFrame, first: int, centers: np.ndarray):
        """``models`` has ``batch, centers``; those before ``first``, which starts from ``centers``, are not used."""
        later = models.where(F.col("batch") > first).select("batch", "centers")
        # Centres move less and less, so later models may lie farther apart.
        i = F.row_number().over(Window.orderBy("batch"))
        step = F.pow(F.lit(2), F.floor(F.log2(F.greatest(F.col("i") / GUESS_MODELS, F.lit(1.0))))).cast("long")
        later = later.withColumn("i", i).where(F.col("i") % step == 0).drop("i")
        few = later.toPandas().sort_values("batch")
        self.shape = centers.shape
        self.times = np.r_[first, few["batch"].to_numpy(np.int64)]
        self.centers = np.array([centers, *map(np.stack, few["centers"])]).reshape(len(self.times), -1)

    def at(self, batches: np.ndarray) -> np.ndarray:
        found = [np.interp(batches, self.times, values) for values in self.centers.T]
        return np.stack(found, axis=1).reshape(-1, *self.shape)


def _place(points: pd.DataFrame, guess: Guess) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest guessed centre of ``batch, x…``, the distance to the second, and how much farther that is."""
    square = ((points.iloc[:, 1:].to_numpy(float)[:, None, :] - guess.at(points.iloc[:, 0].to_numpy())) ** 2).sum(axis=2)
    if square.shape[1] == 1:
        return np.zeros(len(points), int), np.zeros(len(points)), np.full(len(points), np.finfo(float).max)
    two = np.sqrt(np.partition(square, 1, axis=1)[:, :2])
    return square.argmin(axis=1), two[:, 1], two[:, 1] - two[:, 0]


def _cluster_sums(points: DataFrame, guess: Guess, border_points: int) -> tuple[DataFrame, float]:
    """Count and sums of each batch's points per cluster, under the guessed centres, and how far these may be off.

    Points that could change their cluster within that distance are in cluster -1, a row for each different one.
    """
    xs = points.columns[1:]

    def gaps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"gap": _place(frame, guess)[2]})

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            label, far, more = _place(frame, guess)
            # Room for rounding; a gap that is not a number counts as near.
            clear = (more > gap + SAME_CENTER * np.maximum(far, 1.0)) & (more < math.inf) | (guess.shape[0] == 1)
            frame.insert(1, "cluster", np.where(clear, label, -1))
            yield frame

    n = max(points.count(), 1)
    gap = points.mapInPandas(gaps, "gap double").agg(
        F.percentile_approx("gap", min(1.0, border_points / n), 10_000)).first()[0] or 0.0
    placed = points.mapInPandas(place, ", ".join(["batch bigint", "cluster int", *[f"{x} double" for x in xs]]))
    rows = placed.groupBy("batch", "cluster", F.when(F.col("cluster") < 0, F.array(*xs)).alias("point")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(x).alias(x) for x in xs])
    # Both distances change by no more than their centre moves.
    return rows.drop("point"), gap / (2 * math.sqrt(len(xs))) if math.isfinite(gap) else 0.0


def mark_runs(frames: Iterator[pd.DataFrame], first: int, decay: float) -> Iterator[pd.DataFrame]:
    """Add ``run``, the last batch of the run that a batch is in, to rows of ``batch, cluster…`` sorted by batch.

    The first batch of all, those with points to assign and, with a decay, all others are runs of their own.
    """
    for frame in whole_keys(frames):
        batch, row = np.unique(frame["batch"].to_numpy(), return_inverse=True)
        alone = (batch == first) | (decay != 1)
        alone[row[frame["cluster"].to_numpy() < 0]] = True
        ends = np.flatnonzero(alone | np.r_[alone[1:], True])
        yield frame.assign(run=batch[ends[np.searchsorted(ends, row)]])


def models_in_runs(frames: Iterator[pd.DataFrame], guess: Guess, allowed: float) -> Iterator[pa.RecordBatch]:
    """The models after all batches of each run but its last, and which batches are ``wrong``.

    Frames hold ``run, batch, cluster, count, values…`` sorted by run and batch: first the weights and
    centres before the run, in batch ``BEFORE_ALL``, then the sums of its batches but the last.
    A batch is wrong if it starts from centres with a coordinate farther from the guess than ``allowed``,
    or if it splits a cluster.
    """
    for frame in whole_keys(frames):
        keys, rows = frame.iloc[:, :2].to_numpy(np.int64), frame.iloc[:, 2:].to_numpy(float)
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        number = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(keys)]))
        run, batch = keys[starts].T
        counts, sums = np.zeros((len(starts), guess.shape[0])), np.zeros((len(starts), *guess.shape))
        np.add.at(counts, (number, rows[:, 0].astype(int)), rows[:, 1])
        np.add.at(sums, (number, rows[:, 0].astype(int)), rows[:, 2:])
        opens = batch == BEFORE_ALL
        start = np.flatnonzero(opens)[np.cumsum(opens) - 1]
        had, centers = counts[start], sums[start]
        counts[opens], sums[opens] = 0, 0
        counts, sums = np.cumsum(counts, axis=0), np.cumsum(sums, axis=0)
        added = counts - counts[start]
        weights = had + added
        with np.errstate(invalid="ignore", divide="ignore"):
            moved = (had[:, :, None] * centers + sums - sums[start]) / weights[:, :, None]
        centers = np.where((added > 0)[:, :, None], moved, centers)
        following = np.where(np.r_[opens[1:], True], run, np.r_[batch[1:], 0])
        guessed = guess.at(following)
        near = np.abs(centers - guessed) <= np.maximum(allowed, SAME_CENTER * np.maximum(np.abs(centers), 1.0))
        split = ~opens & (weights.min(axis=1) < SPLIT_RATIO * weights.max(axis=1))
        wrong = np.where(split, batch, following)
        yield pa.RecordBatch.from_arrays(
            [pa.array(batch, mask=opens), _lists(centers), _lists(weights),
             pa.array(wrong, mask=~split & near.all(axis=(1, 2)))], names=["batch", "centers", "weights", "wrong"])


def train_online(points: DataFrame, centers: Sequence[Sequence[float]],
                 weights: Sequence[float] | None = None, decay: float = 1.0,
                 batch: str = "batch_start", final_only: bool = False,
                 first_guess_points: int = FIRST_GUESS_POINTS, border_points: int = BORDER_POINTS) -> DataFrame:
    """Model history: ``batch, cluster, center, weight`` after every batch.

    With ``final_only`` only the model after the last batch is returned.
    Points without a batch are left out.  Training runs when this is called; each pass is written to the session's
    checkpoint folder.  ``first_guess_points`` is how many of the earliest
    points the first guess is trained on, in one task; about ``border_points`` points
    between two clusters are assigned there in each pass.
    """
    spark = points.sparkSession
    ship_library(spark)
    checkpoint_root(spark)
    c0 = np.asarray(centers, dtype=float)
    w0 = np.zeros(len(c0)) if weights is None else np.asarray(weights, dtype=float)
    xs = [f"x{i}" for i in range(c0.shape[1])]
    model = "batch bigint, centers array<array<double>>, weights array<double>"

    def fold(rows: DataFrame, c: np.ndarray, w: np.ndarray) -> DataFrame:
        in_order = rows.repartition(1).sortWithinPartitions(*rows.columns)
        return in_order.mapInArrow(lambda it: fold_batches((part.to_pandas() for part in it), c, w, decay),
                                   f"{model}, before array<array<double>>, weights_before array<double>").checkpoint()

    points = points.where(F.col(batch).isNotNull()).select(
        F.unix_micros(batch).alias("batch"), *[F.get("features", i).alias(x) for i, x in enumerate(xs)]).checkpoint()
    earliest = points.orderBy("batch").limit(first_guess_points)
    found = fold(earliest.select("batch", F.lit(-1).alias("cluster"), F.lit(1).alias("n"), *xs), c0, w0)
    settled = []
    # All points of these batches were seen, except perhaps of the last one.
    last = found.orderBy(F.desc("batch")).select("batch", "before", "weights_before").head()
    if last:
        settled.append(found.where(F.col("batch") < last.batch).select("batch", "centers", "weights"))
        c0, w0 = np.array(last.before), np.array(last.weights_before)
        points = points.where(F.col("batch") >= last.batch)
        guess = Guess(found, last.batch, c0)
    first = last and last.batch
    while first is not None:
        start = first
        sums, allowed = _cluster_sums(points, guess, border_points)
        marked = sums.repartitionByRange("batch").sortWithinPartitions("batch").mapInPandas(
            lambda it: mark_runs(it, start, decay), ", ".join(
                ["batch bigint", "cluster int", "n bigint", *[f"{x} double" for x in xs], "run bigint"])).checkpoint()
        alone = F.when(F.col("cluster") < 0, F.array(*xs)).alias("point")
        found = fold(marked.groupBy(F.col("run").alias("batch"), "cluster", alone).agg(
            F.sum("n").alias("n"), *[F.sum(x).alias(x) for x in xs]).drop("point"), c0, w0)
        before = found.select(F.col("batch").alias("run"), F.lit(BEFORE_ALL).alias("batch"), F.posexplode(
            F.arrays_zip("weights_before", "before")).alias("cluster", "m")).select(
            "run", "batch", "cluster", F.col("m.weights_before").alias("n"),
            *[F.get("m.before", i).alias(x) for i, x in enumerate(xs)])
        inside = before.unionByName(marked.where(F.col("batch") < F.col("run"))).repartition("run").sortWithinPartitions(
            "run", "batch")
        inside = inside.mapInArrow(lambda it: models_in_runs((part.to_pandas() for part in it), guess, allowed),
                                   f"{model}, wrong bigint").checkpoint()
        first = inside.agg(F.min("wrong")).first()[0]
        models = found.select("batch", "centers", "weights").unionByName(
            inside.where(F.col("batch").isNotNull()).drop("wrong"))
        if first is None:
            settled.append(models)
            break
        settled.append(models.where(F.col("batch") < first))
        reached = settled[-1].orderBy(F.desc("batch")).head()
        c0, w0 = np.array(reached.centers), np.array(reached.weights)
        points = points.where(F.col("batch") >= first)
        guess = Guess(found, first, c0)
    found = reduce(DataFrame.unionByName, settled) if settled else found
    if final_only:
        found = found.orderBy(F.desc("batch")).limit(1)
    each = F.posexplode(F.arrays_zip("centers", "weights")).alias("cluster", "model")
    return found.select(F.timestamp_micros("batch").alias(batch), each).select(
        batch, "cluster", F.col("model.centers").alias("center"),
        F.col("model.weights").alias("weight"))


def model_versions(history: DataFrame, batch: str = "batch_start") -> DataFrame:
    """One row per model version: ``batch`` and all centres as one array."""
    return history.groupBy(batch).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("cluster", "center"))),
                    lambda s: s["center"]).alias("centers"))


def weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator,
                    starts: int = 30, steps: int = 50) -> np.ndarray:
    """The best of several k-means runs on a few weighted points: ``k`` centres, which may repeat."""
    def nearest_of(centers: np.ndarray) -> tuple[np.ndarray, float]:
        distance = ((points[:, None] - centers) ** 2).sum(axis=2)
        return distance.argmin(axis=1), float(distance.min(axis=1) @ weights)

    best, lowest = None, np.inf
    for _ in range(starts):
        # Each further centre is drawn by its squared distance from those before.
        centers = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while len(centers) < k:
            far = weights * ((points[:, None] - centers) ** 2).sum(axis=2).min(axis=1)
            far = far if far.sum() else weights
            centers = np.vstack((centers, points[rng.choice(len(points), p=far / far.sum())]))
        label, cost = nearest_of(centers)
        for _ in range(steps):
            for i in set(label.tolist()):
                centers[i] = np.average(points[label == i], axis=0, weights=weights[label == i])
            label, lower = nearest_of(centers)
            if lower >= cost * (1 - 1e-6):
                break
            cost = lower
        if best is None or min(cost, lower) < lowest:
            best, lowest = centers, min(cost, lower)
    return best


def compare_cluster_counts(points: DataFrame, counts: Sequence[int] = range(2, 9),
                           summary_centers: int = SUMMARY_CENTERS) -> DataFrame:
    """A model for each number of clusters: ``k, centers, cost``.

    All points are first summed up by many small clusters, trained in Spark.  Their
    centres and sizes are few, so every ``k`` is then tried from many starts.
    One more pass over all points gives each model's ``cost``, the mean squared
    distance to the nearest centre.  With fewer distinct points than ``k``,
    centres repeat.  Without points there are no rows.
    """
    spark = points.sparkSession
    schema = "k int, centers array<array<double>>, cost double"
    checkpoint_root(spark)
    points = points.select("features").checkpoint()
    if points.isEmpty():
        return spark.createDataFrame([], schema)
    vectors = points.select(array_to_vector("features").alias("features"))
    small = KMeans(k=summary_centers, seed=1, maxIter=3).fit(vectors)
    centers = np.array(small.clusterCenters())     # fewer than asked for where few points are distinct
    sizes = np.array(small.summary.clusterSizes[:len(centers)], float)
    centers, sizes = centers[sizes > 0], sizes[sizes > 0]
    rng = np.random.default_rng(1)
    models = {k: weighted_kmeans(centers, sizes, k, rng).tolist() for k in counts}
    costs = points.agg(*[F.avg(F.array_min(squared_distances(F.col("features"), literal_centers(c)))).alias(str(k))
                         for k, c in models.items()]).first()
    return spark.createDataFrame([(k, c, costs[str(k)]) for k, c in models.items()], schema)
