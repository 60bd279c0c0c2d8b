"""Whiten embeddings along their principal components, found without rounding errors.

Embeddings become integer vectors.  Over the distinct ones, Spark sums up the
scatter matrix, which is then exactly known.  Its characteristic polynomial is
computed modulo many primes, each a small task on its own, by reduction to
Hessenberg form; the Chinese remainder theorem puts the true coefficients
together.  All roots are real, so the sign changes of the shifted polynomial say
exactly how many roots lie above a number: bisection isolates the largest ones,
equal roots included.  Each component is then the null space of the matrix less
its root, by inverse iteration with many digits.

What the driver holds depends on the number of dimensions only.  The work for the
polynomial grows with the fourth power of that number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import saved, shared
from rillet.session import ship_library
from rillet.sources import read_table

COMPONENTS = 4
SCALE = 256             # embedding entries are measured in steps of 1 / SCALE
ROOT_BITS = 128         # binary places of the roots
DIGITS = 120            # of the numbers in inverse iteration


class Whitening(NamedTuple):
    """What whitens a vector ``x``: ``(x - sums / n) @ directions``, with the variance of each direction."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: list[float]
    explained: list[float]


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``."""
    divisors = np.arange(3, math.isqrt(limit) + 1, 2)
    found, number = [], (limit - 1) | 1
    while len(found) < count:
        number -= 2
        if (number % divisors).all():
            found.append(number)
    return found


def polynomial_modulo(matrix: list[list[int]], prime: int) -> np.ndarray:
    """Coefficients of ``det(t - matrix)`` modulo a prime below 2**31, the constant first."""
    a = np.array([[v % prime for v in row] for row in matrix], np.int64)
    d = len(a)
    for k in range(1, d - 1):               # Hessenberg form: clear column k - 1 below row k
        pivots = np.flatnonzero(a[k:, k - 1])
        if len(pivots):
            i = k + pivots[0]
            a[[i, k]] = a[[k, i]]
            a[:, [i, k]] = a[:, [k, i]]
            factors = a[k + 1:, k - 1] * pow(int(a[k, k - 1]), -1, prime) % prime
            a[k + 1:] = (a[k + 1:] - factors[:, None] * a[k] % prime) % prime
            a[:, k] = (a[:, k] + (a[:, k + 1:] * factors % prime).sum(axis=1)) % prime
    minors = np.zeros((d + 1, d + 1), np.int64)     # the polynomial of each leading block
    minors[0, 0] = 1
    for k in range(d):
        step = np.roll(minors[k], 1) - a[k, k] * minors[k] % prime
        chain = 1
        for i in range(k - 1, -1, -1):
            chain = chain * int(a[i + 1, i]) % prime
            if not chain:
                break
            step -= int(a[i, k]) * chain % prime * minors[i] % prime
        minors[k + 1] = step % prime
    return minors[d]


def remainders_to_integers(remainders: list[tuple[int, list[int]]]) -> list[int]:
    """The integers, smallest by size, with the given remainders for each prime."""
    product = math.prod(prime for prime, _ in remainders)
    total = [0] * len(remainders[0][1])
    for prime, values in remainders:
        rest = product // prime
        unit = rest * pow(rest, -1, prime)
        total = [t + int(v) * unit for t, v in zip(total, values)]
    half = product // 2
    return [(t + half) % product - half for t in total]


def largest_roots(coefficients: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The largest roots of a polynomial whose roots are all real and not negative, times ``2**bits``, rounded up."""
    d = len(coefficients) - 1
    scaled = [c << bits * (d - k) for k, c in enumerate(coefficients)]

    def above(t: int) -> int:
        """Roots above ``t``: the sign changes of the polynomial moved by ``t``."""
        moved = list(scaled)
        for i in range(d):
            for j in range(d - 1, i - 1, -1):
                moved[j] += t * moved[j + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def sign(t: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * t + c
        return (value > 0) - (value < 0)

    roots = []
    for k in range(1, min(count, d) + 1):
        low, high = -1, -coefficients[-2] << bits       # the sum of all roots
        over_low, over_high = d, 0
        while high - low > 1 and over_low - over_high > 1:
            middle = (low + high) // 2
            over = above(middle)
            if over >= k:
                low, over_low = middle, over
            else:
                high, over_high = middle, over
        side = 1 if over_high % 2 == 0 else -1          # the sign between this root and the next larger one
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if sign(middle) in (0, side) else (middle, high)
        roots.append(high)
    return roots


def null_vectors(matrix: list[list[int]], roots: list[int], bits: int = ROOT_BITS) -> np.ndarray:
    """A unit vector for each root, as columns; those of equal roots are orthogonal."""
    found: list[np.ndarray] = []
    with localcontext(prec=DIGITS):
        whole = np.array([[Decimal(v) for v in row] for row in matrix], object)
        for root in roots:
            vector = np.array([Decimal(1) / (i + 1 + len(found)) for i in range(len(matrix))], object)
            for solve in (True, True, False):
                for other in found:
                    vector = vector - (vector @ other) * other
                vector = vector / (vector @ vector).sqrt()
                if solve:
                    vector = _solve(whole, Decimal(root) / (1 << bits), vector)
            found.append(vector if vector[np.argmax(abs(vector))] > 0 else -vector)
    return np.array([[float(v) for v in vector] for vector in found]).T


def _solve(matrix: np.ndarray, root: Decimal, right: np.ndarray) -> np.ndarray:
    """``(matrix - root)`` divided into ``right``, by elimination; a pivot of zero becomes a tiny one."""
    d = len(matrix)
    a = np.column_stack((matrix - root * np.array(np.eye(d, dtype=int), object), right))
    tiny = max(abs(matrix).max(), 1) * Decimal(10) ** (10 - DIGITS)
    for k in range(d):
        i = k + int(np.argmax(abs(a[k:, k])))
        a[[i, k]] = a[[k, i]]
        a[k, k] = a[k, k] or tiny
        a[k + 1:, k:] -= (a[k + 1:, k] / a[k, k])[:, None] * a[k, k:]
    out = a[:, d].copy()
    for k in reversed(range(d)):
        out[k] = (out[k] - a[k, k + 1:d] @ out[k + 1:] if k + 1 < d else out[k]) / a[k, k]
    return out


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    width = max(width, max(map(len, vectors)))
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_list())
    return np.stack([np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in vectors])


def _scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of all products of two entries, where entry 0 is one and the vector follows."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        if len(batch):
            x = np.insert(_matrix(batch["x"]), 0, 1, axis=1)
            exact = float(np.abs(x.astype(float)).max()) ** 2 * len(x) < 2 ** 53
            x = x.astype(float if exact else object)
            part = (x.T @ x).astype(np.int64 if exact else object).astype(object)
            total[len(part)] = total[len(part)] + part if len(part) in total else part
    for part in total.values():
        i, j = np.triu_indices(len(part))
        yield pd.DataFrame({"i": i, "j": j, "value": [str(v) for v in part[i, j]]})


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct integer vectors ``x``; None if they have no variance."""
    spark = vectors.sparkSession
    sums = (vectors.select("x").mapInPandas(_scatter, "i int, j int, value string")
            .groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())
    known = {(row.i, row.j): int(row.value) for row in sums}
    d = max((j for _, j in known), default=0)
    n, total = known.get((0, 0), 0), [known[0, j] for j in range(1, d + 1)]
    matrix = [[n * known[min(i, j), max(i, j)] - total[i - 1] * total[j - 1] for j in range(1, d + 1)]
              for i in range(1, d + 1)]
    trace = sum(matrix[i][i] for i in range(d))
    if not trace:
        return None
    # No coefficient exceeds (1 + trace / d) ** d, as no eigenvalue is negative.
    primes = primes_below(1 << 31, int(d * math.log2(1 + trace / d) / 30.9) + 2)
    scatter = shared(spark, matrix)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"prime": (chosen := [primes[i] for i in batch["id"]]), "coefficients": [
                polynomial_modulo(scatter.value, prime).tolist() for prime in chosen]})

    found = spark.range(len(primes)).mapInPandas(solve, "prime bigint, coefficients array<bigint>").collect()
    roots = [r for r in largest_roots(remainders_to_integers([tuple(row) for row in found]), components)
             if r > 1]                      # a root of zero is rounded up to 0 or 1
    values = [r / (1 << ROOT_BITS) for r in roots]
    directions = null_vectors(matrix, roots) * (n / np.sqrt(values))
    return Whitening(n, total, directions, [v / n / n for v in values], [v / trace for v in values])


def apply_whitening(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, list[int]]:
    """Whitened rows of ``x``, and the exact sum of squares of each row of ``n * x - sums``."""
    sums = np.array(model.sums, object)
    bound = model.n * int(np.abs(x.astype(float)).max(initial=0) + 1) + max(map(abs, model.sums))
    kind = np.int64 if bound ** 2 * len(sums) < 1 << 63 else object
    centred = x.astype(kind) * model.n - sums.astype(kind)
    return (centred.astype(float) / model.n) @ model.directions, (centred * centred).sum(axis=1).tolist()


def integer_vector(embedding: Column | str) -> Column:
    """Entries in steps of ``1 / SCALE``, rounded down; null for a vector with a null or infinite entry."""
    embedding = F.col(embedding) if isinstance(embedding, str) else embedding
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda c: F.floor(c.cast("double") * SCALE).cast("bigint")))


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector in the coordinates of the largest principal components, all of variance one.

    Columns: ``vec_id``; ``whitened`` (one number for each component, the most
    important first); ``explained`` (their shares of all variance); ``n`` (distinct
    vectors that the components were learnt from); ``deviation`` (squared distance
    from the mean in steps of ``1 / SCALE``, times ``n * n``; null beyond the range of
    bigint); ``identity_error`` (how far the whitened covariance is from the identity).

    Copies count once for the components, and every row is returned.  Rows whose
    vector is null, or has null or infinite entries, are dropped.  Shorter vectors
    end in zeros.  Components without variance are left out; with none left, or an
    empty table, there are no rows.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    ship_library(spark)
    rows = embeddings.select("vec_id", integer_vector("embedding").alias("x")).where("x IS NOT NULL")
    distinct = saved(rows.select("x").distinct(), "vectors")
    schema = ("vec_id bigint, n bigint, deviation bigint, whitened array<double>, explained array<double>, "
              "identity_error double")
    model = fit_whitening(distinct, components)
    if model is None:
        return spark.createDataFrame([], schema)
    known, width = shared(spark, model), len(model.variances)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            if len(batch):
                w = np.insert(apply_whitening(_matrix(batch["x"], len(model.sums)), known.value)[0], 0, 1, axis=1)
                total += w.T @ w
        yield pd.DataFrame({"i": range(total.size), "value": total.ravel()})

    sums = distinct.mapInPandas(products, "i int, value double").groupBy("i").agg(F.sum("value")).collect()
    moments = np.array([value for _, value in sorted(sums)]).reshape(width + 1, width + 1) / model.n
    error = float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(width)).max())

    def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                whitened, deviations = apply_whitening(_matrix(batch["x"], len(model.sums)), known.value)
                yield pd.DataFrame({
                    "vec_id": batch["vec_id"].astype("Int64"), "n": model.n,
                    "deviation": pd.array([v if v < 1 << 63 else None for v in deviations], "Int64"),
                    "whitened": list(whitened), "explained": [model.explained] * len(batch), "identity_error": error})

    return rows.mapInPandas(whiten, schema)


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten the table ``embeddings``: one row for each vector and component."""
    found = whiten_embeddings(read_table(spark, folder, "embeddings"))
    return found.select("vec_id", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"), "n",
                        "deviation", "identity_error").select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("part.whitened").alias("whitened"),
        F.col("part.explained").alias("explained"), "identity_error")
