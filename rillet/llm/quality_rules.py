"""Reject documents whose text statistics are outliers for their language and source.

Plain rules come first: too few words, or too many words in repeated passages.
For the rest, each group of one language and source gets a robust centre and
covariance: the minimum covariance determinant, found by repeatedly keeping
the three quarters of the documents that lie nearest and measuring again.
Documents far from the centre, by Mahalanobis distance, are rejected.

The texts are read once.  All later steps run on a few numbers for each
document; sums and quantiles are combined before the shuffle, so a group that
holds a third of all documents needs no large task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import saved
from rillet.session import ship_library
from rillet.sources import read_table

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

KEEP = 0.75             # share of a group that the estimate rests on
ROUNDS = 3
MAX_DISTANCE = 5.0      # standard deviations; clean text has long tails
SMOOTHING = 20          # typical words added to a text, as short texts vary more
PRIOR_ROWS = 50         # weight of all groups' estimate in each group's own
#: Transformed statistics and their smallest standard deviation, below which differences say nothing.
FEATURES = {"word_length": 0.5, "symbols": 0.1, "capitals": 0.1, "marks": 0.1, "repeated_lines": 0.15,
            "repeated_words": 0.15}
_P = len(FEATURES)

COLUMNS = ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCHEMA = ("doc_id bigint, lang string, source string, n_words bigint, word_chars bigint, n_symbols bigint, "
           "n_dup_lines bigint, n_repeat_words bigint, x array<double>")


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``size`` words that occur twice or more."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    at = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(ids) == len(words):
        return 0
    key, span = at[:n], len(ids)
    for j in range(1, size):
        if span * len(ids) >= 1 << 62:      # number the windows anew, so that keys stay exact
            key = np.unique(key, return_inverse=True)[1]
            span = n
        key, span = key * len(ids) + at[j:j + n], span * len(ids)
    _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    twice = np.append(counts[inverse] > 1, np.zeros(size - 1, bool))
    covered = twice.copy()
    for j in range(1, size):
        covered[j:] |= twice[:-j]
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def statistics(text: str | None) -> tuple:
    """The five counts of a text, and its transformed statistics in the order of ``FEATURES``."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n = len(words)
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, SYMBOLS))
    lines, repeats = repeated_lines(text), repeated_words(words)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    near = n + SMOOTHING
    x = [(chars + 6 * SMOOTHING) / near, (symbols / near) ** 0.5, (counts[65:91].sum() / near) ** 0.5,
         ((counts[33] + counts[63] + counts[61] + counts[95]) / near) ** 0.5,
         (lines / (text.count("\n") + 5)) ** 0.5, (repeats / near) ** 0.5]
    return n, chars, symbols, lines, repeats, x


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = pd.DataFrame([statistics(text) for text in batch["text"]], columns=[*COLUMNS[3:], "x"])
        yield pd.concat((batch[COLUMNS[:3]].reset_index(drop=True), found), axis=1)


def _consistency() -> float:
    """What the covariance of the nearest ``KEEP`` of normal data lacks."""
    squares = np.sort((np.random.default_rng(0).normal(size=(100_000, _P)) ** 2).sum(axis=1))
    return _P / squares[:int(KEEP * len(squares))].mean()


def _models(rows: DataFrame, factor: float) -> DataFrame:
    """Centre and whitening matrix of each group, from the sums over ``rows``."""
    x = [F.col("x")[i] for i in range(_P)]
    pairs = [(i, j) for i in range(_P) for j in range(i, _P)]
    sums = saved(rows.groupBy("group").agg(
        F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("s"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("ss")), "moments")
    floor = np.diag([v * v for v in FEATURES.values()])

    def covariance(n: float, s: np.ndarray, ss: np.ndarray) -> np.ndarray:
        out = np.zeros((_P, _P))
        for (i, j), v in zip(pairs, ss):
            out[i, j] = out[j, i] = v / n - s[i] * s[j] / n / n
        return out

    whole = sums.agg(F.sum("n"), *[F.sum(F.col("s")[i]) for i in range(_P)],
                     *[F.sum(F.col("ss")[i]) for i in range(len(pairs))]).first()
    n, s, ss = whole[0] or 1, np.array(whole[1:_P + 1], float), np.array(whole[_P + 1:], float)
    all_mean, all_covariance = s / n, covariance(n, s, ss)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for group, n, s, ss in batch.itertuples(index=False):
                share = n / (n + PRIOR_ROWS)
                mean = share * np.asarray(s) / n + (1 - share) * all_mean
                spread = share * covariance(n, np.asarray(s), ss) + (1 - share) * all_covariance
                whiten = np.linalg.inv(np.linalg.cholesky(factor * spread + floor))
                found.append((group, mean.tolist(), whiten.ravel().tolist()))
            yield pd.DataFrame(found, columns=["group", "mean", "whiten"])

    return sums.mapInPandas(solve, "group string, mean array<double>, whiten array<double>")


def _with_distance(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``rows`` with their squared Mahalanobis distance from the centre of their group."""
    parts = [sum((F.col("whiten")[i * _P + j] * (F.col("x")[j] - F.col("mean")[j]) for j in range(i + 1)), F.lit(0.0))
             for i in range(_P)]
    return (rows.drop("distance").join(models, "group", "left")
            .withColumn("distance", sum((part * part for part in parts), F.lit(0.0))).drop("mean", "whiten"))


def judge_documents(documents: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Counts and verdict for each row of ``documents``.

    Columns: ``doc_id``, ``lang``, ``source``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``distance`` (null where the plain rules fail).  A null text has no words.
    Null languages and sources form groups like others.  Small groups lean on the
    estimate for all documents.  Repeated rows are judged alike.
    """
    ship_library(documents.sparkSession)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    group = F.to_json(F.struct("lang", "source"))
    rows = saved(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang", "source", "text")
                 .mapInPandas(_measure, _SCHEMA).withColumns({"base_failed": failed, "group": group}), "statistics")
    passed = rows.where("NOT base_failed")
    models = _models(passed, 1.0)
    factor = _consistency()
    for _ in range(ROUNDS):
        near = _with_distance(passed, models)
        # Written first, so that Spark knows its size and broadcasts it where it is small.
        limit = saved(near.groupBy("group").agg(F.percentile_approx("distance", KEEP, 1000).alias("limit")), "limits")
        models = saved(_models(near.join(limit, "group").where("distance <= limit"), factor), "models")
    distance = F.when(~F.col("base_failed"), F.sqrt("distance"))
    return _with_distance(rows, models).withColumn("distance", distance).select(
        *COLUMNS, "base_failed", (~F.col("base_failed") & (F.col("distance") <= max_distance)).alias("kept"),
        "distance")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every text of the table ``documents``."""
    return judge_documents(read_table(spark, folder, "documents")).drop("lang", "source")
