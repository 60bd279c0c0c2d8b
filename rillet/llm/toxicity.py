"""Toxic text by non-negative positive-unlabelled learning, in numpy.

Confirmed toxic texts are rare and other texts are mostly unlabelled, so a
missing label says nothing.  The classifier therefore learns from toxic texts
and from unlabelled ones.  The risk on clean texts is estimated as the risk on
unlabelled texts minus the toxic share among them, and is kept from falling
below zero (Kiryo et al., 2017), which stops the model from learning the
unlabelled texts by heart.

The features are the distinct words of the whole text, and their first letters,
which stand for all forms of a word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import held_out, labelled_sample, shared
from rillet.session import ship_library
from rillet.sources import read_table

TOXIC_ROWS = 2000
UNLABELLED_ROWS = 4000
MIN_TEXTS = 5         # of the sample, that a word must occur in
STEMS = (4, 5, 7)     # letters of the beginnings of words
STEPS = 300
SPARSITY = 2e-4       # pull of each weight towards zero
THRESHOLD = 0.5
RANKING_PRIOR = 0.05  # low, because a prior above the true share spoils the order of the scores

_PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "“”„‘’«»…–—¿¡"


def words(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, without punctuation around them, and their beginnings."""
    found = {w.strip(_PUNCTUATION) for w in set((text or "").lower().split())}
    return found.union(*({w[:n] + "*" for w in found if len(w) > n} for n in STEMS))


def train(toxic: list[str], unlabelled: list[str], prior: float) -> tuple[dict[str, float], float]:
    """Word weights and bias; ``prior`` is the share of toxic texts among unlabelled ones.

    Without toxic texts there is nothing to learn: every text then gets ``prior``.
    """
    prior = min(max(prior, 1e-3), 0.999)
    base = math.log(prior / (1 - prior))
    if not toxic or not unlabelled:
        return {}, base
    texts = [*toxic, *unlabelled]
    counts = Counter(w for text in texts for w in words(text))
    common = sorted(w for w, n in counts.items() if n >= MIN_TEXTS and w)
    number = {w: i for i, w in enumerate(common)}
    columns = [np.array(sorted(number[w] for w in words(text) & number.keys()), np.int32) for text in texts]
    row = np.repeat(np.arange(len(texts)), [len(x) for x in columns])
    column = np.concatenate(columns)
    is_toxic = np.arange(len(texts)) < len(toxic)
    weight, bias = np.zeros(len(common)), base
    first, second = np.zeros(len(common) + 1), np.zeros(len(common) + 1)
    for step in range(1, STEPS + 1):
        value = np.bincount(row, weight[column], len(texts)) + bias
        p = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
        as_clean = np.logaddexp(0, value)                    # loss of a text when taken as clean
        clean_risk = as_clean[~is_toxic].mean() - prior * as_clean[is_toxic].mean()
        # Gradients of the log loss by the value of each text.
        clean = np.where(is_toxic, -prior / len(toxic), 1 / len(unlabelled)) * p
        slope = np.where(is_toxic, prior / len(toxic) * (p - 1), 0) + clean if clean_risk >= 0 else -clean
        grad = np.append(np.bincount(column, slope[row], len(common)), slope.sum())
        first += 0.1 * (grad - first)
        second += 0.001 * (grad * grad - second)
        rate = 0.05 * (1 - step / (STEPS + 1)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        move = rate * first / (1 - 0.9 ** step)
        weight -= move[:-1]
        weight = np.sign(weight) * np.maximum(np.abs(weight) - rate[:-1] * SPARSITY, 0)
        bias -= move[-1]
    return {w: float(weight[i]) for w, i in number.items() if weight[i]}, float(bias)


def estimate_prior(toxic: list[str], unlabelled: list[str]) -> float:
    """The share of toxic texts among unlabelled ones, found without any text known to be clean.

    Whatever the limit on a score, unlabelled texts above it are at least the toxic
    share times the part of toxic texts above it.  The limit that bounds the share
    best, with an allowance for chance, gives the estimate (Garg et al., 2021).  Each
    half of the texts is scored by a model of the other half.
    """
    if min(len(toxic), len(unlabelled)) < 2:
        return 0.0
    scores: tuple[list[float], list[float]] = ([], [])
    for half in (0, 1):
        model = train(toxic[half::2], unlabelled[half::2], RANKING_PRIOR)
        for found, texts in zip(scores, (toxic, unlabelled)):
            found += [score(model, text) for text in texts[1 - half::2]]
    known, other = (np.sort(x) for x in scores)
    above = 1 - np.arange(len(known)) / len(known)
    others_above = 1 - np.searchsorted(other, known) / len(other)
    chance = math.sqrt(1 / len(known)) + math.sqrt(1 / len(other))
    best = ((others_above + chance) / above).argmin()
    return float(min(others_above[best] / above[best], 1.0))


def score(model: tuple[dict[str, float], float], text: str | None) -> float:
    """Probability that the text is toxic."""
    weights, bias = model
    value = bias + math.fsum(weights[w] for w in words(text) & weights.keys())
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, value))))


def score_toxicity(documents: DataFrame, labels: DataFrame, prior: float | None = None) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on).

    ``labels`` has ``doc_id`` and ``toxic``; of its texts only those marked 1 are used as
    examples.  ``prior`` is the share of toxic texts in the corpus.  If not given, it is
    the share of 1 in ``labels``, or estimated where they mark no text as clean.  Only
    the text decides.
    A null text is scored as an empty one.  Input columns named ``score`` or
    ``predicted`` are replaced.
    """
    spark = documents.sparkSession
    ship_library(spark)
    toxic = [text for text, _ in labelled_sample(documents, labels.where("toxic = 1"), "toxic", TOXIC_ROWS)]
    others = [text for text, _ in labelled_sample(documents, documents.select("doc_id", F.lit(0).alias("any")), "any",
                                                  UNLABELLED_ROWS)]
    if prior is None:
        marked = labels.where(~held_out()).agg(F.avg("toxic").alias("share"), F.min("toxic").alias("least")).first()
        prior = marked.share if marked.least == 0 else estimate_prior(toxic, others)
    model = shared(spark, train(toxic, others, prior))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([score(model.value, text) for text in batch], dtype="float64")

    return documents.withColumn("score", scored("text")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text of the table ``documents`` by the labels in ``labels.toxic``."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(documents, read_table(spark, folder, "labels")).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
