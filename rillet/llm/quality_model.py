"""Text quality by a small convolutional network over bytes, in numpy.

Learned filters slide over the UTF-8 bytes of the whole text.  The text is read
in chunks that overlap by a filter's width, so no position is missed.  Each
filter's strongest response is kept for every chunk.  The mean and the maximum
over the chunks make one probability.

The network is trained on at most ``SAMPLE_ROWS`` labelled texts, each read whole,
then applied to every document where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import held_out, labelled_sample, shared
from rillet.session import ship_library
from rillet.sources import read_table

WIDTH = 12        # bytes under a filter
STRIDE = 2
EMBEDDING = 8     # numbers for each byte
FILTERS = 24
CHUNK = 512       # bytes
STEP = CHUNK - WIDTH + STRIDE
BLOCK = 64        # chunks in memory at once
SAMPLE_ROWS = 3000
EPOCHS = 8
BATCH = 32
THRESHOLD = 0.3


@dataclass
class Network:
    embedding: np.ndarray   # 256 x EMBEDDING
    filters: np.ndarray     # WIDTH * EMBEDDING x FILTERS
    bias: np.ndarray        # FILTERS
    output: np.ndarray      # 2 * FILTERS + 1, the last one the bias


def chunks(text: str | None) -> np.ndarray:
    """The bytes of a text as rows of ``CHUNK`` bytes, padded with zero bytes."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    rows = max(1, -(-(len(data) - WIDTH + STRIDE) // STEP))
    padded = np.zeros((rows - 1) * STEP + CHUNK, np.uint8)
    padded[:len(data)] = data[:len(padded)]
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def _windows(net: Network, data: np.ndarray) -> np.ndarray:
    """The embedded bytes under each filter position: chunks x positions x WIDTH * EMBEDDING."""
    embedded = net.embedding[data].reshape(len(data), -1)
    return np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[:, ::STRIDE * EMBEDDING]


def _pooled(net: Network, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest response of each filter in each chunk, and its position."""
    peaks, places = [], []
    for at in range(0, len(data), BLOCK):
        response = np.ascontiguousarray(_windows(net, data[at:at + BLOCK])) @ net.filters
        places.append(response.argmax(axis=1))
        peaks.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0] + net.bias)
    return np.maximum(np.concatenate(peaks), 0), np.concatenate(places)


def _features(peaks: np.ndarray) -> np.ndarray:
    return np.concatenate((peaks.mean(axis=0), peaks.max(axis=0), [1.0])).astype(np.float32)


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def score(net: Network, text: str | None) -> float:
    """Probability that the text is good; long texts are read block by block."""
    data = chunks(text)
    total, top = np.zeros(FILTERS), np.zeros(FILTERS)
    for at in range(0, len(data), BLOCK):
        windows = np.ascontiguousarray(_windows(net, data[at:at + BLOCK]))
        peaks = np.maximum((windows @ net.filters).max(axis=1) + net.bias, 0)
        total += peaks.sum(axis=0)
        top = np.maximum(top, peaks.max(axis=0))
    return _sigmoid(np.concatenate((total / len(data), top, [1.0])) @ net.output)


def _add_gradients(net: Network, grads: list[np.ndarray], data: np.ndarray, at: np.ndarray, back: np.ndarray) -> None:
    """Carry the gradients ``back`` of the peaks at ``at`` to filters, bias and byte embedding."""
    rows = np.arange(len(data))[:, None]
    under = _windows(net, data)[rows, at]                       # chunks x FILTERS x inputs
    grads[1] += np.einsum("cfi,cf->if", under, back)
    grads[2] += back.sum(axis=0)
    to_bytes = (back[:, :, None] * net.filters.T).reshape(-1, WIDTH, EMBEDDING)
    places = (at * STRIDE)[:, :, None] + np.arange(WIDTH)
    np.add.at(grads[0], data[rows[:, :, None], places].reshape(-1), to_bytes.reshape(-1, EMBEDDING))


def train(sample: list[tuple[str, int]], seed: int = 7) -> Network:
    """Fit the network by Adam on the log loss, both labels weighing the same in sum.

    A sample without both labels gives a constant: the share of label 1, or one
    half where there are no labels.
    """
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
                  rng.normal(0, 0.1, (WIDTH * EMBEDDING, FILTERS)).astype(np.float32),
                  np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS + 1, np.float32))
    labels = np.array([label for _, label in sample])
    share = float(labels.mean()) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        net.output[-1] = (share - 0.5) * 10
        return net
    data = [chunks(text) for text, _ in sample]
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    parts = [net.embedding, net.filters, net.bias, net.output]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(sample))
        for begin in range(0, len(order), BATCH):
            grads = [np.zeros_like(p) for p in parts]
            batch = order[begin:begin + BATCH]
            for i in batch:
                peaks, at = _pooled(net, data[i])
                features = _features(peaks)
                error = np.float32((_sigmoid(features @ net.output) - labels[i]) * weight[i] / len(batch))
                grads[3] += error * features
                back = np.repeat(error * net.output[None, :FILTERS] / len(peaks), len(peaks), 0)
                back[peaks.argmax(axis=0), np.arange(FILTERS)] += error * net.output[FILTERS:-1]
                back *= peaks > 0
                for first_chunk in range(0, len(peaks), BLOCK):
                    _add_gradients(net, grads, *(x[first_chunk:first_chunk + BLOCK] for x in (data[i], at, back)))
            step += 1
            rate = 0.01 * (1 - epoch / EPOCHS)
            for p, g, m, v in zip(parts, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return net


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are
    ignored).  Only the text decides.  A null text is scored as an empty one.
    Input columns named ``score`` or ``predicted`` are replaced.
    """
    spark = documents.sparkSession
    ship_library(spark)
    net = shared(spark, train(labelled_sample(documents, labels, "quality", SAMPLE_ROWS)))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([score(net.value, text) for text in batch], dtype="float64")

    return documents.withColumn("score", scored("text")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the network does not reject, with their columns."""
    row = documents.select(F.struct("*").alias("row"), "doc_id", "text")
    return score_quality(row, labels).where("predicted = 1").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text of the table ``documents`` by the labels in ``labels.quality``."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(documents, read_table(spark, folder, "labels")).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
