"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import run_folder

#: A word is a run of characters other than space, tab, line feed, vertical
#: tab, form feed and carriage return (Java and Python regex).
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The plan is computed once, and later steps survive the loss of executors
    because they read files that all executors share.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the rows that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> list[tuple[str, int]]:
    """At most ``rows`` whole texts with their label, for fitting a model.

    Rows of the held-out fifth are left out.  The choice depends on a hash of
    ``doc_id`` alone, so it is the same at every run.  Of rows that share a
    ``doc_id`` one is used.  The chosen ids number at most ``rows``, so
    broadcasting them is safe at any corpus size.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    found = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min(F.struct("text", "label")).alias("row")))
    return [(r.row.text, r.row.label) for r in sorted(found.collect(), key=lambda r: r.doc_id)]


def mix64(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shared(spark: SparkSession, value):
    """Send ``value``, whose size must not grow with the data, once to every executor."""
    return spark.sparkContext.broadcast(value)
