"""Batch jobs: arrival-time batches, per-batch counts, previews.

A stream cuts its input into fixed-length batches by arrival time.  On a
table the same cut is a column: the epoch-aligned window that holds the
row's time.  Per-batch results then group by that column, and restart with
every batch exactly as a micro-batch would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.time import batch_end, batch_start, epoch_millis


def with_batches(df: DataFrame, ts: str, seconds: float = 1.0,
                 start: str = "batch_start", end: str | None = None) -> DataFrame:
    """Add the start (and optionally the end) of the row's batch of ``seconds``."""
    out = df.withColumn(start, batch_start(ts, seconds))
    return out.withColumn(end, batch_end(ts, seconds)) if end else out


def batch_counts(df: DataFrame, ts: str, seconds: float = 10.0,
                 message: str = "Received %d flume events.") -> DataFrame:
    """Rows per batch, with a received-events message; empty batches give no row."""
    counted = (with_batches(df.select(ts), ts, seconds)
               .groupBy("batch_start").agg(F.count(F.lit(1)).alias("n")))
    return counted.withColumn("message", F.format_string(message, F.col("n")))


def first_per_group(df: DataFrame, by: Sequence[str], order: Sequence, n: int) -> DataFrame:
    """Up to ``n`` rows of each group.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so a group with millions of rows ships at most ``n`` rows per
    input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def batch_preview(df: DataFrame, ts: str, seconds: float = 1.0, n: int = 10,
                  order: Sequence = ()) -> DataFrame:
    """The first ``n`` records of each batch, like a console sink prints them."""
    batched = with_batches(df, ts, seconds)
    return first_per_group(batched, ["batch_start"], list(order) or [F.col(ts)], n)


def batch_show(counts: DataFrame, seconds: float = 1.0, n: int = 20,
               order: Sequence = ("word",)) -> DataFrame:
    """Up to ``n`` rows per batch under the batch-time header ``show()`` prints."""
    end_ms = epoch_millis(F.col("batch_start")) + F.lit(int(seconds * 1000))
    header = F.concat(F.lit("========= "), end_ms.cast("string"), F.lit(" ms========="))
    shown = first_per_group(counts, ["batch_start"], [F.col(c) for c in order], n)
    return shown.select("batch_start", header.alias("header"), *[c for c in counts.columns
                                                                  if c != "batch_start"])
