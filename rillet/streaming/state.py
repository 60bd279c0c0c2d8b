"""Keyed state across micro-batches: running word counts from seeds.

Each word keeps one long in the state store: its total so far, which starts
at its seed, attached to the rows by a stream-static join.  The state step
only adds that total to the word's rows, chunk by chunk.  The rows are then
numbered inside the micro-batch in the order ``(received_at, line_id,
position)`` by :func:`rillet.operators.state.running_count`, which spreads a
hot word over many tasks.  One row is emitted per occurrence, so
``hello hello`` after a seed of 1 gives 2 and 3.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.operators.state import running_count
from rillet.session import ship_library
from rillet.sinks import console
from rillet.streaming.runner import start

OUTPUT_SCHEMA = "word string, received_us long, line_id long, position int, before long"
STATE_SCHEMA = "total long"


def add_total(key: tuple, chunks: Iterator[pd.DataFrame],
              state: GroupState) -> Iterator[pd.DataFrame]:
    """The word's rows with its total before this batch; its new total goes to the state."""
    total = state.get[0] if state.exists else None
    rows = 0
    for chunk in chunks:
        if total is None:
            total = int(chunk["seed"].iloc[0])
        rows += len(chunk)
        yield chunk.drop(columns="seed").assign(before=total)
    if rows:
        state.update((total + rows,))


def with_totals_before(tokens: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Stream of the occurrences, each with its word's total before the micro-batch."""
    ship_library(tokens.sparkSession)
    if seeds is not None:
        tokens = tokens.join(seeds.select("word", "seed"), "word", "left")
    else:
        tokens = tokens.withColumn("seed", F.lit(0))
    rows = tokens.select("word", F.unix_micros("received_at").alias("received_us"), "line_id",
                         "position", F.coalesce(F.col("seed").cast("long"), F.lit(0)).alias("seed"))
    return rows.groupBy("word").applyInPandasWithState(
        add_total, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def number_occurrences(batch: DataFrame) -> DataFrame:
    """``line_id, position, word, count`` of one micro-batch, one row per occurrence."""
    timed = batch.withColumn("received_at", F.timestamp_micros("received_us"))
    numbered = running_count(timed, "word", ["received_at", "line_id", "position"], name="_nth")
    return numbered.select("line_id", "position", "word",
                           (F.col("before") + F.col("_nth")).alias("count"))


def stateful_word_count(tokens: DataFrame, seeds: DataFrame | None, *, path: str,
                        checkpoint: str, interval: str = "1 second",
                        available_now: bool = False, preview_rows: int = 10) -> StreamingQuery:
    """Run the running count, preview each batch and store it under its batch id."""
    rows = with_totals_before(tokens, seeds)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = number_occurrences(batch)
        console.preview(counts, preview_rows)
        counts.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return start(rows, [write], checkpoint, interval=interval, available_now=available_now)
