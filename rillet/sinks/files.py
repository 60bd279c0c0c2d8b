"""File outputs: one text folder per batch, and landed tables partitioned by a column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_folder(prefix: str, batch_time_ms: int, suffix: str = "") -> str:
    return f"{prefix}-{int(batch_time_ms)}{('.' + suffix) if suffix else ''}"


def write_text_batch(lines: DataFrame, prefix: str, batch_time_ms: int,
                     value: str = "text", suffix: str = "") -> None:
    """Write a batch's text lines to ``prefix-<batch ms>``, replacing that folder."""
    lines.select(F.col(value).alias("value")).write.mode("overwrite").text(
        text_folder(prefix, batch_time_ms, suffix))


def write_tab_separated(counts: DataFrame, prefix: str, batch_time_ms: int,
                        key: str = "word", value: str = "count") -> None:
    """``key<TAB>value`` lines, one folder per batch."""
    write_text_batch(counts.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string"))
                                   .alias("text")), prefix, batch_time_ms)


def land_batch(rows: DataFrame, path: str, batch_id: int,
               partition_by: Sequence[str] = ("queue",)) -> None:
    """Land a batch under ``path`` partitioned by ``partition_by`` and batch id.

    Dynamic partition overwrite replaces only this batch's folders, so a
    replayed batch does not repeat its rows.  Folder names cannot tell an empty
    text from null, so the exact values are also stored, as ``exact_<column>``.
    """
    exact = {f"exact_{c}": F.col(c) for c in partition_by}
    out = rows.withColumns({**exact, "batch_id": F.lit(int(batch_id)).cast("bigint")})
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))
