"""Set operations on streams and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_streams(*streams: DataFrame) -> DataFrame:
    """Bag union by column name: every row of every input stays, duplicates included."""
    if not streams:
        raise ValueError("give at least one stream")
    out = streams[0]
    for other in streams[1:]:
        out = out.unionByName(other)
    return out
