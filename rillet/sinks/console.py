"""Console previews of a batch (the first records, or a table under a batch header)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(batch: DataFrame, n: int = 10) -> None:
    """Print the first ``n`` records of a batch."""
    batch.show(n, truncate=False)


def show_with_header(batch: DataFrame, batch_end_ms: int, n: int = 20) -> None:
    """Print the batch-time header, then up to ``n`` rows."""
    print(f"========= {batch_end_ms} ms=========")
    batch.show(n, truncate=False)
