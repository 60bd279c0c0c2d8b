"""Exact order statistics per group, for groups of any size.

Equal values are counted first.  The counts are then summed over unit-wide
cells of the value range, which shows the one cell that holds a wanted rank, and
only the values of that cell are put in order.  A group that holds a large
share of all rows is therefore never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tally(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """``by``, ``value`` and ``n``, the number of rows with that value."""
    return df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))


def same_group(left: str, right: str, by: Sequence[str]) -> Column:
    """Join condition of two aliased tables on ``by``; null keys are equal."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in by])


def values_at_ranks(counts: DataFrame, by: Sequence[str], value: str,
                    ranks: dict[str, Callable[[Column], Column]], cell_width: float = 1.0) -> DataFrame:
    """One row per group: ``by`` and, for each name in ``ranks``, the value at that rank.

    ``counts`` comes from :func:`tally`.  A rank is a function of the group's
    number of rows; 1 is the smallest value.
    """
    group = [F.col(c) for c in by]
    counts = counts.withColumn("_cell", F.floor(F.col(value) / F.lit(cell_width)))
    cells = counts.groupBy(*by, "_cell").agg(F.sum("n").alias("_n"))
    cells = cells.withColumns({"_end": F.sum("_n").over(Window.partitionBy(*by).orderBy("_cell")),
                               "_rows": F.sum("_n").over(Window.partitionBy(*by))})
    before = F.col("_end") - F.col("_n")
    wanted = {f"_{name}": F.when((rank(F.col("_rows")) > before) & (rank(F.col("_rows")) <= F.col("_end")),
                                 rank(F.col("_rows")) - before) for name, rank in ranks.items()}
    cells = cells.withColumns(wanted).where(F.coalesce(*wanted).isNotNull())

    inside = (counts.alias("v").join(cells.alias("c"), same_group("v", "c", [*by, "_cell"]))
              .select("v.*", *[f"c.{name}" for name in wanted]))
    end = F.sum("n").over(Window.partitionBy(*by, "_cell").orderBy(value))
    return inside.withColumn("_end", end).groupBy(*group).agg(*[
        F.max(F.when((F.col(f"_{name}") > F.col("_end") - F.col("n")) & (F.col(f"_{name}") <= F.col("_end")),
                     F.col(value))).alias(name) for name in ranks])


def medians(counts: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """``by`` and the exact median; of an even number of values, the mean of the middle two."""
    middle = values_at_ranks(counts, by, value, {"low": lambda n: F.floor((n + 1) / 2),
                                                 "high": lambda n: F.floor(n / 2) + 1})
    return middle.select(*by, ((F.col("low") + F.col("high")) / 2).alias(name))
