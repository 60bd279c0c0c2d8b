"""Route parsed rows to a good output and a rejects output.

Parsers add a nullable ``error`` column.  A plain ``where(error IS NULL)``
would be pushed below the parse by the optimizer, which then inlines the
whole parse into the filter and evaluates it twice per row.  Routing through
a zero-or-one-row generator keeps the parse computed once: the condition is
evaluated where the parsed columns are, and nothing is pushed past it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _route(df: DataFrame, columns: Sequence[str], keep_good: bool) -> DataFrame:
    row = F.struct(*[F.col(c) for c in columns], F.col("error"))
    test = (lambda r: r["error"].isNull()) if keep_good else (lambda r: r["error"].isNotNull())
    out = df.select(F.inline(F.filter(F.array(row), test)))
    return out.drop("error") if keep_good else out


def good_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows without an error, as the given columns."""
    return _route(df, columns, keep_good=True)


def rejected_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with an error, as the given columns plus ``error``."""
    return _route(df, columns, keep_good=False)
