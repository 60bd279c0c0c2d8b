"""Text expressions: space tokenisation, UTF-8 repair, number literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal literal: optional sign, digits, optional fraction and exponent.
DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line) -> Column:
    """Split on single U+0020 spaces the way ``String.split(" ")`` does.

    Leading and inner empty tokens stay, trailing ones are dropped, an empty
    line gives one empty token and a line of spaces only gives none.  Tabs,
    carriage returns and other white space are ordinary characters.
    """
    line = _col(line)
    stripped = F.rtrim(line, F.lit(" "))
    return (F.when((line != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ")))


def decode_utf8(raw) -> Column:
    """Bytes to text; each maximal invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(raw).cast("string"))


# Characters U+0000 to U+0020: spaces, tabs, carriage returns, newlines, controls.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def java_trim(s) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, CR, LF)."""
    return F.btrim(_col(s), F.lit(CONTROL_AND_SPACE))


def is_decimal_literal(s) -> Column:
    """True when the text is a finite decimal literal (``NaN`` and ``abc`` are not)."""
    s = _col(s)
    return F.coalesce(s.rlike(DECIMAL_LITERAL), F.lit(False))


def decimal_or_null(s) -> Column:
    """The value of a finite decimal literal as a double, else null.

    The literal check rules out ``NaN`` and ``Infinity``; the bound rules out
    literals too large for a double, such as ``1e999``.
    """
    s = _col(s)
    value = s.try_cast("double")
    return F.when(is_decimal_literal(s) & (F.abs(value) < F.lit(float("inf"))), value)


# The same rules as SQL text, for jobs that build a whole parse as a few
# ``selectExpr`` stages: one call into Spark per stage instead of one per
# column operation.
CONTROL_AND_SPACE_SQL = "'" + "".join("\\u%04x" % i for i in range(0x21)) + "'"
DECIMAL_LITERAL_SQL = "'" + DECIMAL_LITERAL.replace("\\", "\\\\") + "'"


def java_trim_sql(expr: str) -> str:
    return f"btrim({expr}, {CONTROL_AND_SPACE_SQL})"


def decimal_or_null_sql(expr: str) -> str:
    value = f"try_cast({expr} AS DOUBLE)"
    return (f"CASE WHEN coalesce({expr} RLIKE {DECIMAL_LITERAL_SQL}, false) "
            f"AND abs({value}) < double('Infinity') THEN {value} END")
