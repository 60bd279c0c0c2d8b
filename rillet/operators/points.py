"""Point lines ``<label>,<f1> <f2> …`` to labels and feature arrays.

The line is split on commas; field 0 is the label and field 1, split on
single spaces with trailing empty tokens dropped, gives the features.
Every value must be a finite decimal literal, so an empty token from a
doubled space, ``abc`` or ``NaN`` rejects the line.  ``zero_last`` keeps the
legacy reading in which the last feature is never parsed and is always 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import decimal_or_null, tokens


def parse_points(df: DataFrame, line: str = "line", labeled: bool = True,
                 zero_last: bool = False) -> DataFrame:
    """Add ``label`` (when ``labeled``), ``features`` and ``error``."""
    text = F.col(line)
    fields = F.split(text, ",")
    has_comma = F.coalesce(F.instr(text, ",") > 0, F.lit(False))
    toks = tokens(F.get(fields, 1))
    if zero_last:
        n = F.size(toks)
        head = F.slice(toks, 1, F.greatest(n - 1, F.lit(0)))
        parsed = F.transform(head, decimal_or_null)
        feats = F.when(n > 0, F.concat(parsed, F.array(F.lit(0.0)))).otherwise(parsed)
        checked = parsed
    else:
        feats = F.transform(toks, decimal_or_null)
        checked = feats
    bad_feature = F.exists(checked, lambda x: x.isNull())
    label = decimal_or_null(F.get(fields, 0))
    error = (F.when(text.isNull(), F.lit("null line"))
             .when(~has_comma, F.lit("no comma between label and features"))
             .when(F.lit(labeled) & label.isNull(), F.lit("label is not a finite number"))
             .when(bad_feature, F.lit("a feature is empty or not a finite number")))
    out = df.withColumn("error", error)
    good = F.col("error").isNull()
    cols = {"features": F.when(good, feats)}
    if labeled:
        cols = {"label": F.when(good, label), **cols}
    return out.withColumns(cols)
