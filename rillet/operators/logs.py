"""Application log lines to structured records and index documents.

A good line holds a match of :data:`LOG_PATTERN` – date, time with a
comma before the milliseconds, an upper-case level, and the rest of the line
– whose rest contains a colon.  The leftmost match is used with greedy
groups, so leading junk before the date is not part of ``message`` and the
rest stops at a carriage return or newline.  ``source`` is the rest up to
its first colon.  Other lines keep null fields and carry an ``error``.

The pattern runs once per line.  Each group ends at a fixed delimiter that
the group itself cannot contain (space, comma, space, space), so the groups
are cut from the matched text with plain string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.routing import good_rows, rejected_rows

# Date, time (milliseconds dropped), level and the rest of a log line.
LOG_PATTERN = r"([0-9-]*) ([0-9:]*),[0-9]* ([A-Z]*) ([^\r\n]*)"

FIELDS = ("message", "date", "time", "logtype", "source")


def _after(text, head):
    """``text`` without ``head`` and the one delimiter that follows it."""
    return F.substring(text, F.length(head) + 2, 1 << 30)


def structure_logs(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``message, date, time, logtype, source`` and ``error`` to every row."""
    m = F.col("_m")
    cut = df.withColumn("_m", F.regexp_extract(F.col(line), LOG_PATTERN, 0))
    cut = cut.withColumn("_date", F.substring_index(m, " ", 1))
    cut = cut.withColumn("_t", _after(m, F.col("_date")))
    cut = cut.withColumn("_time", F.substring_index(F.col("_t"), ",", 1))
    cut = cut.withColumn("_lv", F.substring(_after(F.col("_t"), F.col("_time")),
                                            F.instr(_after(F.col("_t"), F.col("_time")), " ") + 1,
                                            1 << 30))
    cut = cut.withColumn("_level", F.substring_index(F.col("_lv"), " ", 1))
    cut = cut.withColumn("_rest", _after(F.col("_lv"), F.col("_level")))
    error = (F.when(F.col(line).isNull(), F.lit("null line"))
             .when(m == "", F.lit("no date, time, level and source"))
             .when(F.instr(F.col("_rest"), ":") == 0, F.lit("no colon after the source")))
    cut = cut.withColumn("error", error)
    good = F.col("error").isNull()
    values = {"message": m, "date": F.col("_date"), "time": F.col("_time"),
              "logtype": F.col("_level"),
              "source": F.substring_index(F.col("_rest"), ":", 1)}
    out = cut.withColumns({k: F.when(good, v) for k, v in values.items()})
    return out.drop("_m", "_date", "_t", "_time", "_lv", "_level", "_rest")


def split_rejects(structured: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows and rejected rows (with ``error``) of :func:`structure_logs`."""
    columns = [c for c in structured.columns if c != "error"]
    return good_rows(structured, columns), rejected_rows(structured, columns)


def log_document(prefix: str = "") -> F.Column:
    """The JSON document indexed for a good line: its five string fields."""
    return F.to_json(F.struct(*[F.col(prefix + f).alias(f) for f in FIELDS]))


# A run of ASCII letters and digits with a digit in it. The run is entered at its start only and
# its letters are never given back, so a long word without digits costs one pass.
VARIABLE_PART = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def message_template(message: str = "message", source: str = "source") -> Column:
    """The text after the source's colon, with numbers and ids replaced by ``#``."""
    rest = _after(F.col(message), F.substring_index(message, " ", 3))
    return F.regexp_replace(_after(rest, F.col(source)), VARIABLE_PART, "#")


def message_templates(good: DataFrame) -> DataFrame:
    """Lines, files and first and last ``modified_at`` per level, source and message template.

    ``good`` holds distinct good lines.  They are counted per file first, so a
    template that most lines share is combined before the shuffle and no set of
    file names is held in memory.
    """
    key = ["logtype", "source", "template"]
    per_file = good.withColumn("template", message_template()).groupBy(*key, "path").agg(
        F.count(F.lit(1)).alias("n"), F.min("modified_at").alias("first"), F.max("modified_at").alias("last"))
    return per_file.groupBy(*key).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


BLOCK_LINES = 50_000


def with_event_line(structured: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Distinct lines with ``event_line``, the number of the good line that they belong to.

    A good line belongs to itself, any other line to the last good line before it
    in its file, or to none (null).  Files are cut into blocks of line numbers,
    and each block is told the last good line before it, so one very large
    file is spread over many tasks.
    """
    good_line = F.when(F.col("error").isNull(), F.col("line_no"))
    structured = structured.withColumn("_block", F.floor(F.col("line_no") / block_lines))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (structured.groupBy("path", "_block").agg(F.max(good_line).alias("_last"))
              .select("path", "_block", F.max("_last").over(earlier).alias("_before")))
    inside = Window.partitionBy("path", "_block").orderBy("line_no")
    return (structured.dropDuplicates(["path", "line_no"]).join(before, ["path", "_block"])
            .withColumn("event_line", F.coalesce(F.max(good_line).over(inside), "_before"))
            .drop("_block", "_before"))


def events_with_traces(lines: DataFrame) -> DataFrame:
    """One row per good line of :func:`with_event_line`, with the lines that follow it as ``trace``."""
    good = F.col("error").isNull()
    events = lines.where(F.col("event_line").isNotNull()).groupBy("path", F.col("event_line").alias("line_no")).agg(
        F.max(F.when(good, F.struct("logtype", "source", "message"))).alias("head"),
        F.sort_array(F.collect_list(F.when(~good, F.struct("line_no", "line")))).alias("more"))
    trace = F.when(F.size("more") > 0, F.array_join(F.transform("more", lambda m: m["line"]), "\n"))
    return events.select("path", "line_no", "head.*", F.size("more").cast("bigint").alias("extra_lines"),
                         trace.alias("trace"))
