"""Log-file jobs over ``log_lines``: structure, rejects, documents, per-batch counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import batches, logs
from rillet.sources.tables import read_table

LOG_BATCH_SECONDS = 3.0

# Good lines: the leftmost match of the log pattern with a colon in its rest.
LOG_FIELDS_CTE = r"""
WITH m AS (
  SELECT *, regexp_matches(line, '([0-9-]*) ([0-9:]*),[0-9]* ([A-Z]*) ([^\r\n]*)') AS matched,
         regexp_extract(line, '([0-9-]*) ([0-9:]*),[0-9]* ([A-Z]*) ([^\r\n]*)', 4) AS rest
  FROM log_lines
), s AS (
  SELECT *, matched AND strpos(rest, ':') > 0 AS good,
         regexp_extract(line, '([0-9-]*) ([0-9:]*),[0-9]* ([A-Z]*) ([^\r\n]*)', 0) AS g0,
         regexp_extract(line, '([0-9-]*) ([0-9:]*),[0-9]* ([A-Z]*) ([^\r\n]*)', 1) AS g1,
         regexp_extract(line, '([0-9-]*) ([0-9:]*),[0-9]* ([A-Z]*) ([^\r\n]*)', 2) AS g2,
         regexp_extract(line, '([0-9-]*) ([0-9:]*),[0-9]* ([A-Z]*) ([^\r\n]*)', 3) AS g3,
         split_part(rest, ':', 1) AS src
  FROM m
), d AS (SELECT DISTINCT ON (path, line_no) * FROM s)
"""


def structured(spark: SparkSession, folder: str) -> DataFrame:
    return logs.structure_logs(read_table(spark, folder, "log_lines"))


def structure_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line split into message, date, time, level and source, or an error."""
    return structured(spark, folder).select("path", "line_no", *logs.FIELDS, "error")


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot be structured, with the reason."""
    _, bad = logs.split_rejects(structured(spark, folder))
    return bad.select("path", "line_no", "line", "error")


LOG_REJECTS_SQL = LOG_FIELDS_CTE + """
SELECT path, line_no, line,
       CASE WHEN matched THEN 'no colon after the source'
            ELSE 'no date, time, level and source' END AS error
FROM s WHERE NOT good
"""


def good_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct good lines: copies of a landed file share (path, line_no).

    Parsing and filtering run before the dedup shuffle, so rejects are never
    shuffled and copies collapse map-side.
    """
    good, _ = logs.split_rejects(structured(spark, folder))
    return good.dropDuplicates(["path", "line_no"])


def log_files_to_index(spark: SparkSession, folder: str) -> DataFrame:
    """One structured record per distinct good line, as indexed."""
    return good_lines(spark, folder).select("path", "line_no", *logs.FIELDS)


LOG_FILES_TO_INDEX_SQL = LOG_FIELDS_CTE + """
SELECT path, line_no, g0 AS message, g1 AS date, g2 AS time, g3 AS logtype, src AS source
FROM d WHERE good
"""


def log_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON document indexed for each distinct good line."""
    return good_lines(spark, folder).select("path", "line_no",
                                            logs.log_document().alias("document"))


def log_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct good lines per level in each 3-second batch of file modification time."""
    lines, _ = logs.split_rejects(structured(spark, folder))
    slim = (batches.with_batches(lines.select("path", "line_no", "logtype", "modified_at"),
                                 "modified_at", LOG_BATCH_SECONDS)
            .dropDuplicates(["path", "line_no"]))
    return slim.groupBy("batch_start", "logtype").agg(F.count(F.lit(1)).alias("n"))


LOG_LEVEL_COUNTS_SQL = LOG_FIELDS_CTE + """
SELECT to_timestamp((epoch_us(modified_at) // 3000000) * 3) AS batch_start, g3 AS logtype,
       count(*) AS n
FROM d WHERE good GROUP BY ALL
"""


def multi_output_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Good and rejected distinct lines per 3-second batch (the batch summary)."""
    lines = structured(spark, folder).select("path", "line_no", "modified_at", "error")
    slim = (batches.with_batches(lines, "modified_at", LOG_BATCH_SECONDS)
            .dropDuplicates(["path", "line_no"]))
    return slim.groupBy("batch_start").agg(
        F.count_if(F.col("error").isNull()).alias("good"),
        F.count_if(F.col("error").isNotNull()).alias("rejected"))


MULTI_OUTPUT_BATCHES_SQL = LOG_FIELDS_CTE + """
SELECT to_timestamp((epoch_us(modified_at) // 3000000) * 3) AS batch_start,
       count(*) FILTER (WHERE good) AS good, count(*) FILTER (WHERE NOT good) AS rejected
FROM d GROUP BY ALL
"""


def log_levels_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct good lines per source, level and hour of file modification time.

    A source whose ERROR or FATAL share jumps is the first place to look.
    """
    lines, _ = logs.split_rejects(structured(spark, folder))
    slim = (batches.with_batches(lines.select("path", "line_no", "source", "logtype",
                                              "modified_at"), "modified_at", 3600.0)
            .dropDuplicates(["path", "line_no"]))
    return (slim.withColumnRenamed("batch_start", "hour").groupBy("source", "logtype", "hour")
            .agg(F.count(F.lit(1)).alias("n")))


LOG_LEVELS_BY_SOURCE_SQL = LOG_FIELDS_CTE + """
SELECT src AS source, g3 AS logtype,
       to_timestamp((epoch_us(modified_at) // 3600000000) * 3600) AS hour, count(*) AS n
FROM d WHERE good GROUP BY ALL
"""


def log_message_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Good lines grouped by messages that differ only in numbers and ids."""
    return logs.message_templates(good_lines(spark, folder))


LOG_MESSAGE_TEMPLATES_SQL = LOG_FIELDS_CTE + """
SELECT g3 AS logtype, src AS source,
       regexp_replace(substr(rest, strpos(rest, ':') + 1), '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS template,
       count(*) AS n, count(DISTINCT path) AS files, min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM d WHERE good GROUP BY ALL
"""


def log_events_with_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Each good line with the stack trace or other lines that follow it."""
    return logs.events_with_traces(logs.with_event_line(structured(spark, folder))).select(
        "path", "line_no", "logtype", "source", "message", "extra_lines", "trace")


LOG_EVENTS_WITH_TRACES_SQL = LOG_FIELDS_CTE + r"""
, e AS (
  SELECT *, max(CASE WHEN good THEN line_no END) OVER (PARTITION BY path ORDER BY line_no) AS event_line FROM d
)
SELECT path, event_line AS line_no, max(g3) FILTER (WHERE good) AS logtype, max(src) FILTER (WHERE good) AS source,
       max(g0) FILTER (WHERE good) AS message, count(*) FILTER (WHERE NOT good) AS extra_lines,
       string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT good) AS trace
FROM e WHERE event_line IS NOT NULL GROUP BY path, event_line
"""
