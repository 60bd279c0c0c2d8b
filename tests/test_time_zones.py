"""Results do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from rillet.operators import kmeans, regression
from rillet.plans import logs, telemetry, words


def _normalised(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.date_format(f.name, "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted(map(repr, df.select(*cols).collect()))


@pytest.mark.parametrize("job", [words.sql_word_count, words.approx_distinct_words,
                                 telemetry.telemetry_to_index,
                                 logs.log_level_counts])
def test_same_rows_in_any_session_zone(spark, small_dir, job):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = _normalised(job(spark, small_dir))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Taipei")
        elsewhere = _normalised(job(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert in_utc == elsewhere


def test_learners_keep_batches_apart_at_clock_changes(spark):
    """Two batches an hour apart show the same wall-clock time when clocks go back."""
    original = spark.conf.get("spark.sql.session.timeZone")
    starts = [1793509200 + h * 3600 for h in range(4)] + [1772948400 + h * 3600 for h in range(4)]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([(t, 1.0, [1.0, 0.5]) for t in starts],
                                     "t long, label double, features array<double>").withColumn(
            "batch_start", F.timestamp_seconds("t"))
        for history in (regression.train_online(rows, 2),
                        kmeans.train_online(rows, [[0.0, 0.0]])):
            found = [r.t for r in history.select(F.unix_seconds("batch_start").alias("t")).collect()]
            assert sorted(found) == sorted(starts)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
