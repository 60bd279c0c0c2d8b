"""Text that looks right but is not, and times around clock changes."""

import json

import pytest
from pyspark.sql import functions as F
from rillet.functions.text import decimal_or_null
from rillet.functions.time import utc_stamp
from rillet.operators.messages import matches_topic
from rillet.streaming.learning import latest_weights


STAMPED = [
    ('{"a":{"b":1,"b":2},"c":3}', '{"a":{"b":1,"b":2},"c":3,"t":"now"}'),
    ('{"n":12345678901234567890123456789012345678901234567890}',
     '{"n":12345678901234567890123456789012345678901234567890,"t":"now"}'),
    ('{"t":1}', '{"t":"now"}'), ('{}', '{"t":"now"}'), (' { } \n', '{ "t":"now"}'), ('{"t":1,"a":2}', '{"a":2,"t":"now"}'),
    ('{"a":2, "t":{"t":[1,"}"]} }', '{"a":2,"t":"now"}'), ('{"t":1,"a":[{"t":1}],"t":2,"b":1e400}',
                                                         '{"a":[{"t":1}],"b":1e400,"t":"now"}'),
    ('{"\\u0074":1,"x\\"y":"\\\\"}', '{"x\\"y":"\\\\","t":"now"}'), ('{"a":"t","s":"\\",\\"t\\":1"}',
                                                                  '{"a":"t","s":"\\",\\"t\\":1","t":"now"}'),
    ('{"t":1} {"b":1}', None), ('{"a":1}]', None), ('{"a":01}', None), ('{"a":NaN}', None), ('["t"]', None), ('', None),
    (None, None), ('{"a":1', None), ('{"a":"x\ty"}', None)]


def test_trailing_line_breaks_do_not_match(spark):
    row = spark.range(1).select(decimal_or_null(F.lit("3.0\r")), decimal_or_null(F.lit("3.0\n")),
                                decimal_or_null(F.lit("3.0")), matches_topic(F.lit("a/b\n"), "+/b"),
                                matches_topic(F.lit("a/b"), "+/b")).first()
    assert tuple(row) == (None, None, 3.0, False, True)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Taipei"])
def test_utc_stamp_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for text in ("2026-03-08T02:30:00Z", "2026-03-08T07:30:00Z", "2026-11-01T05:30:00Z", "2026-11-01T06:30:59Z"):
            assert spark.range(1).select(utc_stamp(F.lit(text).cast("timestamp"))).first()[0] == text
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_unreadable_models_are_an_error(spark, tmp_path):
    assert latest_weights(spark, str(tmp_path / "none"), 5, 2) == [0.0, 0.0]
    (tmp_path / "part-0.parquet").write_bytes(b"made up, not a Parquet file")
    with pytest.raises(Exception):
        latest_weights(spark, str(tmp_path), 5, 2)
