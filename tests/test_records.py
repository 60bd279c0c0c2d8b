import json
import re

import pyarrow.parquet as pq
import pytest

from rillet.operators import logs, messages, points, telemetry
from rillet.operators.routing import good_rows, rejected_rows


def test_log_lines(spark):
    # Made-up log lines covering a good line, leading junk and three rejects.
    lines = ["2016-03-01 12:00:01,123 INFO org.example.Node: started: ok",
             "x 2016-03-01 12:00:02,5 WARN a.B: slow",
             "2016-03-01 12:00:03,000 ERROR no colon here",
             "2016-03-01 12:00:04.000 INFO a.B: dot",
             "at a.B.c(B.java:1)", "", "2016-03-01 12:00:05, INFO a.B: no millis\r"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    out = logs.structure_logs(df).collect()
    assert (out[0].message, out[0].date, out[0].time, out[0].logtype, out[0].source) == (
        lines[0], "2016-03-01", "12:00:01", "INFO", "org.example.Node")
    assert out[1].message == "2016-03-01 12:00:02,5 WARN a.B: slow" and out[1].source == "a.B"
    assert [r.error is None for r in out] == [True, True, False, False, False, False, True]
    assert out[6].message == "2016-03-01 12:00:05, INFO a.B: no millis"
    assert all(r.message is None for r in out if r.error)


def test_log_fields_equal_regex_groups(spark, small_dir):
    table = pq.read_table(f"{small_dir}/log_lines.parquet").to_pydict()
    pattern = re.compile(logs.LOG_PATTERN)
    df = spark.read.parquet(f"{small_dir}/log_lines.parquet")
    got = {(r.path, r.line_no, r.line): r for r in logs.structure_logs(df).collect()}
    for path, no, line in zip(table["path"], table["line_no"], table["line"]):
        r = got[(path, no, line)]
        m = pattern.search(line)
        if m and ":" in m.group(4):
            assert (r.message, r.date, r.time, r.logtype, r.source) == (
                m.group(0), m.group(1), m.group(2), m.group(3), m.group(4).split(":")[0])
        else:
            assert r.error is not None and r.message is None


STAMP = "2026-03-02T00:00:00Z"


def _python_object(text):
    try:
        value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("value,time,readings", [
    ("2016-03-15 20:05:09, 25.5 60.0, cpu:12.5 memory:40.0 disk:71.0", "2016-03-15T12:05:09Z",
     (25.5, 60.0, 12.5, 40.0, 71.0)),
    ("2016-03-15 14:05:09, 25.5 60.0, cpu:12.5 memory:40.0 disk:71.0", "2016-03-15T06:05:09Z",
     (25.5, 60.0, 12.5, 40.0, 71.0)),
    ("2016-03-01 03:00:00, 20.0 55.0, cpu:1 memory:2 disk:3\n", "2016-02-29T19:00:00Z",
     (20.0, 55.0, 1.0, 2.0, 3.0)),
    ("2016-03-15 14:05:09, x 60.0", None, None),
    ("2016-03-15 14:05:09,25.5 60.0,cpu:1 memory:2 disk:3", None, None),
    ("2016-03-15 14:05, 25.5 60.0, cpu:1 memory:2 disk:3", None, None),
    ("2016-03-15 14:05:09, NaN 60.0, cpu:1 memory:2 disk:3", None, None),
    ("2016-03-15 14:05:09, 25.5  60.0, cpu:1 memory:2 disk:3", None, None),
    ("2016-03-15 14:05:09, 25.5 60.0, CPU:1 Mem:2 disk:-999.0 ", "2016-03-15T06:05:09Z",
     (25.5, 60.0, 1.0, 2.0, -999.0)),
    ("", None, None), (None, None, None),
])
def test_telemetry(spark, value, time, readings):
    df = spark.createDataFrame([(value,)], "value string")
    parsed = telemetry.parse_telemetry(df)
    good = good_rows(parsed, ["ts", *telemetry.READINGS]).collect()
    bad = rejected_rows(parsed, ["value"]).collect()
    if readings is None:
        assert not good and len(bad) == 1 and bad[0].error
        return
    assert not bad
    r = good[0]
    assert (r.temp, r.humidity, r.cpu, r.memory, r.disk) == readings
    doc = good_rows(parsed, ["ts", *telemetry.READINGS]).select(
        telemetry.telemetry_document().alias("d")).first().d
    assert json.loads(doc) == {"humidity": readings[1], "temp": readings[0], "cpu": readings[2],
                               "memory": readings[3], "disk": readings[4], "time": time}


@pytest.mark.parametrize("line,labeled,zero_last,label,features", [
    ("1.0,2.0 3.0", True, False, 1.0, [2.0, 3.0]),
    ("1.0,2.0 3.0", True, True, 1.0, [2.0, 0.0]),
    ("1.0,2.0 abc", True, True, 1.0, [2.0, 0.0]),
    ("x,2.0 3.0", False, False, None, [2.0, 3.0]),
    ("1.0,2.0 3.0 ", True, False, 1.0, [2.0, 3.0]),
    ("1.0,2.0  3.0", True, False, None, None),
    ("1.0 2.0 3.0", True, False, None, None),
    ("NaN,2.0", True, False, None, None),
    ("1,2.0,9", True, False, 1.0, [2.0]),
    ("", True, False, None, None),
])
def test_points(spark, line, labeled, zero_last, label, features):
    df = spark.createDataFrame([(line,)], "line string")
    parsed = points.parse_points(df, labeled=labeled, zero_last=zero_last)
    cols = (["label"] if labeled else []) + ["features"]
    good = good_rows(parsed, cols).collect()
    if features is None:
        assert not good
        assert rejected_rows(parsed, ["line"]).first().error
    else:
        assert good[0].features == features
        if labeled:
            assert good[0].label == label


def mqtt_match(topic_filter, topic):
    """Level-by-level subscription matching, written out plainly for the test."""
    f, t = topic_filter.split("/"), topic.split("/")
    if f[0] in ("+", "#") and topic.startswith("$"):
        return False
    for i, level in enumerate(f):
        if level == "#":
            return True
        if i >= len(t):
            return False
        if level != "+" and level != t[i]:
            return False
    return len(f) == len(t)


def test_topic_filters_against_level_matching(spark, small_dir):
    topics = [r.topic for r in spark.read.parquet(f"{small_dir}/mqtt_messages.parquet")
              .select("topic").distinct().collect()]
    topics += ["site", "site/", "site//temperature", "$SYS/x", "/site/1/alarm", "Site/1/door",
               "a/b/door", "site/1/button/2/x", "#", "+"]
    filters = ["site/+/temperature", "site/#", "+/+/door", "#", "site/+/button/+",
               "/site/+/alarm", "site", "$SYS/#", "+"]
    df = spark.createDataFrame([(t,) for t in topics], "topic string")
    got = {(r.filter, r.topic) for r in messages.topic_filter_matches(df, filters).collect()}
    want = {(f, t) for f in filters for t in topics if mqtt_match(f, t)}
    assert got == want


def test_topic_prefixes(spark):
    assert messages.topic_prefix("site/+/temperature") == ("site/", False)
    assert messages.topic_prefix("site/#") == ("site", False)
    assert messages.topic_prefix("#") == ("", False)
    assert messages.topic_prefix("a/b") == ("a/b", True)
    assert messages.topic_prefix("/site/+/alarm") == ("/site/", False)
    # Made-up topics: the prefix predicate must never drop a match.
    topics = ["site", "site/", "site/1/temperature", "site//temperature", "sitex/1/temperature",
              "/site/1/alarm", "a/b", "a/b/c"]
    df = spark.createDataFrame([(t,) for t in topics], "topic string")
    for f in ["site/+/temperature", "site/#", "#", "a/b", "/site/+/alarm", "+/b"]:
        got = sorted(r.topic for r in messages.filter_topic(df, f).collect())
        assert got == sorted(t for t in topics if mqtt_match(f, t)), f
