"""Property checks on generated inputs, against plain Python versions of each rule."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from rillet.functions.text import decimal_or_null, decimal_or_null_sql, java_trim, java_trim_sql, tokens
from rillet.operators import logs, messages
from tests.test_records import mqtt_match
from tests.test_words import java_split

TEXT = st.lists(st.sampled_from(list("ab ,:\t\r-0123456789AZé") + ["  ", "e\u0301"]),
                max_size=16).map("".join)
LEVEL = st.sampled_from(["", "+", "#", "a", "b", "$SYS", "site"])
TOPIC_LEVEL = st.sampled_from(["", "a", "b", "$SYS", "site", "Site"])
SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(TEXT, min_size=40, max_size=60))
def test_tokens_match_single_space_split(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", tokens("line").alias("t")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == java_split(line), line
        assert " ".join(got[i]) == line.rstrip(" ") or (line.strip(" ") == "" and got[i] == [])


@SETTINGS
@given(st.lists(st.lists(LEVEL, min_size=1, max_size=4), min_size=10, max_size=20),
       st.lists(st.lists(TOPIC_LEVEL, min_size=1, max_size=5), min_size=20, max_size=40))
def test_topic_filters_match_level_by_level(spark, filter_levels, topic_levels):
    filters = set()
    for levels in filter_levels:
        if "#" in levels[:-1]:
            continue
        filters.add("/".join(levels))
    topics = sorted({"/".join(levels) for levels in topic_levels})
    df = spark.createDataFrame([(t,) for t in topics], "topic string")
    got = {(r.filter, r.topic) for r in
           messages.topic_filter_matches(df, sorted(filters)).collect()}
    want = {(f, t) for f in filters for t in topics if mqtt_match(f, t)}
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(TEXT, st.builds(
    lambda a, b, c, d, e: f"{a}{b} {c},{d} {e}",
    TEXT, st.sampled_from(["2026-03-01", "", "1-2"]), st.sampled_from(["10:00:00", ""]),
    st.sampled_from(["1", "", "123"]), st.sampled_from(["INFO a.B: x", "WARN b", " :", "E c:d"]))),
    min_size=40, max_size=60))
def test_log_fields_follow_leftmost_greedy_match(spark, lines):
    pattern = re.compile(logs.LOG_PATTERN)
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = {r.i: r for r in logs.structure_logs(df).collect()}
    for i, line in enumerate(lines):
        m = pattern.search(line)
        r = got[i]
        if m and ":" in m.group(4):
            assert (r.message, r.date, r.time, r.logtype, r.source) == (
                m.group(0), m.group(1), m.group(2), m.group(3), m.group(4).split(":")[0])
        else:
            assert r.error is not None and r.message is None


@SETTINGS
@given(st.lists(st.one_of(st.floats(allow_nan=False, allow_infinity=False).map(repr),
                          st.sampled_from(["NaN", "abc", "", "1e999", "-0", "+3.5", ".5", "5.",
                                           "1e5", "1E-3", "0x10", "1d", " 1", "--1"])),
                min_size=30, max_size=50))
def test_decimal_literals(spark, texts):
    literal = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.v, r.w) for r in df.select("i", decimal_or_null("t").alias("v"),
                                              F.expr(decimal_or_null_sql("t")).alias("w")).collect()}
    for i, t in enumerate(texts):
        ok = bool(literal.match(t)) and abs(float(t)) != float("inf")
        assert got[i] == ((float(t),) * 2 if ok else (None, None)), t


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["a", " ", "\t", "\n", "\r", "\x00", "\x1f", "\x21",
                                          "é"]), max_size=8).map("".join), min_size=20,
                max_size=30))
def test_trim_forms_agree(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", java_trim("t").alias("a"), F.expr(java_trim_sql("t")).alias("b")).collect()
    for r in got:
        text = texts[r.i]
        start, end = 0, len(text)
        while start < end and ord(text[start]) <= 0x20:
            start += 1
        while end > start and ord(text[end - 1]) <= 0x20:
            end -= 1
        assert r.a == r.b == text[start:end]
