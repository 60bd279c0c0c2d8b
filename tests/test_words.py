import collections

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.functions.text import decode_utf8, tokens
from rillet.operators import state, words
from rillet.plans import words as word_jobs


def java_split(line):
    """Splitting on one space as String.split does: trailing empty tokens dropped."""
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts if line != "" else [""]


@pytest.mark.parametrize("line,expected", [
    ("a b", ["a", "b"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]),
    ("", [""]), (" ", []), ("a\tb", ["a\tb"]), ("a\r", ["a\r"]), ("   x  y ", ["", "", "", "x", "", "y"]),
])
def test_tokens_follow_single_space_split(spark, line, expected):
    got = spark.createDataFrame([(line,)], "line string").select(tokens("line")).first()[0]
    assert got == expected == java_split(line)


def test_decode_replaces_invalid_bytes(spark):
    raw = [bytes([0xff, 0x41]), b"", "café".encode(), bytes([0xe6, 0xb0]), None]
    df = spark.createDataFrame([(r,) for r in raw], "b binary")
    got = [r[0] for r in df.select(decode_utf8("b")).collect()]
    assert got == ["�A", "", "café", "�", None]


def test_running_count_with_seed(spark):
    # Three one-second batches of made-up lines and the seeds hello=1, world=1.
    rows = [(1, "hello a hello", "2026-03-02 00:00:00"), (2, "a b", "2026-03-02 00:00:01"),
            (3, "hello", "2026-03-02 00:00:02")]
    lines = spark.createDataFrame(rows, "line_id long, line string, ts string").withColumn(
        "received_at", F.to_timestamp("ts"))
    seeds = spark.createDataFrame([("hello", 1), ("world", 1)], "word string, seed long")
    tok = words.tokenize(lines, keep=["line_id", "received_at"], token="word")
    got = state.running_count(tok, "word", ["received_at", "line_id", "position"], seed=seeds)
    result = sorted((r.line_id, r.position, r.word, r["count"]) for r in got.collect())
    assert result == [(1, 0, "hello", 2), (1, 1, "a", 1), (1, 2, "hello", 3), (2, 0, "a", 2),
                      (2, 1, "b", 1), (3, 0, "hello", 4)]


def test_running_count_splits_hot_word_across_buckets(spark):
    # One made-up word repeated over many seconds: counts must run 1..n in order.
    rows = [(i, "hot hot", f"2026-03-02 00:00:{i % 60:02d}") for i in range(120)]
    lines = spark.createDataFrame(rows, "line_id long, line string, ts string").withColumn(
        "received_at", F.to_timestamp("ts"))
    tok = words.tokenize(lines, keep=["line_id", "received_at"], token="word")
    got = state.running_count(tok, "word", ["received_at", "line_id", "position"])
    ordered = sorted(got.collect(), key=lambda r: (r.received_at, r.line_id, r.position))
    assert [r["count"] for r in ordered] == list(range(1, 241))


def _socket_tokens(folder):
    table = pq.read_table(f"{folder}/socket_lines.parquet").to_pydict()
    return [t for line in table["line"] for t in java_split(line)]


def test_heavy_hitters_report_every_frequent_word(spark, small_dir):
    toks = _socket_tokens(small_dir)
    exact = collections.Counter(toks)
    n = len(toks)
    got = {r.word: r["count"] for r in word_jobs.heavy_hitter_words(spark, small_dir).collect()}
    for word, c in exact.items():
        if c >= 0.01 * n:
            assert word in got
    for word, c in got.items():
        assert exact[word] >= 0.009 * n
        assert abs(c - exact[word]) <= 0.001 * n


def test_approx_distinct_within_five_percent(spark, mid_dir):
    table = pq.read_table(f"{mid_dir}/socket_lines.parquet").to_pydict()
    per_day = collections.defaultdict(set)
    counts = collections.Counter()
    for line, ts in zip(table["line"], table["received_at"]):
        for t in java_split(line):
            per_day[ts.date()].add(t)
            counts[ts.date()] += 1
    got = {r.day: r for r in word_jobs.approx_distinct_words(spark, mid_dir).collect()}
    assert set(got) == set(per_day)
    for day, seen in per_day.items():
        assert got[day].tokens == counts[day]
        assert abs(got[day].distinct_words - len(seen)) <= 0.05 * len(seen)


def test_batch_preview_laws(spark, small_dir):
    shown = word_jobs.batch_preview(spark, small_dir).collect()
    ids = [r.line_id for r in shown]
    assert len(ids) == len(set(ids))
    table = pq.read_table(f"{small_dir}/socket_lines.parquet").to_pydict()
    per_batch = collections.Counter(ts.replace(microsecond=0) for ts in table["received_at"])
    got = collections.Counter(r.batch_start for r in shown)
    assert {k.replace(tzinfo=None): v for k, v in got.items()} == {
        k.replace(tzinfo=None): min(10, v) for k, v in per_batch.items()}


def test_batch_show_header_and_limit(spark, small_dir):
    shown = word_jobs.batch_show(spark, small_dir)
    counts = word_jobs.sql_word_count(spark, small_dir)
    per_batch = {r.batch_start: r.n for r in counts.groupBy("batch_start").agg(
        F.count("*").alias("n")).collect()}
    rows = shown.collect()
    got = collections.Counter(r.batch_start for r in rows)
    assert got == {k: min(20, v) for k, v in per_batch.items()}
    r = rows[0]
    end_ms = int(r.batch_start.timestamp() * 1000) + 1000
    assert r.header == f"========= {end_ms} ms========="


def test_sliding_windows_by_source(spark, small_dir):
    from rillet.operators import windows
    table = pq.read_table(f"{small_dir}/socket_lines.parquet").to_pydict()
    rows = sorted(zip(table["received_at"], table["line_id"], table["source"], table["line"]))
    expected = collections.defaultdict(list)
    for ts, line_id, source, line in rows:
        pane = int(ts.timestamp() * 1_000_000) // 5_000_000 * 5
        for k in range(6):
            expected[(source, pane - 5 * k)].append(line)
    df = spark.read.parquet(f"{small_dir}/socket_lines.parquet")
    got = windows.sliding_concat(df, "received_at", "line", order=["line_id"], by=["source"])
    result = {(r.source, int(r.window_start.timestamp())): (r.n, r.lines) for r in got.collect()}
    assert result == {k: (len(v), ",".join(v)) for k, v in expected.items()}
    counts = windows.sliding_count(words.tokenize(df, keep=["source", "received_at"], token="word"),
                                   "received_at", by=["source"])
    per_key = collections.Counter()
    for ts, _, source, line in rows:
        pane = int(ts.timestamp() * 1_000_000) // 5_000_000 * 5
        for k in range(6):
            for token in java_split(line):
                per_key[(source, pane - 5 * k, token)] += 1
    assert {(r.source, int(r.window_start.timestamp()), r.word): r["count"]
            for r in counts.collect()} == dict(per_key)
