"""Small made-up tables with results worked out by hand."""

import datetime as dt
import random
import statistics

import pytest

from rillet.operators import kmeans, ranks
from rillet.operators import logs as log_ops
from rillet.plans import logs, messages, telemetry, words
from rillet.sources import read_log_files
from rillet.sources.tables import SCHEMAS, table_path

UTC = dt.timezone.utc


def at(hour, minute=0, second=0):
    return dt.datetime(2026, 3, 2, hour, minute, second, tzinfo=UTC)


@pytest.fixture
def land(spark, tmp_path):
    """Write rows as a landed table; returns the folder."""
    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)
    return write


def rows(df):
    """Rows as sorted tuples, times as UTC hour, minute and second."""
    def plain(v):
        if isinstance(v, dt.datetime):
            v = v.astimezone(UTC)
            return (v.hour, v.minute, v.second)
        return v
    return sorted((tuple(map(plain, r)) for r in df.collect()), key=repr)


def test_log_batches_and_levels(spark, land):
    good = "2026-03-01 10:00:00,1 {} a.B: text"
    folder = land("log_lines", [
        ("/a", 1, good.format("INFO"), at(1, 0, 1)), ("/a", 1, good.format("INFO"), at(1, 0, 1)),
        ("/a", 2, good.format("ERROR"), at(1, 0, 2)), ("/a", 3, "at x.Y(Z.java:1)", at(1, 0, 2)),
        ("/b", 1, good.format("INFO"), at(1, 0, 3)), ("/b", 2, good.format("INFO"), at(2))])
    assert rows(logs.multi_output_batches(spark, folder)) == [
        ((1, 0, 0), 2, 1), ((1, 0, 3), 1, 0), ((2, 0, 0), 1, 0)]
    assert rows(logs.log_levels_by_source(spark, folder)) == [
        ("a.B", "ERROR", (1, 0, 0), 1), ("a.B", "INFO", (1, 0, 0), 2), ("a.B", "INFO", (2, 0, 0), 1)]


def test_top_words_break_ties_by_bytes(spark, land):
    folder = land("socket_lines", [(1, "s", "b a b ", at(1)), (2, "s", "", at(1)), (3, "s", "Z é", at(1))])
    assert rows(words.top_words(spark, folder)) == [
        (1, "b", 2), (2, "", 1), (3, "Z", 1), (4, "a", 1), (5, "é", 1)]


def test_redelivery_rate(spark, land):
    folder = land("queue_messages", [("q", b"", 1, False, at(1, 5)), ("q", b"", 2, True, at(1, 59)),
                                     ("q", b"", 3, False, at(2)), ("Q", b"", 4, True, at(1))])
    assert rows(messages.queue_redelivery_rate(spark, folder)) == [
        ("Q", (1, 0, 0), 1, 1, 1.0), ("q", (1, 0, 0), 2, 1, 0.5), ("q", (2, 0, 0), 1, 0, 0.0)]


def test_telemetry_examples_and_health(spark, land):
    first = b"2026-03-02 09:00:00, 20.0 55.0, cpu:1 memory:2 disk:3"
    folder = land("kafka_messages", [
        (b"d", first, "telemetry", 0, 1, at(1), 0), (b"d", first, "telemetry", 0, 1, at(1), 0),
        (b"d", b"2026-03-02 09:00:01, 30.0 50.0, cpu:4 memory:5 disk:6", "telemetry", 0, 2, at(1, 1), 0),
        (None, b"broken", "telemetry", 1, 1, at(1), 0), (b"d", first, "words", 0, 3, at(1), 0)])
    assert rows(telemetry.telemetry_features(spark, folder)) == [
        (0, 1, (1, 0, 0), 20.0, [2.0, 1.0]), (0, 2, (1, 0, 1), 30.0, [5.0, 4.0])]
    assert rows(telemetry.telemetry_features_wide(spark, folder)) == [
        (0, 1, 20.0, [55.0, 1.0, 2.0, 3.0]), (0, 2, 30.0, [50.0, 4.0, 5.0, 6.0])]
    health = telemetry.telemetry_device_health(spark, folder)
    found = {r.device: r for r in health.collect()}
    assert found["d"].readings == 2 and found[None].readings == 0
    assert 25.0 in found["d"].asDict().values()


def test_lines_of_large_files_are_numbered_across_blocks(spark, tmp_path):
    texts = {"a.log": [f"line {i}" * (i % 4) for i in range(500)], "b.log": ["only"]}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "700")
        lines = read_log_files(spark, str(tmp_path), stream=False)
        found = {(r.path.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set(key, before)
    assert found == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, 1)}


def test_exact_ranks_match_sorting(spark):
    rng = random.Random(4)
    values = {group: [rng.choice([rng.gauss(0, 5), 1.5, -3.0, 1e300]) for _ in range(n)]
              for group, n in (("a", 1), ("b", 2), (None, 501), ("c", 1000))}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double")
    counts = ranks.tally(df, ["g"], "v")
    assert {r.g: r.m for r in ranks.medians(counts, ["g"], "v", "m").collect()} == {
        g: statistics.median(vs) for g, vs in values.items()}


def reading(hour, temp, key=b"d", offset=0, minute=0, arrived=None):
    """A made-up telemetry record of a device eight hours ahead of UTC."""
    value = f"2026-03-02 {hour + 8:02d}:{minute:02d}:00, {temp} 50.0, cpu:1 memory:2 disk:3".encode()
    return (key, value, "telemetry", 0, offset, arrived or at(hour, minute, 1), 0)


def test_device_reports(spark, land):
    late = reading(1, 99.0, offset=3, arrived=at(5))
    records = [reading(1, 20.0, offset=1), reading(3, 21.0, offset=2), late, late,
               *[reading(4, 20.0 + i % 3, offset=10 + i, minute=i) for i in range(9)],
               reading(2, 5.0, None, 4), reading(2, 7.0, b"", 5), (b"x", None, "telemetry", 0, 6, at(6), 0)]
    folder = land("kafka_messages", records)
    assert rows(telemetry.telemetry_device_status(spark, folder).select("device", "ts", "temp")) == [
        ("", (2, 0, 0), 7.0), ("d", (4, 8, 0), 22.0)]
    found = telemetry.telemetry_late_readings(spark, folder).drop("day")
    assert rows(found) == [("", 1, 0, 1.0, 1.0), ("d", 12, 1, 14400.0, 14400.0), (None, 1, 0, 1.0, 1.0)]
    assert rows(telemetry.telemetry_temperature_outliers(spark, folder).select("offset", "temp", "usual_temp")) == [
        (3, 99.0, 21.0)]


GOOD = "2026-03-01 10:00:00,1 ERROR a.B:{}"


def test_log_events_keep_their_traces(spark, land):
    lines = [("/a", 1, "early", at(1)), ("/a", 2, GOOD.format(" first"), at(1)), ("/a", 3, "at x", at(1)),
             ("/a", 3, "at x", at(1)), ("/a", 5, "", at(1)), ("/a", 9, GOOD.format(" second"), at(1)),
             ("/b", 1, "only junk", at(1))]
    folder = land("log_lines", lines)
    want = [("/a", 2, 2, "at x\n"), ("/a", 9, 0, None)]
    assert rows(logs.log_events_with_traces(spark, folder).select("path", "line_no", "extra_lines", "trace")) == want
    for block in (1, 2, 4):      # an event may reach over several blocks
        placed = log_ops.with_event_line(logs.structured(spark, folder), block_lines=block)
        assert rows(log_ops.events_with_traces(placed).select("path", "line_no", "extra_lines", "trace")) == want
        assert rows(placed.where("event_line IS NULL").select("path", "line_no")) == [("/a", 1), ("/b", 1)]


def test_message_templates(spark, land):
    folder = land("log_lines", [
        ("/a", 1, GOOD.format(" retry 3 of 5: timeout"), at(1)), ("/b", 1, GOOD.format(" retry 14 of 5: timeout"), at(2)),
        ("/b", 2, GOOD.format("[trace=0f3a] é1x"), at(3)), ("/b", 2, GOOD.format("[trace=0f3a] é1x"), at(3))])
    assert rows(logs.log_message_templates(spark, folder)) == [
        ("ERROR", "a.B", " retry # of #: timeout", 2, 2, (1, 0, 0), (2, 0, 0)),
        ("ERROR", "a.B", "[trace=#] é#", 1, 1, (3, 0, 0), (3, 0, 0))]


def test_cluster_counts(spark):
    rng = random.Random(2)
    corners = [(0.0, 0.0), (10.0, 0.0), (0.0, 10.0)]
    points = [([x + rng.gauss(0, 0.1), y + rng.gauss(0, 0.1)],) for x, y in corners for _ in range(100)]
    points.append(([1e4, 1e4],))     # one far point decides the best centres
    costs = {r.k: r.cost for r in kmeans.compare_cluster_counts(
        spark.createDataFrame(points, "features array<double>"), range(2, 6)).collect()}
    assert costs[4] < 0.03 and costs[5] <= costs[4] * 1.01 and 10 < costs[3] < costs[2] < 70
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "features array<double>")
    assert [(len(r.centers), r.cost) for r in kmeans.compare_cluster_counts(same, [2]).collect()] == [(2, 0.0)]
    assert kmeans.compare_cluster_counts(same.limit(0)).count() == 0
