"""Jobs without reference SQL, checked on real tables against direct Python versions."""

import collections
import datetime as dt
import json
import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from rillet.operators import logs as log_ops
from rillet.plans import logs, messages, models, points, telemetry
from tests.test_models import brute_force as regression_brute_force
from tests.test_records import mqtt_match


@pytest.fixture(params=["sf0.001", "odd"])
def small_dir(request):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pydict()


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _stamp(ts):
    return _utc(ts).strftime("%Y-%m-%dT%H:%M:%SZ")


def _strict_object(text, keep_duplicates=False):
    def no_constants(c):
        raise ValueError(c)
    hook = (lambda pairs: dict(pairs)) if keep_duplicates else None
    try:
        value = json.loads(text, parse_constant=no_constants, object_pairs_hook=hook)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_log_documents(spark, small_dir):
    raw = _table(small_dir, "log_lines")
    pattern = re.compile(log_ops.LOG_PATTERN)
    want = {}
    for path, no, line in zip(raw["path"], raw["line_no"], raw["line"]):
        m = pattern.search(line)
        if m and ":" in m.group(4):
            want[(path, no)] = {"message": m.group(0), "date": m.group(1), "time": m.group(2),
                                "logtype": m.group(3), "source": m.group(4).split(":")[0]}
    rows = logs.log_documents(spark, small_dir).collect()
    assert len(rows) == len(want)
    assert {(r.path, r.line_no): json.loads(r.document) for r in rows} == want


def _stamped(body, stamp):
    obj = _strict_object(body)
    if obj is None:
        return None
    obj["createTime"] = stamp
    return obj


def test_telemetry_rejects_documents_and_bulk(spark, small_dir):
    raw = _table(small_dir, "kafka_messages")
    distinct = {(p, o) for tp, p, o in zip(raw["topic"], raw["partition"], raw["offset"])
                if tp == "telemetry"}
    good = {(r.partition, r.offset): r for r in telemetry.parse_telemetry(spark, small_dir).collect()}
    bad = {(r.partition, r.offset): r for r in telemetry.telemetry_rejects(spark, small_dir).collect()}
    assert not set(good) & set(bad) and set(good) | set(bad) == distinct
    assert all(r.error for r in bad.values())
    docs = {(r.partition, r.offset): json.loads(r.document)
            for r in telemetry.telemetry_documents(spark, small_dir).collect()}
    assert set(docs) == set(good)
    for key, r in good.items():
        d = docs[key]
        assert (d["temp"], d["humidity"], d["cpu"], d["memory"], d["disk"]) == (
            r.temp, r.humidity, r.cpu, r.memory, r.disk)
        assert d["time"] == r.ts.strftime("%Y-%m-%dT%H:%M:%SZ")
    bulk = telemetry.index_bulk_documents(spark, small_dir).collect()
    assert {r.doc_id for r in bulk} == {f"{p}-{o}" for p, o in good}
    for r in bulk:
        assert json.loads(r.action) == {"index": {"_index": "micro", "_id": r.doc_id}}
        p, o = r.doc_id.split("-")
        assert json.loads(r.document) == docs[(int(p), int(o))]


def test_point_rejects_partition_lines(spark, small_dir):
    raw = _table(small_dir, "point_lines")
    distinct = set(zip(raw["source"], raw["seq"]))
    good = {(r.source, r.seq) for r in points.parse_points(spark, small_dir).collect()}
    bad = {(r.source, r.seq) for r in points.point_rejects(spark, small_dir).collect()}
    assert not good & bad and good | bad == distinct


def test_mqtt_jobs(spark, small_dir):
    raw = _table(small_dir, "mqtt_messages")
    counts = collections.Counter(raw["topic"])
    want = {(f, t, n) for f in messages.MQTT_FILTERS for t, n in counts.items() if mqtt_match(f, t)}
    got = {(r.filter, r.topic, r.messages)
           for r in messages.mqtt_topic_filter_matches(spark, small_dir).collect()}
    assert got == want
    shown = collections.Counter((r.topic, r.payload)
                                for r in messages.mqtt_topic_console(spark, small_dir).collect())
    expected = collections.Counter((t, p.decode("utf-8", "replace"))
                                   for t, p in zip(raw["topic"], raw["payload"])
                                   if mqtt_match("site/+/temperature", t))
    assert shown == expected


def test_queue_console(spark, small_dir):
    raw = _table(small_dir, "queue_messages")
    want = {tag: b.decode("utf-8", "replace")
            for q, tag, b in zip(raw["queue"], raw["delivery_tag"], raw["body"])
            if q == "lift.events"}
    got = {r.delivery_tag: r.body for r in messages.queue_console(spark, small_dir).collect()}
    assert got == want


def test_online_regression_on_trainer_points(spark, small_dir):
    examples = models.trainer_examples(spark, small_dir).select(
        "batch_start", "source", "seq", "label", "features").collect()
    batches = collections.defaultdict(list)
    for r in examples:
        batches[r.batch_start].append((list(r.features), r.label))
    keys = sorted(batches)
    expected = regression_brute_force([batches[k] for k in keys])
    got = {r.batch_start: r for r in models.points_online_regression(spark, small_dir).collect()}
    assert sorted(got) == keys
    weights_after = {}
    for key, (w, mse) in zip(keys, expected):
        row = got[key]
        assert np.allclose(row.weights, w, rtol=1e-9, atol=1e-12)
        assert math.isclose(row.mse, mse, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.sse, mse * len(batches[key]), rel_tol=1e-9, abs_tol=1e-12)
        weights_after[key] = w
    preds = models.regression_predict(spark, small_dir).collect()
    assert len(preds) == len(examples)
    by_id = {(r.source, r.seq): r for r in examples}
    for p in preds:
        ex = by_id[(p.source, p.seq)]
        w = weights_after[ex.batch_start]
        assert math.isclose(p.prediction, float(np.dot(w, ex.features)), rel_tol=1e-9,
                            abs_tol=1e-12)


def test_kmeans_fold_on_training_points(spark, small_dir):
    pts = models.training_points(spark, small_dir).select("batch_start", "features").collect()
    batches = collections.defaultdict(list)
    for r in pts:
        batches[r.batch_start].append(r.features)
    c = np.array(models.FIXED_CENTERS, dtype=float)
    w = np.zeros(len(c))
    history = {}
    for key in sorted(batches):
        x = np.array(batches[key], dtype=float)
        label = np.array([int(np.argmin([((p - q) ** 2).sum() for q in c])) for p in x])
        for j in range(len(c)):
            m = (label == j).sum()
            if m:
                c[j] = (w[j] * c[j] + x[label == j].sum(axis=0)) / (w[j] + m)
                w[j] += m
        heavy, light = int(np.argmax(w)), int(np.argmin(w))
        if w[light] < 1e-8 * w[heavy]:
            x0 = c[heavy].copy()
            p = 1e-14 * np.maximum(np.abs(x0), 1.0)
            w[heavy] = w[light] = (w[heavy] + w[light]) / 2
            c[heavy], c[light] = x0 + p, x0 - p
        history[key] = (c.copy(), w.copy())
    got = collections.defaultdict(dict)
    for r in models.kmeans_model_history(spark, small_dir).collect():
        got[r.batch_start][r.cluster] = (r.center, r.weight)
    assert sorted(got) == sorted(history)
    for key, (cs, ws) in history.items():
        for j in range(len(cs)):
            assert np.allclose(got[key][j][0], cs[j], rtol=1e-9, atol=1e-9)
            assert got[key][j][1] == pytest.approx(ws[j])
    final = {r.cluster: r for r in models.kmeans_update(spark, small_dir).collect()}
    last = history[max(history)]
    assert all(np.allclose(final[j].center, last[0][j], rtol=1e-9, atol=1e-9) for j in final)


def test_streaming_kmeans_quality(spark, mid_dir):
    rows = models.streaming_kmeans(spark, mid_dir).collect()
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r.cluster, []).append(r.label)
    good = 0
    for labels in by_cluster.values():
        top = max(set(labels), key=labels.count)
        good += sum(1 for l in labels if l == top)
    assert good >= 0.75 * len(rows)


def test_scoring_versions_are_latest_training_batch(spark, small_dir):
    scored = models.kmeans_scoring_versions(spark, small_dir).collect()
    train = sorted({r.batch_start for r in models.training_points(spark, small_dir)
                    .select("batch_start").collect()})
    points = {(r.source, r.seq): r.batch_start for r in models.scoring_points(spark, small_dir)
              .select("source", "seq", "batch_start").collect()}
    assert len(scored) == len(points)
    for r in scored:
        earlier = [t for t in train if t <= points[(r.source, r.seq)]]
        assert r.model_batch == (max(earlier) if earlier else None)
    assert [(r.source, r.seq, r.cluster) for r in sorted(scored)] == [
        (r.source, r.seq, r.cluster) for r in sorted(models.streaming_kmeans(spark, small_dir).collect())]


def test_kafka_day_replay(spark, small_dir):
    t = _table(small_dir, "kafka_messages")
    rows = {(topic, part, off, _utc(ts)) for topic, part, off, ts in zip(t["topic"], t["partition"], t["offset"], t["timestamp"])}
    day, step = lambda at: at.date(), dt.timedelta(days=1)
    expected = {}
    for topic in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == topic]
        parts = {p: [(off, at) for _, q, off, at in own if q == p] for p in {r[1] for r in own}}

        def bounds(at):
            return {topic: {str(p): min([off for off, ts in part if day(ts) >= at], default=max(part)[0] + 1)
                            for p, part in parts.items()}}
        expected |= {(topic, d): (bounds(d), bounds(d + step)) for d in {day(r[3]) for r in own}}
    found = messages.kafka_day_replay(spark, small_dir).collect()
    assert {(r.topic, r.day): (json.loads(r.starting_offsets), json.loads(r.ending_offsets)) for r in found} == expected
    assert len(found) == len(expected)


def test_mqtt_alarm_context(spark, small_dir):
    t = _table(small_dir, "mqtt_messages")
    rows = set(zip(t["topic"], t["payload"], t["qos"], t["retained"], [_utc(ts) for ts in t["ts"]]))
    alarms, measured = [], collections.defaultdict(list)
    for topic, payload, _, _, ts in rows:
        level, text = topic.split("/"), payload.decode("utf-8", "replace")
        if len(level) == 3 and level[0] == "site" and level[1]:
            if level[2] == "alarm":
                alarms.append((level[1], ts, text))
            elif re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text) and math.isfinite(float(text)):
                measured[level[1], level[2]].append((ts, float(text)))
    expected = []
    for site, ts, text in alarms:
        last = [max((m for m in measured[site, kind] if m[0] <= ts), default=(None, None))
                for kind in ("temperature", "humidity")]
        expected.append((site, ts, text, *[v for at, value in last for v in (value, at)]))
    found = [(r.site, _utc(r.ts), r.alarm, r.temperature, r.temperature_at and _utc(r.temperature_at), r.humidity,
              r.humidity_at and _utc(r.humidity_at)) for r in messages.mqtt_alarm_context(spark, small_dir).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and found


def test_scoring_point_novelty(spark, small_dir):
    trained = {(r.source, r.seq): r.features for r in points.parse_points_unlabeled(spark, small_dir).collect()
               if r.source.startswith("/landing/points/train/") and len(r.features) == 3}
    scored = {(r.source, r.seq): r.features for r in points.parse_points(spark, small_dir).collect()
              if r.source.startswith("tcp://scorer-") and len(r.features) == 3}
    found = points.scoring_point_novelty(spark, small_dir).collect()
    assert {(r.source, r.seq) for r in found} == set(scored) and len(found) == len(scored) > 0
    for r in found:
        point = scored[r.source, r.seq]
        assert r.distance == pytest.approx(min(math.dist(point, other) for other in trained.values()), abs=1e-12)
        assert r.distance == pytest.approx(math.dist(point, trained[r.nearest_source, r.nearest_seq]), abs=1e-12)
