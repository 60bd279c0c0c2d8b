import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rillet.operators import kmeans, regression
from rillet.operators.asof import latest_version


def _examples(spark, batches):
    rows = [(f"2026-03-02 00:00:0{b}", float(y), [float(v) for v in x])
            for b, pts in enumerate(batches) for x, y in pts]
    return spark.createDataFrame(rows, "ts string, label double, features array<double>") \
        .withColumn("batch_start", F.to_timestamp("ts"))


def brute_force(batches, step=0.1, iterations=50, tol=1e-3):
    """The recurrence on raw rows, written directly for the test."""
    w = np.zeros(2)
    out = []
    for pts in batches:
        X = np.array([x for x, _ in pts], dtype=float)
        y = np.array([v for _, v in pts], dtype=float)
        for t in range(1, iterations + 1):
            grad = X.T @ (X @ w - y) / len(y)
            new = w - step / math.sqrt(t) * grad
            change = np.linalg.norm(new - w)
            w = new
            if t > 1 and change < tol * max(np.linalg.norm(w), 1.0):
                break
        out.append((w.copy(), float(np.mean((y - X @ w) ** 2))))
    return out


def test_regression_matches_known_weights(spark):
    batch = [([1, 0], 2), ([0, 1], 3), ([1, 1], 5)]
    ex = _examples(spark, [batch, batch])
    hist = regression.train_online(ex, 2)
    errors = regression.batch_errors(regression.score(ex, hist))
    rows = hist.join(errors, "batch_start").orderBy("batch_start").collect()
    assert [round(v, 6) for v in rows[0].weights] == [1.643718, 1.991651]
    assert round(rows[0].mse, 6) == 1.001974
    assert [round(v, 6) for v in rows[1].weights] == [2.026374, 2.601183]
    assert round(rows[1].mse, 6) == 0.099488


def test_regression_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    batches = []
    for _ in range(6):
        m = int(rng.integers(1, 6))
        pts = [(list(rng.random(2)), float(rng.normal())) for _ in range(m)]
        batches.append(pts)
    ex = _examples(spark, batches)
    hist = regression.train_online(ex, 2)
    errors = regression.batch_errors(regression.score(ex, hist))
    rows = hist.join(errors, "batch_start").orderBy("batch_start").collect()
    for row, (w, mse) in zip(rows, brute_force(batches)):
        assert np.allclose(row.weights, w, rtol=1e-9, atol=1e-12)
        assert math.isclose(row.mse, mse, rel_tol=1e-9, abs_tol=1e-12)


def test_regression_divergence(spark):
    batch = [([40.0, 12.5], 25.5), ([80.0, 70.0], 30.0)]
    ex = _examples(spark, [batch])
    with pytest.raises(Exception, match="loss rose"):
        regression.train_online(ex, 2, check_divergence=True).collect()
    stopped = regression.train_online(ex, 2, stop_on_divergence=True).collect()
    assert len(stopped) == 1 and stopped[0].diverged and stopped[0].weights is None
    assert stopped[0].loss_after > stopped[0].loss_before


def test_kmeans_updates_match_known_values():
    c, w = np.array([[0.0, 0.0], [10.0, 10.0]]), np.zeros(2)
    c, w = kmeans.update_model(c, w, np.array([[1, 1], [3, 1], [9, 9]], dtype=float))
    assert np.allclose(c, [[2, 1], [9, 9]]) and list(w) == [2, 1]
    c, w = kmeans.update_model(c, w, np.array([[2, 4], [11, 11]], dtype=float))
    assert np.allclose(c, [[2, 2], [10, 10]]) and list(w) == [3, 2]
    c, w = kmeans.update_model(np.array([[0.0, 0.0], [10.0, 10.0]]), np.zeros(2),
                               np.array([[1, 1], [3, 1]], dtype=float))
    assert list(w) == [1, 1]
    assert c[0].tolist() == [2 + 2e-14, 1 + 1e-14] and c[1].tolist() == [2 - 2e-14, 1 - 1e-14]


def test_kmeans_fold_and_assignment(spark):
    rows = [("2026-03-02 00:00:00", [1.0, 1.0]), ("2026-03-02 00:00:00", [3.0, 1.0]),
            ("2026-03-02 00:00:00", [9.0, 9.0]), ("2026-03-02 00:00:01", [2.0, 4.0]),
            ("2026-03-02 00:00:01", [11.0, 11.0])]
    pts = spark.createDataFrame(rows, "ts string, features array<double>").withColumn(
        "batch_start", F.to_timestamp("ts"))
    hist = kmeans.train_online(pts, [[0.0, 0.0], [10.0, 10.0]])
    last = hist.orderBy("batch_start", "cluster").collect()[-2:]
    assert [r.center for r in last] == [[2.0, 2.0], [10.0, 10.0]]
    assert [r.weight for r in last] == [3.0, 2.0]
    tie = spark.createDataFrame([([5.0, 5.0],), ([9.0, 9.0],)], "features array<double>")
    got = kmeans.assign_clusters(tie, [[0.0, 0.0], [10.0, 10.0]]).collect()
    assert [r.cluster for r in got] == [0, 1]


def test_random_centers_are_seeded(spark):
    a = kmeans.random_centers(spark, 5, 3, 0).orderBy("cluster").collect()
    b = kmeans.random_centers(spark, 5, 3, 0).orderBy("cluster").collect()
    assert [r.center for r in a] == [r.center for r in b] and len(a) == 5
    assert all(len(r.center) == 3 for r in a)


def test_latest_version_against_brute_force(spark):
    import datetime as dt
    base = dt.datetime(2026, 3, 2)
    keys = [base + dt.timedelta(hours=h) for h in (0, 1, 5, 30, 31, 80, 200)]
    versions = [base + dt.timedelta(hours=h) for h in (1, 4, 29, 79)]
    k = spark.createDataFrame([(t,) for t in keys], "t timestamp")
    v = spark.createDataFrame([(t,) for t in versions], "t timestamp")
    got = {r.t: r.version for r in latest_version(k, v, "t", "t").collect()}
    for t in keys:
        earlier = [x for x in versions if x <= t]
        assert got[t] == (max(earlier) if earlier else None)


def test_scale_conf_sizes_partitions():
    from rillet.session import scale_conf
    conf = scale_conf(100 << 40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20) + 1
    assert int(scale_conf(1 << 20, 8)["spark.sql.shuffle.partitions"]) == 24


def test_regression_goes_on_when_the_fit_is_as_good_as_rounding(spark):
    ex = spark.range(3000).selectExpr("timestamp_seconds(id) AS batch_start", "double(1013.25) AS label",
                                      "array(double(0.5), double(0.25)) AS features")
    found = regression.train_online(ex, 2, check_divergence=True).orderBy("batch_start").collect()
    assert len(found) == 3000 and found[-1].loss_after < 1e-3


def test_kmeans_passes_match_training_batch_by_batch(spark):
    """From a first guess trained on hardly any points, the passes reach the direct result."""
    rng = np.random.default_rng(3)
    centers = [[0.0, 0.0], [4.0, 4.0], [-4.0, 4.0]]
    seconds = np.sort(rng.integers(0, 60, 600))
    xs = rng.normal(size=(600, 2)) * 2 + np.array(centers)[rng.integers(0, 3, 600)]
    pts = spark.createDataFrame([(int(t), x.tolist()) for t, x in zip(seconds, xs)],
                                "t long, features array<double>").withColumn(
        "batch_start", F.timestamp_seconds("t"))
    for guess_points, decay in ((1, 1.0), (100, 0.9)):
        got = {(r.t, r.cluster): (r.center, r.weight) for r in kmeans.train_online(
            pts, centers, decay=decay, first_guess_points=guess_points)
            .withColumn("t", F.unix_seconds("batch_start")).collect()}
        c, w = np.array(centers), np.zeros(3)
        for t in np.unique(seconds):
            c, w = kmeans.update_model(c, w, xs[seconds == t], decay)
            for j in range(3):
                assert np.allclose(got[(int(t), j)][0], c[j], rtol=1e-8, atol=1e-8)
                assert math.isclose(got[(int(t), j)][1], w[j], rel_tol=1e-12)
        assert len(got) == 3 * len(np.unique(seconds))
        last = kmeans.train_online(pts, centers, decay=decay, final_only=True).collect()
        assert len(last) == 3 and np.allclose(sorted(r.center for r in last), sorted(c.tolist()))


def test_kmeans_needs_few_passes_where_clusters_overlap(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centers = [[0.0, 0.0], [1.0, 1.0], [-1.0, 1.0]]
    xs = rng.normal(size=(6000, 2)) + np.array(centers)[rng.integers(0, 3, 6000)]
    pts = spark.createDataFrame([(t // 2, x.tolist()) for t, x in enumerate(xs)], "t long, features array<double>")
    passes, sums = [], kmeans._cluster_sums
    monkeypatch.setattr(kmeans, "_cluster_sums", lambda *args: passes.append(1) or sums(*args))
    model = kmeans.train_online(pts.withColumn("batch_start", F.timestamp_seconds("t")), centers, final_only=True,
                                first_guess_points=1000)
    c, w = np.array(centers), np.zeros(3)
    for t in range(0, 6000, 2):
        c, w = kmeans.update_model(c, w, xs[t:t + 2])
    assert np.allclose([r.center for r in model.orderBy("cluster").collect()], c, rtol=1e-8, atol=1e-8)
    assert len(passes) <= 3


def test_kmeans_folds_runs_of_batches_at_once(monkeypatch):
    """Few batches are trained one by one, and every model is as if all were."""
    rng = np.random.default_rng(6)
    start = np.array([[0.0, 0.0], [4.0, 4.0], [-4.0, 4.0]])
    rows = np.column_stack((np.sort(rng.integers(0, 4000, 9000)), rng.integers(0, 3, 9000), rng.integers(1, 5, 9000),
                            rng.normal(size=(9000, 2)) * 9))
    rows[rng.choice(9000, 20, replace=False), 1:3] = -1, 1      # points that the fold assigns
    c, w, expected = start, np.zeros(3), []
    for batch in np.unique(rows[:, 0]):
        c, w = kmeans.update_from_sums(c, w, rows[rows[:, 0] == batch, 1:])
        expected.append((c, w))
    single, update = [], kmeans.update_from_sums
    monkeypatch.setattr(kmeans, "update_from_sums", lambda *args: single.append(1) or update(*args))
    frames = (pd.DataFrame(rows[i:i + 700]) for i in range(0, 9000, 700))
    found = [r for part in kmeans.fold_batches(frames, start, np.zeros(3), 1.0) for r in part.to_pylist()]
    assert [r["batch"] for r in found] == np.unique(rows[:, 0]).tolist()
    assert np.allclose([r["centers"] for r in found], [c for c, _ in expected], rtol=1e-10, atol=1e-10)
    assert np.allclose([r["weights"] for r in found], [w for _, w in expected])
    assert [r["before"] for r in found] == [start.tolist()] + [r["centers"] for r in found[:-1]]
    assert len(single) < 30


def _same_models(history, seconds, xs, centers, weights):
    """Whether the models are those of training batch by batch."""
    got = {(r.t, r.cluster): (r.center, r.weight) for r in history.withColumn("t", F.unix_seconds("batch_start")).collect()}
    c, w = np.array(centers), np.array(weights, float)
    for t, x in zip(seconds, xs):
        c, w = kmeans.update_model(c, w, x[None])
        for j in range(len(c)):
            assert np.allclose(got[t, j][0], c[j], rtol=1e-8, atol=1e-8) and math.isclose(got[t, j][1], w[j], rel_tol=1e-12)
    assert len(got) == len(seconds) * len(centers)


def test_kmeans_folds_few_rows_in_one_task(spark, monkeypatch):
    """One task sees the points between clusters and the totals of the runs between them, not all batches."""
    rng = np.random.default_rng(8)
    centers = [[0.0, 0.0], [4.0, 4.0], [-4.0, 4.0]]
    xs = rng.normal(size=(8000, 2)) + np.array(centers)[rng.integers(0, 3, 8000)]
    pts = spark.createDataFrame([(t, x.tolist()) for t, x in enumerate(xs)], "t long, features array<double>")
    seen, fold = spark.sparkContext.accumulator(0), kmeans.fold_batches

    def counted(frames, *args):
        return fold((seen.add(len(frame)) or frame for frame in frames), *args)

    monkeypatch.setattr(kmeans, "fold_batches", counted)
    history = kmeans.train_online(pts.withColumn("batch_start", F.timestamp_seconds("t")), centers,
                                  first_guess_points=1000, border_points=100)
    assert 1000 < seen.value < 5000
    _same_models(history, range(8000), xs, centers, [0, 0, 0])


def test_kmeans_splits_a_cluster_between_far_batches(spark):
    """The heaviest cluster outgrows the lightest long after the first batches, with no point near a border."""
    xs = np.array([[0.5 + (-1) ** t * (1 + t % 7 / 10)] for t in range(400)])
    pts = spark.createDataFrame([(t, x.tolist()) for t, x in enumerate(xs)], "t long, features array<double>")
    start, weights = [[0.5], [90.0]], [1e8 - 299.5, 1.0]
    history = kmeans.train_online(pts.withColumn("batch_start", F.timestamp_seconds("t")), start, weights,
                                  first_guess_points=20, border_points=5).cache()
    light = {r.t: r.weight for r in history.where("cluster = 1").withColumn("t", F.unix_seconds("batch_start")).collect()}
    assert light[298] == 1 and light[299] > 1e7
    _same_models(history, range(400), xs, start, weights)


def test_kmeans_without_points_gives_no_models(spark):
    none = spark.createDataFrame([], "batch_start timestamp, features array<double>")
    assert kmeans.train_online(none, [[0.0], [1.0]]).count() == 0
