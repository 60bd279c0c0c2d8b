"""The search among many centres against the plain one, and how much of the work it saves."""

import numpy as np

from rillet.operators.kmeans import assign_to_many
from rillet.operators.neighbours import candidate_pairs, nearest_reference


def test_ten_thousand_centres(spark):
    rng = np.random.default_rng(1)
    centers = np.concatenate((rng.normal(size=(6000, 3)), rng.normal(size=(4000, 3)) * 0.01 + 3)).round(3)
    centers[9000:] = centers[:1000]             # ties go to the lower number
    points = np.concatenate((rng.normal(size=(300, 3)) * 2, centers[5000:5100]))
    rows = lambda data, name, features: spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(data)], f"{name} int, {features} array<double>")
    found = assign_to_many(rows(points, "id", "features"), rows(centers, "cluster", "center"))
    plain = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    assert found.columns == ["id", "features", "cluster"]
    assert {r.id: r.cluster for r in found.collect()} == dict(enumerate(plain.tolist()))


def test_few_distances_are_computed(spark):
    rng = np.random.default_rng(2)
    table = lambda n, name: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(n, 3)))],
                                                  f"{name} int, features array<double>")
    points, references = table(200, "id"), table(10_000, "other")
    assert candidate_pairs(points, references).count() < 200 * 10_000 / 20


def test_without_references(spark):
    points = spark.createDataFrame([(1, [0.0, 1.0])], "id int, features array<double>")
    (row,) = nearest_reference(points, points.limit(0)).collect()
    assert (row.distance, row.nearest) == (None, None)


def test_compared_pairs_do_not_become_rows(spark):
    """Their number grows faster than the tables, so they must not be joined, sorted or shuffled."""
    points = spark.range(400).selectExpr("id", "array(double(id % 20), double(id div 20)) AS features")
    found = nearest_reference(points.selectExpr("id AS point", "transform(features, x -> x + 0.5) AS features"), points)
    assert "FlatMapCoGroupsInPandas" in found._jdf.queryExecution().toString()
    # The middle of a square is as far from all its corners; the lowest id wins.
    assert all(r.nearest.id == r.point and r.distance == 0.5 ** 0.5 for r in found.collect())
