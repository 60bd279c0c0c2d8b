"""The online learners against Spark's own RDD-based MLlib implementations.

MLlib runs one Spark job per gradient step, so the comparison covers the first
batches of each model history; every batch is checked against a direct
Python version in ``test_jobs_brute_force``.
"""

import collections
import warnings

import numpy as np
import pytest

FIRST_BATCHES = 12
from pyspark.mllib.clustering import StreamingKMeansModel
from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD

from rillet.plans import models


def _mllib_regression(sc, batches):
    w = np.zeros(2)
    out = []
    for pts in batches:
        rdd = sc.parallelize([LabeledPoint(y, x) for x, y in pts], 1)
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            model = LinearRegressionWithSGD.train(rdd, iterations=50, step=0.1,
                                                  miniBatchFraction=1.0, initialWeights=w,
                                                  regParam=0.0, intercept=False,
                                                  convergenceTol=0.001)
        w = np.array(model.weights.toArray())
        out.append(w.copy())
    return out


def test_regression_matches_mllib_on_trainer_points(spark, small_dir):
    examples = models.trainer_examples(spark, small_dir).collect()
    batches = collections.defaultdict(list)
    for r in examples:
        batches[r.batch_start].append((list(r.features), r.label))
    keys = sorted(batches)[:FIRST_BATCHES]
    expected = _mllib_regression(spark.sparkContext, [batches[k] for k in keys])
    got = {r.batch_start: r.weights for r in
           models.points_online_regression(spark, small_dir).collect()}
    for key, w in zip(keys, expected):
        assert np.allclose(got[key], w, rtol=1e-9, atol=1e-12)


def test_kmeans_matches_mllib_updates(spark, small_dir):
    pts = models.training_points(spark, small_dir).select("batch_start", "features").collect()
    batches = collections.defaultdict(list)
    for r in pts:
        batches[r.batch_start].append(list(r.features))
    centers = [list(c) for c in models.FIXED_CENTERS]
    model = StreamingKMeansModel(centers, [0.0] * len(centers))
    mine = collections.defaultdict(dict)
    for r in models.kmeans_model_history(spark, small_dir).collect():
        mine[r.batch_start][r.cluster] = (r.center, r.weight)
    sc = spark.sparkContext
    for key in sorted(batches)[:FIRST_BATCHES]:
        model = model.update(sc.parallelize(batches[key], 1), 1.0, "batches")
        for j, (c, w) in enumerate(zip(model.centers, model.clusterWeights)):
            assert np.allclose(mine[key][j][0], c, rtol=1e-9, atol=1e-9)
            assert mine[key][j][1] == pytest.approx(w)
