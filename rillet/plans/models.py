"""Online-learning jobs: regression on trainer points and telemetry, k-means on points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import batches, kmeans, points, regression, telemetry
from rillet.operators.asof import latest_version
from rillet.operators.routing import good_rows
from rillet.plans.points import SCORER_SOCKETS, TRAIN_FILES, TRAINER_SOCKETS, distinct_lines
from rillet.plans.telemetry import readings
from rillet.session import checkpoint_root

BATCH_SECONDS = 1.0
FEATURE_SCALE = 0.01
# Start centres of the fixed-centre k-means jobs, numbered 0 to 4.
FIXED_CENTERS = ((0.0, 0.0, 0.0), (5.0, 5.0, 5.0), (-5.0, 5.0, 0.0), (0.0, -5.0, 5.0),
                 (9.0, 9.0, 9.0))
RANDOM_K, RANDOM_DIM, RANDOM_SEED = 5, 3, 0


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write a result that is read more than once to the shared checkpoint folder.

    Later reads start from the written copy, which also cuts the lineage, so
    a lost executor does not recompute the parse or the fold.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def _labelled(spark: SparkSession, folder: str, prefix: str, dim: int) -> DataFrame:
    lines = distinct_lines(spark, folder).where(F.col("source").startswith(prefix))
    good = good_rows(points.parse_points(lines), ["source", "seq", "arrived_at", "label",
                                                   "features"])
    return good.where(F.size("features") == dim)


def _unlabelled(spark: SparkSession, folder: str, prefix: str, dim: int) -> DataFrame:
    lines = distinct_lines(spark, folder).where(F.col("source").startswith(prefix))
    good = good_rows(points.parse_points(lines, labeled=False),
                     ["source", "seq", "arrived_at", "features"])
    return good.where(F.size("features") == dim)


def trainer_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Trainer-socket points with exactly two features, in 1-second batches."""
    return batches.with_batches(_labelled(spark, folder, TRAINER_SOCKETS, 2), "arrived_at",
                                BATCH_SECONDS).select("source", "seq", "batch_start", "label",
                                                      "features")


def _online(spark: SparkSession, examples: DataFrame, dim: int) -> tuple[DataFrame, DataFrame]:
    """Train and score with the examples parsed once.

    The examples are written once as a compact checkpoint (batch, label,
    features and ids); the per-batch moments and the scoring pass both read
    it instead of scanning and parsing the raw records twice.
    """
    examples = _materialize(spark, examples)
    history = _materialize(spark, regression.train_online(examples, dim))
    scored = regression.score(examples, history)
    return history, scored


def points_online_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Weights, mse and sse after each 1-second batch of trainer points."""
    history, scored = _online(spark, trainer_examples(spark, folder), 2)
    errors = regression.batch_errors(scored)
    return history.join(errors, on="batch_start").select("batch_start", "n", "weights", "mse",
                                                         "sse")


def regression_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Each trainer point scored with the weights after its own batch."""
    _, scored = _online(spark, trainer_examples(spark, folder), 2)
    return scored.select("source", "seq", "label", "prediction")


def regression_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The two-feature model fitted on all trainer points as one batch."""
    examples = trainer_examples(spark, folder).withColumn(
        "batch_start", F.timestamp_micros(F.lit(0)))
    history, scored = _online(spark, examples, 2)
    errors = regression.batch_errors(scored)
    return history.join(errors, on="batch_start").select("n", "iterations", "weights", "mse")


def telemetry_examples(spark: SparkSession, folder: str, scale: float | None = FEATURE_SCALE,
                       features=("memory", "cpu")) -> DataFrame:
    """Telemetry readings as examples, batched by 1-second broker time."""
    rows = telemetry.assemble_features(readings(spark, folder), "temp", features, scale)
    return batches.with_batches(rows, "timestamp", BATCH_SECONDS).select(
        "partition", "offset", "batch_start", "label", "features")


def telemetry_online_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Weights and training mse after each 1-second batch of telemetry."""
    history, scored = _online(spark, telemetry_examples(spark, folder), 2)
    errors = regression.batch_errors(scored)
    return history.join(errors, on="batch_start").select("batch_start", "n", "weights", "mse")


def regression_divergence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Train on unscaled telemetry and stop at the first batch whose loss rises.

    The model history ends at that batch; its row is flagged ``diverged``,
    reports the loss before and after, and carries no weights, so runaway
    weights are never written or carried forward.
    """
    examples = telemetry_examples(spark, folder, scale=None)
    history = regression.train_online(examples, 2, stop_on_divergence=True)
    return history.select("batch_start", "n", "iterations", "weights", "loss_before",
                          "loss_after", "diverged")


def training_points(spark: SparkSession, folder: str) -> DataFrame:
    """Landed training points with exactly three features, in 1-second batches."""
    return batches.with_batches(_unlabelled(spark, folder, TRAIN_FILES, 3), "arrived_at",
                                BATCH_SECONDS)


def kmeans_model_history(spark: SparkSession, folder: str) -> DataFrame:
    """Centres and weights after every training batch, from the fixed start centres."""
    return kmeans.train_online(training_points(spark, folder), FIXED_CENTERS)


def kmeans_update(spark: SparkSession, folder: str) -> DataFrame:
    """The model after the last training batch."""
    final = kmeans.train_online(training_points(spark, folder), FIXED_CENTERS, final_only=True)
    return final.select("cluster", "center", "weight")


def kmeans_cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Centres and cost of 2 to 8 clusters over all training points, to choose their number."""
    return kmeans.compare_cluster_counts(_unlabelled(spark, folder, TRAIN_FILES, 3))


def scoring_points(spark: SparkSession, folder: str) -> DataFrame:
    """Scorer-socket points with exactly three features, in 1-second batches."""
    return batches.with_batches(_labelled(spark, folder, SCORER_SOCKETS, 3), "arrived_at",
                                BATCH_SECONDS)


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each scoring point with the index of its nearest fixed centre."""
    scored = kmeans.assign_clusters(scoring_points(spark, folder), FIXED_CENTERS)
    return scored.select("source", "seq", "label", "cluster")


def streaming_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Train from random centres on landed points; score each socket point with
    the model as it stood after the training batches up to its own."""
    return _scored_with_versions(spark, folder).select("source", "seq", "label", "cluster")


def kmeans_scoring_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each scoring point with its cluster and the model version that scored it.

    ``model_batch`` is the training batch after which the model was stored;
    null means the random start model, before any training batch.
    """
    return _scored_with_versions(spark, folder).select("source", "seq", "label", "cluster",
                                                       "model_batch")


def _scored_with_versions(spark: SparkSession, folder: str) -> DataFrame:
    start = kmeans.random_centers(spark, RANDOM_K, RANDOM_DIM, RANDOM_SEED)
    initial = [row["center"] for row in start.orderBy("cluster").collect()]
    history = _materialize(spark, kmeans.train_online(training_points(spark, folder), initial))
    versions = kmeans.model_versions(history).withColumnRenamed("batch_start", "model_batch")
    scoring = _materialize(spark, scoring_points(spark, folder))
    lookup = _materialize(spark, latest_version(scoring, history, "batch_start", "batch_start",
                                                name="model_batch"))
    with_model = scoring.join(lookup, "batch_start", "left").join(versions, "model_batch", "left")
    centers = F.coalesce(F.col("centers"), kmeans.literal_centers(initial))
    return with_model.withColumn("cluster", kmeans.nearest(F.col("features"), centers))


KMEANS_ASSIGN_SQL = r"""
WITH d AS (SELECT DISTINCT ON (source, seq) * FROM point_lines
           WHERE starts_with(source, 'tcp://scorer-')),
f AS (SELECT *, string_split(line, ',') AS fl, strpos(line, ',') > 0 AS has_comma FROM d),
t AS (SELECT *, CASE WHEN fl[2] <> '' AND rtrim(fl[2], ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(fl[2], ' '), ' ') END AS toks FROM f),
p AS (
  SELECT source, seq, has_comma,
    CASE WHEN regexp_full_match(fl[1], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN fl[1]::DOUBLE END AS label,
    list_transform(toks, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                   THEN x::DOUBLE END) AS x
  FROM t
), good AS (
  SELECT * FROM p WHERE has_comma AND label IS NOT NULL AND len(x) = 3
    AND NOT list_contains(list_transform(x, lambda v: v IS NULL), true)
), dist AS (
  SELECT source, seq, label, c.cluster,
         (x[1] - c.c1) * (x[1] - c.c1) + (x[2] - c.c2) * (x[2] - c.c2)
           + (x[3] - c.c3) * (x[3] - c.c3) AS d
  FROM good, (VALUES (0, 0.0, 0.0, 0.0), (1, 5.0, 5.0, 5.0), (2, -5.0, 5.0, 0.0),
                     (3, 0.0, -5.0, 5.0), (4, 9.0, 9.0, 9.0)) c(cluster, c1, c2, c3)
)
SELECT source, seq, label, arg_min(cluster, (d, cluster))::INTEGER AS cluster
FROM dist GROUP BY source, seq, label
"""
