"""Online learners as streams, with a model table versioned by batch.

The unit of training is the fixed-length event-time window (1 second).
Examples are watermarked and grouped by window in append mode, so each
window reaches the training step exactly once and complete, after the
watermark has passed its end – even when its rows arrived spread over
several micro-batches.  A micro-batch may close several windows; they are
trained in time order.  Before training, the latest stored model older than
the first closed window is read; after training one model row per window is
written into the micro-batch's partition of the model table, overwritten if
the micro-batch runs again.  So a
restart – even after a batch that was half written – continues from the
stored models and ends with the same history as an uninterrupted run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.time import batch_start
from rillet.operators import kmeans, regression
from rillet.sinks import console
from rillet.streaming.runner import start

MODEL_SCHEMA = ("batch_start timestamp, n bigint, iterations int, weights array<double>, "
                "mse double, sse double, batch_ms bigint, batch_id bigint")
KMEANS_SCHEMA = ("batch_start timestamp, cluster int, center array<double>, weight double, "
                 "batch_ms bigint, batch_id bigint")

# Micro-batches whose model folders are tried by name before the whole history is read.
LOOK_BACK = 10


def _models(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _previous_partition(spark: SparkSession, path: str, schema: str,
                        batch_id: int | None) -> DataFrame | None:
    """The model rows of the newest of the last few micro-batches before ``batch_id``, or None.

    Windows close in time order, so the newest model older than a batch's
    first window sits in the previous non-empty micro-batch's folder, which
    is found by name, however long the model history is.
    """
    if batch_id is None:
        return None
    for earlier in range(batch_id - 1, max(batch_id - 1 - LOOK_BACK, -1), -1):
        stored = _models(spark, f"{path.rstrip('/')}/batch_id={earlier}", schema)
        if stored is not None:
            return stored
    return None


def latest_weights(spark: SparkSession, path: str, before_ms: int, dim: int,
                   batch_id: int | None = None) -> list[float]:
    """Weights of the newest stored model older than ``before_ms`` (zeros if none).

    With ``batch_id`` only the previous micro-batch's partition is read.
    """
    for stored in (_previous_partition(spark, path, MODEL_SCHEMA, batch_id),
                   _models(spark, path, MODEL_SCHEMA)):
        if stored is None:
            continue
        row = (stored.where(F.col("batch_ms") < before_ms).orderBy(F.col("batch_ms").desc())
               .select("weights").limit(1).collect())
        if row:
            return list(row[0]["weights"])
    return [0.0] * dim


def read_regression_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path).drop("batch_ms", "batch_id")


def closed_windows(stream: DataFrame, ts: str, columns: list[str], window_seconds: float = 1.0,
                   watermark: str | None = "10 seconds",
                   exclude: str | None = None) -> DataFrame:
    """Rows of each event-time window, emitted once the watermark passes the window.

    ``watermark`` is the allowed lateness on ``ts``; pass None when the stream
    already carries a watermark on ``ts`` (for example from a dedup).
    ``exclude`` drops rows after the watermark has seen them (an end-of-input
    marker moves the watermark without becoming data).  Rows later than the
    watermark are dropped by Spark, as in any append-mode aggregation.
    Equal rows are counted in the state and repeated when they are emitted, so
    a window is spread over all tasks and never gathered into one row.
    """
    marked = stream.withWatermark(ts, watermark) if watermark else stream
    if exclude:
        marked = marked.where(F.when(F.expr(exclude), F.col(ts).isNull()).otherwise(F.lit(True)))
    width = f"{int(round(window_seconds * 1000))} milliseconds"
    counted = marked.groupBy(F.window(ts, width).alias("w"), *columns).agg(
        F.count(F.lit(1)).alias("n"))
    return counted.select(F.col("w.start").alias("batch_start"), *columns,
                          F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_copy")).drop("_copy")


def distinct_records(stream: DataFrame, keys: list[str], ts: str,
                     watermark: str = "10 seconds") -> DataFrame:
    """Each record once, however often it is delivered within the watermark.

    Copies share their keys and time.  The result carries the watermark on ``ts``.
    """
    return stream.withWatermark(ts, watermark).dropDuplicates([*keys, ts])


def online_regression(examples: DataFrame, *, model_path: str, checkpoint: str, dim: int = 2,
                      ts: str = "timestamp", window_seconds: float = 1.0, step: float = 0.1,
                      iterations: int = 50, tol: float = 1e-3, interval: str = "1 second",
                      available_now: bool = False, preview_rows: int = 10,
                      watermark: str | None = "10 seconds",
                      exclude: str | None = None) -> StreamingQuery:
    """Train on ``label, features`` examples per window; store every window's model."""
    windowed = closed_windows(examples, ts, ["label", "features"], window_seconds, watermark,
                              exclude)

    def train(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.select(F.min(F.unix_millis("batch_start"))).first()[0]
        start_w = latest_weights(spark, model_path, first, dim, batch_id)
        history = regression.train_online(batch, dim, initial=start_w, step=step,
                                          iterations=iterations, tol=tol).persist()
        try:
            scored = regression.score(batch, history)
            console.preview(scored.select("label", "prediction"), preview_rows)
            rows = history.join(regression.batch_errors(scored), "batch_start")
            (rows.select("batch_start", "n", "iterations", "weights", "mse", "sse",
                         F.unix_millis("batch_start").alias("batch_ms"))
             .coalesce(1).write.mode("overwrite")
             .parquet(f"{model_path.rstrip('/')}/batch_id={batch_id}"))
        finally:
            history.unpersist()

    return start(windowed, [train], checkpoint, interval=interval, available_now=available_now)


def latest_centers(spark: SparkSession, path: str, before_ms: int, initial, weights=None,
                   batch_id: int | None = None):
    """Centres and weights of the newest stored model older than ``before_ms``.

    With ``batch_id`` only the previous micro-batch's partition is read.
    """
    for stored in (_previous_partition(spark, path, KMEANS_SCHEMA, batch_id),
                   _models(spark, path, KMEANS_SCHEMA)):
        if stored is None:
            continue
        newest = stored.where(F.col("batch_ms") < before_ms).select(F.max("batch_ms")).first()[0]
        if newest is not None:
            rows = (stored.where(F.col("batch_ms") == newest).orderBy("cluster")
                    .select("center", "weight").collect())
            return [list(r.center) for r in rows], [r.weight for r in rows]
    return [list(c) for c in initial], (list(weights) if weights is not None
                                        else [0.0] * len(initial))


def kmeans_training(points: DataFrame, *, model_path: str, checkpoint: str, initial,
                    ts: str = "arrived_at", window_seconds: float = 1.0, decay: float = 1.0,
                    interval: str = "1 second", available_now: bool = False,
                    watermark: str | None = "10 seconds", exclude: str | None = None) -> StreamingQuery:
    """Update the centres once per closed window; store centres and weights per window."""
    windowed = closed_windows(points, ts, ["features"], window_seconds, watermark, exclude)

    def train(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.select(F.min(F.unix_millis("batch_start"))).first()[0]
        centers, weights = latest_centers(spark, model_path, first, initial, batch_id=batch_id)
        history = kmeans.train_online(batch, centers, weights, decay)
        (history.withColumn("batch_ms", F.unix_millis("batch_start")).coalesce(1)
         .write.mode("overwrite").parquet(f"{model_path.rstrip('/')}/batch_id={batch_id}"))

    return start(windowed, [train], checkpoint, interval=interval, available_now=available_now)


def kmeans_scoring(points: DataFrame, *, model_path: str, output_path: str, checkpoint: str,
                   initial, ts: str = "arrived_at", window_seconds: float = 1.0,
                   interval: str = "1 second", available_now: bool = False,
                   preview_rows: int = 10) -> StreamingQuery:
    """Assign each point to the nearest centre of the newest model at or before its
    window, and record which model version (window start in ms) scored it."""
    from rillet.operators.asof import latest_version
    windowed = points.withColumn("batch_start", batch_start(ts, window_seconds))

    def score(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = _models(spark, model_path, KMEANS_SCHEMA)
        if stored is None:
            stored = spark.createDataFrame([], KMEANS_SCHEMA)
        # Only versions from the newest one at or before the batch's first window up
        # to its last window can be chosen; the rest of the history is not read.
        lo, hi = batch.agg(F.min(F.unix_millis("batch_start")),
                           F.max(F.unix_millis("batch_start"))).first()
        floor = stored.where(F.col("batch_ms") <= lo).agg(F.max("batch_ms")).first()[0]
        stored = stored.where((F.col("batch_ms") >= (lo if floor is None else floor))
                              & (F.col("batch_ms") <= hi))
        versions = kmeans.model_versions(stored.withColumn("batch_start", F.col("batch_ms")))
        keys = batch.select(F.unix_millis("batch_start").alias("t"))
        lookup = latest_version(keys.select(F.timestamp_millis("t").alias("t")),
                                stored.select(F.timestamp_millis("batch_ms").alias("t")),
                                "t", "t", name="v")
        lookup = lookup.select(F.unix_millis("t").alias("_w"), F.unix_millis("v").alias("model_ms"))
        joined = (batch.withColumn("_w", F.unix_millis("batch_start"))
                  .join(lookup, "_w", "left")
                  .join(versions.withColumnRenamed("batch_start", "model_ms"), "model_ms", "left"))
        centers = F.coalesce(F.col("centers"), kmeans.literal_centers(initial))
        out = joined.withColumn("cluster", kmeans.nearest(F.col("features"), centers))
        result = out.select("source", "seq", "label", "cluster", "model_ms")
        console.preview(result.select("label", "cluster"), preview_rows)
        result.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch_id={batch_id}")

    return start(windowed, [score], checkpoint, interval=interval, available_now=available_now)
