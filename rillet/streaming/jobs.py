"""Streaming forms of the jobs.

Each function takes its inputs, outputs, interval and checkpoint folder as
named parameters and returns the running :class:`StreamingQuery`.  The
per-row work is the same DataFrame code the table jobs use; what streaming
adds is the micro-batch, the checkpoint and replay-safe outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.text import decode_utf8
from rillet.functions.time import utc_stamp
from rillet.operators import events, logs, sets, telemetry, words
from rillet.operators import points as point_ops
from rillet.operators.messages import filter_topic
from rillet.operators.routing import good_rows, rejected_rows
from rillet.sinks import console, files, index, jdbc, tables
from rillet.sinks.tables import Change
from rillet.sources.live import lines_of_batch, read_landed_stream
from rillet.streaming import learning
from rillet.streaming.runner import start

LANDED_DELIVERIES = ("body binary, delivery_tag bigint, redelivered boolean, ts timestamp, "
                     "exact_queue string, queue string, batch_id bigint")


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add ``batch_time``: the micro-batch's timestamp.

    Inside a streaming plan ``current_timestamp()`` is the batch time recorded
    in the checkpoint's offset log, so a replayed batch gets the same value.
    """
    return stream.withColumn("batch_time", F.current_timestamp())


def batch_time_ms(batch: DataFrame) -> int:
    return int(batch.select(F.max(F.unix_millis("batch_time"))).first()[0])


def log_files_to_index(lines: DataFrame, *, path: str, checkpoint: str,
                       interval: str = "3 seconds", available_now: bool = False,
                       preview_rows: int = 10) -> StreamingQuery:
    """Landed log lines → documents, rejects and batch summaries.

    ``lines`` names new files (:func:`rillet.sources.read_log_files`) or has ``path,
    line_no, line``.  The tables ``documents`` (id ``path:line_no``), ``rejects`` (with
    the reason) and ``batches`` (numbers of good and rejected lines) change together;
    read them with :func:`rillet.sinks.tables.read_committed`.  A line counts once, also
    when its file lands again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = logs.structure_logs(lines_of_batch(batch).dropDuplicates(["path", "line_no"])).persist()
        try:
            good, bad = logs.split_rejects(batch)
            docs = good.select(_line_id(), logs.log_document().alias("document"))
            console.preview(docs.select("document"), preview_rows)
            summary = batch.agg(F.lit(batch_id).cast("bigint").alias("batch_id"),
                                F.count_if(F.col("error").isNull()).alias("good"),
                                F.count_if(F.col("error").isNotNull()).alias("rejected"))
            tables.commit_batch(path, batch_id, {
                "documents": Change(docs, key=["_id"]),
                "rejects": Change(bad.select("path", "line_no", "line", "error"), key=["path", "line_no"]),
                "batches": Change(summary, key=["batch_id"])})
        finally:
            batch.unpersist()

    return start(lines, [write], checkpoint, interval=interval, available_now=available_now)


def _line_id() -> Column:
    return F.concat_ws(":", "path", F.col("line_no").cast("string")).alias("_id")


def log_events_to_index(lines: DataFrame, *, path: str, checkpoint: str,
                        interval: str = "3 seconds", available_now: bool = False) -> StreamingQuery:
    """Landed log lines → one document per log event, stack trace included.

    Writes the tables ``documents``, with the id ``path:line_no`` of the event's first
    line, and ``rejects``, the lines before the first good line of their file.  A file
    must land as a whole, as an event ends with its batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        placed = logs.with_event_line(logs.structure_logs(lines_of_batch(batch)))
        document = F.to_json(F.struct("message", "logtype", "source", "extra_lines", "trace"))
        early = placed.where(F.col("event_line").isNull()).select("path", "line_no", "line", "error")
        tables.commit_batch(path, batch_id, {
            "documents": Change(logs.events_with_traces(placed).select(_line_id(), document.alias("document")), key=["_id"]),
            "rejects": Change(early, key=["path", "line_no"])})

    return start(lines, [write], checkpoint, interval=interval, available_now=available_now)


def agent_events_to_index(raw: DataFrame, *, path: str, checkpoint: str, interval_seconds: float = 10.0,
                          available_now: bool = False) -> StreamingQuery:
    """Landed agent events → the tables ``documents``, bodies stamped with the batch time, and ``rejects``.

    Equal events are separate documents: ids end in the event's number among its equals.
    """
    decoded = with_batch_time(raw.select("received_at", decode_utf8("body").alias("body")))

    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = events.stamp_json(batch, "body", utc_stamp("batch_time"))
        docs = good_rows(stamped, ["received_at", "document"])
        digests = docs.withColumn("_digest", F.sha2(F.concat_ws(
            "|", F.unix_micros("received_at").cast("string"), "document"), 256))
        nth = F.row_number().over(Window.partitionBy("_digest").orderBy("_digest"))
        ids = digests.select(F.concat_ws("-", "_digest", nth.cast("string")).alias("_id"), "document")
        tables.commit_batch(path, batch_id, {
            "documents": Change(ids, key=["_id"]), "rejects": Change(rejected_rows(stamped, ["received_at", "body"]))})

    return start(decoded, [write], checkpoint, interval=f"{interval_seconds} seconds",
                 available_now=available_now)


def telemetry_device_status(records: DataFrame, *, path: str, checkpoint: str, zone: str = "+08:00",
                            interval: str = "1 second", available_now: bool = False) -> StreamingQuery:
    """Kafka telemetry records → the newest reading per device, in the table ``status``.

    :func:`read_device_status` gives the current status of every device.
    """
    values = records.select("partition", "offset", "timestamp", decode_utf8("key").alias("device"),
                            decode_utf8("value").alias("value"))
    parsed = telemetry.parse_telemetry(values, "value", zone)

    def write(batch: DataFrame, batch_id: int) -> None:
        good = good_rows(batch, ["partition", "offset", "timestamp", "device", "ts", *telemetry.READINGS])
        tables.commit_batch(path, batch_id, {"status": Change(
            telemetry.newest_readings(good), key=["device"], newest=["ts", "timestamp", "partition", "offset"])})

    return start(parsed, [write], checkpoint, interval=interval, available_now=available_now)


def read_device_status(spark: SparkSession, path: str) -> DataFrame:
    """One document per device from its newest reading; a late reading never replaces a newer one."""
    return tables.read_committed(spark, path, "status").select("device", telemetry.telemetry_document().alias("document"))


def telemetry_to_index(records: DataFrame, *, index_path: str, quarantine_path: str,
                       checkpoint: str, index_name: str = "micro", zone: str = "+08:00",
                       interval: str = "1 second", available_now: bool = False,
                       preview_rows: int = 10) -> StreamingQuery:
    """Kafka telemetry records → UTC documents with id ``partition-offset`` → index."""
    values = records.select("partition", "offset", decode_utf8("value").alias("value"))
    parsed = telemetry.parse_telemetry(values, "value", zone)

    def write(batch: DataFrame, batch_id: int) -> None:
        good = good_rows(batch, ["partition", "offset", "ts", *telemetry.READINGS])
        docs = good.select(F.concat_ws("-", F.col("partition").cast("string"),
                                       F.col("offset").cast("string")).alias("doc_id"),
                           telemetry.telemetry_document().alias("document"))
        console.preview(docs.select("document"), preview_rows)
        index.write_bulk(docs, index_path, batch_id, index_name)
        rejects = rejected_rows(batch, ["partition", "offset", "value"])
        (rejects.dropDuplicates(["partition", "offset"]).write.mode("overwrite")
         .parquet(f"{quarantine_path.rstrip('/')}/batch_id={batch_id}"))

    return start(parsed, [write], checkpoint, interval=interval, available_now=available_now)


def sql_word_count(lines: DataFrame, *, checkpoint: str, interval_seconds: float = 1.0,
                   available_now: bool = False, rows: int = 20,
                   output_path: str | None = None) -> StreamingQuery:
    """Each batch of lines as the table ``words(word)``, counted with SQL and shown."""
    tokens = with_batch_time(words.tokenize(lines, token="word").select("word"))

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select("word").createOrReplaceTempView("words")
        counts = spark.sql("SELECT word, count(*) AS total FROM words GROUP BY word")
        console.show_with_header(counts, batch_time_ms(batch), rows)
        if output_path:
            (counts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write
             .mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch_id={batch_id}"))

    return start(tokens, [run], checkpoint, interval=f"{interval_seconds} seconds",
                 available_now=available_now)


def words_to_database(lines: DataFrame, *, url: str, checkpoint: str,
                      table: str = "packetData", properties: dict[str, str] | None = None,
                      interval: str = "1 second", available_now: bool = False) -> StreamingQuery:
    """One database row ``(name=word, value='1')`` per word occurrence, replay-safe."""
    rows = (words.tokenize(lines, keep=["line_id"], token="name")
            .select("line_id", "position", "name", F.lit("1").alias("value")))

    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc.write_batch(batch, url, table, batch_id, properties=properties,
                         column_types="name VARCHAR(32672), value VARCHAR(8)")

    return start(rows, [write], checkpoint, interval=interval, available_now=available_now)


def word_totals_to_database(lines: DataFrame, *, url: str, checkpoint: str, table: str = "word_totals",
                            properties: dict[str, str] | None = None, interval: str = "1 second",
                            available_now: bool = False) -> StreamingQuery:
    """One database row ``(word, total)`` per word; each batch adds its occurrences at once, and only once."""
    tokens = words.tokenize(lines, token="word").select("word")

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = words.word_count(batch).withColumnRenamed("count", "total")
        jdbc.add_totals(totals, url, table, batch_id, "word", "total", properties=properties,
                        column_types="word VARCHAR(32672)")

    return start(tokens, [write], checkpoint, interval=interval, available_now=available_now)


def text_files_per_batch(lines: DataFrame, *, prefix: str, checkpoint: str,
                         interval_seconds: float = 1.0,
                         available_now: bool = False) -> StreamingQuery:
    """Each batch's ``word<TAB>count`` lines in the folder ``prefix-<batch time ms>``."""
    tokens = with_batch_time(words.tokenize(lines, token="word").select("word"))

    def write(batch: DataFrame, batch_id: int) -> None:
        files.write_tab_separated(words.word_count(batch.select("word")), prefix,
                                  batch_time_ms(batch))

    return start(tokens, [write], checkpoint, interval=f"{interval_seconds} seconds",
                 available_now=available_now)


def land_queue_messages(deliveries: DataFrame, *, path: str, checkpoint: str,
                        interval: str = "1 second", available_now: bool = False) -> StreamingQuery:
    """Land deliveries partitioned by queue name, once per delivery across replays."""
    def write(batch: DataFrame, batch_id: int) -> None:
        files.land_batch(batch, path, batch_id, partition_by=["queue"])

    return start(deliveries, [write], checkpoint, interval=interval, available_now=available_now)


def read_landed_queues(spark: SparkSession, path: str, queue: str | None = None) -> DataFrame:
    """The landed deliveries; naming a queue reads only its folders."""
    return _landed_queue(spark.read.schema(LANDED_DELIVERIES).parquet(path), queue)


def _landed_queue(landed: DataFrame, queue: str | None) -> DataFrame:
    """Landed rows under their exact queue names, of one queue if it is named."""
    if queue:
        landed = landed.where(F.col("queue") == queue)
    if queue is not None:
        landed = landed.where(F.col("exact_queue") == queue)
    return landed.withColumn("queue", F.col("exact_queue")).drop("exact_queue")


def cumulative_word_count(lines: DataFrame, *, checkpoint: str, table: str,
                          interval: str = "1 second",
                          available_now: bool = False) -> StreamingQuery:
    """Running total per word over the whole stream, updated after every batch.

    The counts live in the state store; each batch's changed totals replace the
    older ones under ``table``, which :func:`read_cumulative` reads.
    """
    counts = words.word_count(words.tokenize(lines, token="word"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.commit_batch(table, batch_id, {"totals": Change(batch, key=["word"])})

    writer = (counts.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def read_cumulative(spark: SparkSession, table: str) -> DataFrame:
    """Current totals, one row per word."""
    return tables.read_committed(spark, table, "totals")


def sliding_concat(lines: DataFrame, *, checkpoint: str, path: str, ts: str = "received_at",
                   order: str = "line_id", length: str = "30 seconds", slide: str = "5 seconds",
                   watermark: str = "1 minute", exclude: str | None = None,
                   interval: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Comma-joined lines of each sliding window, appended once the watermark passes it.

    ``exclude`` drops rows after the watermark has seen them, so an
    end-of-input marker can close the last windows without joining them.
    """
    marked = lines.withWatermark(ts, watermark)
    if exclude:
        # A condition that reads the event-time column stays above the
        # watermark, so excluded rows still move it.
        marked = marked.where(F.when(F.expr(exclude), F.col(ts).isNull()).otherwise(F.lit(True)))
    windows = (marked.groupBy(F.window(ts, length, slide).alias("w"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.array_join(F.transform(F.array_sort(F.collect_list(
                        F.struct(F.col(ts).alias("t"), F.col(order).alias("o"),
                                 F.col("line").alias("v")))), lambda x: x["v"]), ",")
                    .alias("lines")))
    out = windows.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "n", "lines")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    writer = (out.writeStream.outputMode("append").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def console_stream(stream: DataFrame, *, checkpoint: str, rows: int = 10, interval: str = "1 second",
            available_now: bool = False) -> StreamingQuery:
    """Print the first ``rows`` records of every micro-batch."""
    writer = (stream.writeStream.format("console").option("numRows", rows)
              .option("truncate", False).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def _store(batch: DataFrame, path: str | None, batch_id: int) -> None:
    if path:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def kafka_word_count(records: DataFrame, *, checkpoint: str, output_path: str | None = None,
                     interval: str = "2 seconds", available_now: bool = False,
                     rows: int = 10) -> StreamingQuery:
    """Words per micro-batch of a Kafka text topic, keys dropped, shown 10 at a time.

    Read the topic with :func:`rillet.sources.read_kafka` and ``group=`` to
    consume it as a consumer group.  A record repeated in a batch counts once.
    """
    values = records.select("topic", "partition", "offset", decode_utf8("value").alias("value"))

    def run(batch: DataFrame, batch_id: int) -> None:
        once = batch.dropDuplicates(["topic", "partition", "offset"])
        counts = words.word_count(words.tokenize(once, "value", token="word").select("word"))
        console.preview(counts, rows)
        _store(counts, output_path, batch_id)

    return start(values, [run], checkpoint, interval=interval, available_now=available_now)


def topic_console(messages_stream: DataFrame, topic_filter: str, *, checkpoint: str,
                  rows: int = 10, interval: str = "1 second",
                  available_now: bool = False) -> StreamingQuery:
    """Payloads of MQTT messages whose topic matches the filter, 10 per batch."""
    shown = filter_topic(messages_stream, topic_filter).select(
        "topic", decode_utf8("payload").alias("payload"), "ts")
    return console_stream(shown, checkpoint=checkpoint, rows=rows, interval=interval,
                   available_now=available_now)


def queue_console(spark: SparkSession, landed_path: str, queue: str, *, checkpoint: str,
                  rows: int = 10, interval: str = "1 second",
                  available_now: bool = False) -> StreamingQuery:
    """Bodies of one named queue from the landed table, reading only its partition."""
    stream = _landed_queue(read_landed_stream(spark, landed_path, LANDED_DELIVERIES), queue)
    shown = stream.select("delivery_tag", decode_utf8("body").alias("body"), "redelivered", "ts")
    return console_stream(shown, checkpoint=checkpoint, rows=rows, interval=interval,
                   available_now=available_now)


def line_value_counts(*connections: DataFrame, checkpoint: str, output_path: str | None = None,
                      interval: str = "1 second", available_now: bool = False,
                      rows: int = 10) -> StreamingQuery:
    """Identical whole lines per micro-batch over the union of several connections."""
    merged = sets.union_streams(*[c.select("line") for c in connections])

    def run(batch: DataFrame, batch_id: int) -> None:
        counts = words.count_by_value(batch, "line")
        console.preview(counts, rows)
        _store(counts, output_path, batch_id)

    return start(merged, [run], checkpoint, interval=interval, available_now=available_now)


def event_counts(raw: DataFrame, *, checkpoint: str, output_path: str | None = None,
                 interval: str = "10 seconds", available_now: bool = False,
                 message: str = "Received %d flume events.",
                 observe_as: str | None = "events") -> StreamingQuery:
    """Events per micro-batch, printed as a received-events message.

    With ``observe_as`` the count is also an observed metric of the query, so
    monitoring reads it from ``query.lastProgress["observedMetrics"]``.
    """
    stamped = with_batch_time(raw.select("received_at"))
    if observe_as:
        stamped = stamped.observe(observe_as, F.count(F.lit(1)).alias("n"))

    def run(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy("batch_time").agg(F.count(F.lit(1)).alias("n")).withColumn(
            "message", F.format_string(message, F.col("n")))
        for row in counted.select("message").collect():
            print(row.message)
        _store(counted, output_path, batch_id)

    return start(stamped, [run], checkpoint, interval=interval, available_now=available_now)


def _parsed_points(lines: DataFrame, dim: int, labeled: bool = True) -> DataFrame:
    """Parsed point lines; those without exactly ``dim`` features have an error."""
    parsed = point_ops.parse_points(lines, labeled=labeled)
    return parsed.withColumn("error", F.when(
        F.col("error").isNull() & (F.size("features") != dim),
        F.lit(f"not exactly {dim} features")).otherwise(F.col("error")))


def _quarantine_points(parsed: DataFrame, path: str, checkpoint: str, interval: str,
                       available_now: bool) -> StreamingQuery:
    """Store each micro-batch's rejected point lines with their reason, repeats once."""
    def store(batch: DataFrame, batch_id: int) -> None:
        (rejected_rows(batch.dropDuplicates(["source", "seq"]), ["source", "seq", "line"])
         .write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}"))

    return start(parsed, [store], checkpoint, interval=interval, available_now=available_now)


def points_online_regression(lines: DataFrame, *, model_path: str, quarantine_path: str,
                             checkpoint: str, dim: int = 2, ts: str = "arrived_at",
                             interval: str = "1 second", available_now: bool = False,
                             preview_rows: int = 10, watermark: str = "10 seconds",
                             exclude: str | None = None) -> StreamingQuery:
    """Point lines → rejects to quarantine, good points with ``dim`` features → model table.

    Two queries share the parse: one stores each micro-batch's rejects, the
    other trains on closed windows (see :mod:`rillet.streaming.learning`), a
    repeated ``(source, seq)`` once.  Returns the training query; the rejects
    query runs with ``-rejects`` appended to the checkpoint folder.
    """
    parsed = _parsed_points(lines, dim)
    rejects = _quarantine_points(parsed, quarantine_path, checkpoint.rstrip("/") + "-rejects",
                                 interval, available_now)
    good = learning.distinct_records(good_rows(parsed, [ts, "source", "seq", "label", "features"]),
                                     ["source", "seq"], ts, watermark)
    training = learning.online_regression(good, model_path=model_path, checkpoint=checkpoint,
                                          dim=dim, ts=ts, interval=interval,
                                          available_now=available_now,
                                          preview_rows=preview_rows, watermark=None,
                                          exclude=exclude)
    if available_now:
        rejects.awaitTermination()
    return training


def telemetry_online_regression(records: DataFrame, *, model_path: str, checkpoint: str,
                                features: tuple[str, ...] = ("memory", "cpu"),
                                scale: float = 0.01, zone: str = "+08:00",
                                interval: str = "1 second", available_now: bool = False,
                                preview_rows: int = 10, watermark: str = "1 hour",
                                exclude: str | None = None) -> StreamingQuery:
    """Kafka telemetry → good readings, each offset once → temperature model per second.

    ``exclude`` may name the record's ``device`` (its key) and ``timestamp``.
    """
    once = learning.distinct_records(records, ["topic", "partition", "offset"], "timestamp",
                                     watermark)
    values = once.select("timestamp", decode_utf8("key").alias("device"),
                         decode_utf8("value").alias("value"))
    good = good_rows(telemetry.parse_telemetry(values, "value", zone),
                     ["timestamp", "device", *telemetry.READINGS])
    examples = telemetry.assemble_features(good, "temp", features, scale)
    return learning.online_regression(
        examples.select("timestamp", "device", "label", "features"), model_path=model_path,
        checkpoint=checkpoint, dim=len(features), interval=interval, available_now=available_now,
        preview_rows=preview_rows, watermark=None, exclude=exclude)


def points_kmeans(training_lines: DataFrame, scoring_lines: DataFrame, *, initial,
                  model_path: str, output_path: str, quarantine_path: str, checkpoint: str,
                  ts: str = "arrived_at", decay: float = 1.0, interval: str = "1 second",
                  available_now: bool = False, preview_rows: int = 10,
                  watermark: str = "10 seconds",
                  exclude: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Train centres on landed point lines and assign the points of another stream to them.

    Training reads features only, scoring also keeps the label.  A repeated
    ``(source, seq)`` counts once and rejected lines go to the ``training``
    and ``scoring`` folders of the quarantine.  Returns the training and the
    scoring query.  With ``available_now`` scoring starts after training has ended.
    """
    dim, root = len(initial[0]), checkpoint.rstrip("/")

    def good_points(lines: DataFrame, name: str, labeled: bool) -> DataFrame:
        parsed = _parsed_points(lines, dim, labeled)
        rejects = _quarantine_points(parsed, f"{quarantine_path.rstrip('/')}/{name}",
                                     f"{root}/{name}-rejects", interval, available_now)
        if available_now:
            rejects.awaitTermination()
        kept = [ts, "source", "seq", *(["label"] if labeled else []), "features"]
        return learning.distinct_records(good_rows(parsed, kept), ["source", "seq"], ts, watermark)

    training = learning.kmeans_training(
        good_points(training_lines, "training", False), model_path=model_path,
        checkpoint=f"{root}/training", initial=initial, ts=ts, decay=decay, interval=interval,
        available_now=available_now, watermark=None, exclude=exclude)
    if available_now:
        training.awaitTermination()
    scoring = learning.kmeans_scoring(
        good_points(scoring_lines, "scoring", True), model_path=model_path,
        output_path=output_path, checkpoint=f"{root}/scoring", initial=initial, ts=ts,
        interval=interval, available_now=available_now, preview_rows=preview_rows)
    return training, scoring
