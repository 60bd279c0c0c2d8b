"""Live sources for Structured Streaming.

* :func:`read_lines` – lines of files arriving in a directory, or lines of a
  TCP socket; both give a ``line`` column (plus arrival time for sockets).
* :func:`read_kafka` – records of Kafka topics, from the brokers directly or as
  a consumer group, with ``key``/``value`` kept as bytes like the landed table.
* :func:`read_landed_stream` – a stream over a folder of landed Parquet
  messages (agent events, MQTT or queue deliveries) with a fixed schema,
  optionally reading only some partitions.

The Kafka reader needs the ``spark-sql-kafka`` package on the classpath; the
other readers use only what ships with Spark.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | None = None, *, host: str | None = None,
               port: int | None = None, max_files_per_trigger: int | None = None,
               with_path: bool = False) -> DataFrame:
    """Stream of text lines from a directory (``path``) or a socket (``host``/``port``).

    Directory streams read every file already present and each new file once;
    the checkpoint remembers which files were read.  ``with_path`` adds the
    source file of each line.
    """
    if path is not None:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        df = reader.load(path)
        if with_path:
            df = df.withColumn("path", F.input_file_name())
        return df.withColumnRenamed("value", "line")
    if host is None or port is None:
        raise ValueError("give a directory path, or a host and a port")
    df = (spark.readStream.format("socket").option("host", host).option("port", int(port))
          .option("includeTimestamp", True).load())
    return df.withColumnRenamed("value", "line").withColumnRenamed("timestamp", "received_at")


def read_log_files(spark: SparkSession, path: str, *, stream: bool = True,
                   max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Landed log files, to be read with ``path``, 1-based ``line_no`` and ``line``.

    A table read gives these lines.  A stream gives one row per new file, with its
    ``path``, ``bytes`` and ``modified_at``; pass each micro-batch to
    :func:`numbered_lines`, as the log jobs do.  The files are then read in blocks, so
    many tasks share a large one.

    A final newline ends the last line rather than starting an empty one, and
    carriage returns stay part of the line.
    """
    if not stream:
        return numbered_lines(spark, [path])
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # Without the column ``content``, no file is opened.
    return reader.load(path).select("path", F.col("length").alias("bytes"), F.col("modificationTime").alias("modified_at"))


def lines_of_batch(batch: DataFrame) -> DataFrame:
    """The numbered lines of the files named in a micro-batch; a batch that has lines is returned as it is.

    The names, at most as many as the stream's files per trigger, pass through the driver.
    """
    if "line" in batch.columns:
        return batch
    # Spark reads names as patterns.
    names = [re.sub(r"([\\*?\[\]{}])", r"\\\1", row.path) for row in batch.select("path").distinct().collect()]
    return numbered_lines(batch.sparkSession, names)


def numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Number the lines of files that are read in blocks.

    The row ids of a block are consecutive, so a line's number is its distance
    from the block's first id plus the lines of the file's earlier blocks.
    """
    rows = spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.input_file_name().alias("path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("modified_at"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = rows.groupBy("path", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines")).withColumn(
        "_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return rows.join(blocks, ["path", "_block"]).select(
        "path", (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line", "modified_at")


def read_kafka(spark: SparkSession, brokers: str, topics: str | list[str], *,
               group: str | None = None, starting_offsets: str = "latest",
               min_partitions: int | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Stream of Kafka records with columns ``key, value, topic, partition, offset, timestamp``.

    ``topics`` is a list or a comma-separated string.  ``group`` joins a
    consumer group (``kafka.group.id``); without it Spark tracks offsets in the
    checkpoint, which is what makes restarts exactly-once.
    """
    if not isinstance(topics, str):
        topics = ",".join(topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if group:
        reader = reader.option("kafka.group.id", group)
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_kafka_range(spark: SparkSession, brokers: str, starting_offsets: str, ending_offsets: str, *,
                     options: dict[str, str] | None = None) -> DataFrame:
    """The records of Kafka topics from one offset of each partition up to, not including, another.

    Both are JSON objects such as ``{"words":{"0":1000,"1":1207}}``, as
    :func:`rillet.operators.messages.day_offsets` and ``gap_offsets`` write them.
    Offsets that the brokers no longer hold are an error, not skipped.
    """
    topics = sorted(json.loads(starting_offsets))
    assign = json.dumps({topic: sorted(map(int, json.loads(starting_offsets)[topic])) for topic in topics})
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", brokers).option("assign", assign)
              .option("startingOffsets", starting_offsets).option("endingOffsets", ending_offsets)
              .option("failOnDataLoss", "true"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_landed_stream(spark: SparkSession, path: str, schema: str, *,
                       max_files_per_trigger: int | None = None,
                       where: str | None = None) -> DataFrame:
    """Stream over a folder of landed Parquet files with a declared schema.

    ``where`` filters on partition columns (for example ``queue = 'lift.events'``)
    so only the matching folders are listed and read.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.load(path)
    return df.where(where) if where else df
