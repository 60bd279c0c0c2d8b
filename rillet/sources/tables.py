"""Landed tables.

Each input lives as one Parquet table per name inside a folder.  Reading
through ``spark.read.parquet`` keeps column pruning and filter pushdown:
jobs select only the columns they use and Catalyst pushes that down to the
scan (``ReadSchema``), and filters on plain columns reach ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the message, log and sensor tables, as landed.
SCHEMAS = {
    "kafka_messages": "key binary, value binary, topic string, partition int, offset bigint, "
                      "timestamp timestamp, timestamp_type int",
    "log_lines": "path string, line_no bigint, line string, modified_at timestamp",
    "agent_events": "headers map<string,string>, body binary, received_at timestamp",
    "mqtt_messages": "topic string, payload binary, qos int, retained boolean, ts timestamp",
    "queue_messages": "queue string, body binary, delivery_tag bigint, redelivered boolean, "
                      "ts timestamp",
    "socket_lines": "line_id bigint, source string, line string, received_at timestamp",
    "point_lines": "source string, seq bigint, line string, arrived_at timestamp",
    "word_seeds": "word string, seed bigint",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from ``folder``.

    Tables with a declared schema are read with it, so no Parquet footer is
    opened to infer one; other tables fall back to inference.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))
