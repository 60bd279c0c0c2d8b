"""Broker-message jobs: Kafka values and replays, MQTT topics, queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.text import decimal_or_null, decode_utf8
from rillet.functions.time import batch_start
from rillet.operators import messages
from rillet.sources.tables import read_table

# Subscription filters checked against every distinct MQTT topic.
MQTT_FILTERS = ("site/+/temperature", "site/#", "+/+/door", "#", "site/+/button/+",
                "/site/+/alarm")
DEFAULT_TOPIC_FILTER = "site/+/temperature"
DEFAULT_QUEUE = "lift.events"


def kafka_message_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every Kafka record's value as text, keys dropped."""
    return messages.message_values(read_table(spark, folder, "kafka_messages"))


KAFKA_MESSAGE_VALUES_SQL = """
SELECT topic, "partition", "offset", decode(value) AS value FROM kafka_messages
"""


def kafka_replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record (topic, partition, offset); producer retries stay."""
    msgs = read_table(spark, folder, "kafka_messages").select(
        "topic", "partition", "offset", "key", "value", "timestamp")
    return messages.drop_replays(msgs)


KAFKA_REPLAY_DEDUP_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value,
       "timestamp"
FROM kafka_messages
"""


def mqtt_topic_filter_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Which distinct topics each subscription filter matches, with message counts."""
    topics = (read_table(spark, folder, "mqtt_messages").groupBy("topic")
              .agg(F.count(F.lit(1)).alias("messages")))
    return messages.topic_filter_matches(topics, MQTT_FILTERS).select("filter", "topic",
                                                                       "messages")


def mqtt_topic_console(spark: SparkSession, folder: str,
                       topic_filter: str = DEFAULT_TOPIC_FILTER) -> DataFrame:
    """Payloads of messages whose topic matches the filter."""
    msgs = read_table(spark, folder, "mqtt_messages")
    return messages.filter_topic(msgs, topic_filter).select(
        "topic", decode_utf8("payload").alias("payload"), "ts")


def queue_console(spark: SparkSession, folder: str, queue: str = DEFAULT_QUEUE) -> DataFrame:
    """Bodies of one named queue, redeliveries included."""
    msgs = messages.queue_messages(read_table(spark, folder, "queue_messages"), queue)
    return msgs.select("delivery_tag", decode_utf8("body").alias("body"), "redelivered", "ts")


def queue_redelivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, redeliveries and their share per exact queue name and hour.

    A rising share means consumers fail or time out before acknowledging.
    """
    msgs = read_table(spark, folder, "queue_messages").select(
        "queue", batch_start("ts", 3600.0).alias("hour"), "redelivered")
    counts = msgs.groupBy("queue", "hour").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("redelivered")).alias("redeliveries"))
    return counts.withColumn("rate", F.col("redeliveries") / F.col("deliveries"))


QUEUE_REDELIVERY_RATE_SQL = """
SELECT queue, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, count(*) AS deliveries,
       count(*) FILTER (WHERE redelivered) AS redeliveries,
       (count(*) FILTER (WHERE redelivered))::DOUBLE / count(*) AS rate
FROM queue_messages GROUP BY ALL
"""


def button_presses(spark: SparkSession, folder: str) -> DataFrame:
    """Elevator button presses per site, floor and hour; a message delivered twice counts once."""
    level = F.split("topic", "/")
    presses = (read_table(spark, folder, "mqtt_messages").where(F.col("topic").startswith("site/"))
               .where(F.col("payload") == F.lit(b"pressed")).distinct()
               .select(level.alias("level"), batch_start("ts", 3600.0).alias("hour")))
    return (presses.where("size(level) = 4 AND level[2] = 'button' AND level[1] != '' AND level[3] != ''")
            .groupBy(F.col("level")[1].alias("site"), F.col("level")[3].alias("floor"), "hour")
            .agg(F.count("*").alias("presses")))


BUTTON_PRESSES_SQL = """
SELECT level[2] AS site, level[4] AS floor, hour, count(*) AS presses
FROM (SELECT string_split(topic, '/') AS level, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour
      FROM (SELECT DISTINCT * FROM mqtt_messages) WHERE payload = 'pressed'::BLOB)
WHERE len(level) = 4 AND level[1] = 'site' AND level[3] = 'button' AND level[2] != '' AND level[4] != ''
GROUP BY ALL
"""


def kafka_landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lost offsets and repeated copies of each Kafka partition, and where to read again.

    Each record also marks the offset after it.  An offset that is marked but
    not landed begins a gap, so gaps are found without sorting a partition.
    """
    rows = read_table(spark, folder, "kafka_messages").groupBy("topic", "partition", "offset").agg(
        F.count("*").alias("rows"))
    marks = F.array(F.struct("offset", "rows"), F.struct((F.col("offset") + 1).alias("offset"), F.lit(0).alias("rows")))
    offsets = (rows.select("topic", "partition", F.inline(marks)).groupBy("topic", "partition", "offset")
               .agg(F.sum("rows").alias("rows")))
    landed = F.when(F.col("rows") > 0, F.col("offset"))
    found = offsets.groupBy("topic", "partition").agg(
        F.min(landed).alias("first_offset"), F.max(landed).alias("last_offset"), F.count(landed).alias("records"),
        (F.sum("rows") - F.count(landed)).alias("copies"),
        F.min(F.when(F.col("rows") == 0, F.col("offset"))).alias("gap"))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return found.withColumn("missing", missing).select(
        "topic", "partition", "first_offset", "last_offset", "records", "copies", "missing",
        F.when(F.col("missing") > 0, F.col("gap")).alias("first_missing"))


KAFKA_LANDING_AUDIT_SQL = """
WITH r AS (SELECT topic, "partition", "offset", count(*) AS n FROM kafka_messages GROUP BY ALL),
     g AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS following FROM r)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       (sum(n) - count(*))::BIGINT AS copies, max("offset") - min("offset") + 1 - count(*) AS missing,
       min(CASE WHEN following > "offset" + 1 THEN "offset" + 1 END) AS first_missing
FROM g GROUP BY ALL
"""


def kafka_day_replay(spark: SparkSession, folder: str) -> DataFrame:
    """From which to which offset each partition must be read, to read one day again."""
    return messages.day_offsets(read_table(spark, folder, "kafka_messages").select(
        "topic", "partition", "offset", "timestamp"))


def mqtt_alarm_context(spark: SparkSession, folder: str) -> DataFrame:
    """Every site alarm with the temperature and humidity last measured there before it."""
    level = F.split("topic", "/", -1)
    rows = (read_table(spark, folder, "mqtt_messages").where(F.col("topic").startswith("site/")).distinct()
            .select(level.alias("level"), "payload", "ts")
            .where("size(level) = 3 AND level[1] != '' AND level[2] IN ('alarm', 'temperature', 'humidity')")
            .select(F.col("level")[1].alias("site"), F.col("level")[2].alias("kind"), "ts",
                    decode_utf8("payload").alias("text"), decimal_or_null(decode_utf8("payload")).alias("value")))
    rows = rows.where("kind = 'alarm' OR value IS NOT NULL")
    kinds = ("temperature", "humidity")
    newest = {kind: F.when(F.col("kind") == kind, F.struct("ts", "value")) for kind in kinds}
    rows = rows.withColumns({**newest, "day": batch_start("ts", 86400.0), "is_alarm": F.col("kind") == "alarm"})

    # The newest reading of the same day, else that of an earlier one; so a busy site is sorted in many tasks.
    today = Window.partitionBy("site", "day").orderBy("ts", "is_alarm").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("site").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("site", "day").agg(*[F.max(kind).alias(kind) for kind in kinds]).select(
        "site", "day", *[F.max(kind).over(before).alias(f"earlier_{kind}") for kind in kinds])
    found = (rows.withColumns({kind: F.max(kind).over(today) for kind in kinds}).where("is_alarm")
             .join(days, ["site", "day"]))
    last = {kind: F.coalesce(kind, f"earlier_{kind}") for kind in kinds}
    return found.select("site", "ts", F.col("text").alias("alarm"), *[
        column for kind in kinds for column in (last[kind]["value"].alias(kind), last[kind]["ts"].alias(f"{kind}_at"))])
