"""Telemetry jobs over the ``telemetry`` topic of ``kafka_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import decode_utf8
from rillet.functions.time import batch_start, utc_stamp
from rillet.operators import telemetry
from rillet.operators.routing import good_rows, rejected_rows
from rillet.session import checkpoint_root
from rillet.sources.tables import read_table

DEVICE_ZONE = "+08:00"
DEFAULT_INDEX = "micro"


RECORD = ["partition", "offset"]


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry records with their readings or an error; copies of a record included.

    Copies share partition and offset.  Jobs remove them after parsing, when rows
    are small and hold only what the job needs.
    """
    msgs = read_table(spark, folder, "kafka_messages").where(F.col("topic") == "telemetry")
    values = msgs.select(*RECORD, "timestamp", decode_utf8("key").alias("device"), decode_utf8("value").alias("value"))
    return telemetry.parse_telemetry(values, "value", DEVICE_ZONE)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct well-formed readings."""
    return good_rows(parsed(spark, folder), [*RECORD, "timestamp", "ts", *telemetry.READINGS]).dropDuplicates(RECORD)


def device_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct well-formed readings with the device that sent them, the record's key as text."""
    return good_rows(parsed(spark, folder), [*RECORD, "timestamp", "device", "ts", *telemetry.READINGS]
                     ).dropDuplicates(RECORD)


def parse_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed readings: time and five numbers."""
    return readings(spark, folder).select("partition", "offset", "ts", *telemetry.READINGS)


# Positional parse of telemetry values; good records meet every rule.
TELEMETRY_CTE = r"""
WITH rec AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", key,
         decode(value) AS value
  FROM kafka_messages WHERE topic = 'telemetry'
), f AS (
  SELECT *, string_split(value, ',') AS fl FROM rec
), t AS (
  SELECT *, string_split(fl[2], ' ') AS t1, string_split(fl[3], ' ') AS t2,
         regexp_replace(fl[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0
  FROM f
), raw AS (
  SELECT *,
    regexp_replace(t1[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s_temp,
    regexp_replace(t1[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s_humidity,
    string_split(regexp_replace(t2[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ':')[2] AS s_cpu,
    string_split(regexp_replace(t2[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ':')[2] AS s_memory,
    string_split(regexp_replace(t2[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ':')[2] AS s_disk
  FROM t
), num AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_temp, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN s_temp::DOUBLE END AS temp,
    CASE WHEN regexp_full_match(s_humidity, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN s_humidity::DOUBLE END AS humidity,
    CASE WHEN regexp_full_match(s_cpu, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN s_cpu::DOUBLE END AS cpu,
    CASE WHEN regexp_full_match(s_memory, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN s_memory::DOUBLE END AS memory,
    CASE WHEN regexp_full_match(s_disk, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN s_disk::DOUBLE END AS disk,
    CASE WHEN regexp_full_match(f0, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f0, '%Y-%m-%d %H:%M:%S') END AS local_ts
  FROM raw
), good AS (
  SELECT "partition", "offset", "timestamp", decode(key) AS device,
         timezone('UTC', local_ts - INTERVAL 8 HOUR) AS ts, temp, humidity, cpu, memory, disk
  FROM num
  WHERE local_ts IS NOT NULL AND isfinite(temp) AND isfinite(humidity) AND isfinite(cpu)
    AND isfinite(memory) AND isfinite(disk)
)
"""

PARSE_TELEMETRY_SQL = TELEMETRY_CTE + """
SELECT "partition", "offset", ts, temp, humidity, cpu, memory, disk FROM good
"""


def telemetry_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry records that fail parsing, with the reason."""
    return rejected_rows(parsed(spark, folder), [*RECORD, "value"]).dropDuplicates(RECORD)


def telemetry_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading as the JSON document indexed: five numbers and UTC time."""
    return readings(spark, folder).select("partition", "offset",
                                          telemetry.telemetry_document().alias("document"))


def telemetry_to_index(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with their UTC time text, as indexed."""
    return readings(spark, folder).select("partition", "offset", "humidity", "temp", "cpu",
                                          "memory", "disk", utc_stamp("ts").alias("time"))


TELEMETRY_TO_INDEX_SQL = TELEMETRY_CTE + """
SELECT "partition", "offset", humidity, temp, cpu, memory, disk,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS time
FROM good
"""


def index_bulk_documents(spark: SparkSession, folder: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """Bulk-index action and document per reading, with a stable id partition-offset."""
    docs = readings(spark, folder).select(
        F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string"))
        .alias("doc_id"),
        telemetry.telemetry_document().alias("document"))
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col("doc_id").alias("_id")).alias("index")))
    return docs.select("doc_id", action.alias("action"), "document")


def telemetry_features(spark: SparkSession, folder: str) -> DataFrame:
    """Regression examples: label temp, features [memory, cpu], unscaled."""
    out = telemetry.assemble_features(readings(spark, folder), "temp", ("memory", "cpu"))
    return out.select("partition", "offset", "ts", "label", "features")


TELEMETRY_FEATURES_SQL = TELEMETRY_CTE + """
SELECT "partition", "offset", ts, temp AS label, [memory, cpu] AS features FROM good
"""


def telemetry_features_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Regression examples with four features: humidity, cpu, memory, disk."""
    out = telemetry.assemble_features(readings(spark, folder), "temp",
                                      ("humidity", "cpu", "memory", "disk"))
    return out.select("partition", "offset", "label", "features")


TELEMETRY_FEATURES_WIDE_SQL = TELEMETRY_CTE + """
SELECT "partition", "offset", temp AS label, [humidity, cpu, memory, disk] AS features FROM good
"""


def telemetry_device_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and hour of broker time: good readings, rejects and mean temperature.

    The device is the record key decoded as text (null when the producer sent
    none).  One hub device sends a large share of all records; the counts are
    hash aggregates combined map-side, so it costs one partial row per input
    partition.
    """
    hour = batch_start("timestamp", 3600.0)
    good = F.col("error").isNull()
    return (parsed(spark, folder).select(*RECORD, "device", hour.alias("hour"), "error", "temp")
            .dropDuplicates(RECORD).groupBy("device", "hour")
            .agg(F.count_if(good).alias("readings"),
                 F.count_if(~good).alias("rejects"),
                 F.avg("temp").alias("mean_temp")))


TELEMETRY_DEVICE_HEALTH_SQL = TELEMETRY_CTE + """
SELECT decode(key) AS device, to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour,
       count(*) FILTER (WHERE ok) AS readings, count(*) FILTER (WHERE NOT ok) AS rejects,
       avg(CASE WHEN ok THEN temp END) AS mean_temp
FROM (SELECT *, coalesce(local_ts IS NOT NULL AND isfinite(temp) AND isfinite(humidity)
                         AND isfinite(cpu) AND isfinite(memory) AND isfinite(disk), false) AS ok
      FROM num)
GROUP BY ALL
"""


def telemetry_device_status(spark: SparkSession, folder: str) -> DataFrame:
    """The newest reading of every device, whatever the order of arrival."""
    rows = good_rows(parsed(spark, folder), [*RECORD, "timestamp", "device", "ts", *telemetry.READINGS])
    return telemetry.newest_readings(rows).select("device", "ts", *telemetry.READINGS)


TELEMETRY_DEVICE_STATUS_SQL = TELEMETRY_CTE + """
SELECT DISTINCT ON (device) device, ts, temp, humidity, cpu, memory, disk
FROM good WHERE device IS NOT NULL
ORDER BY device, ts DESC, "timestamp" DESC, "partition" DESC, "offset" DESC
"""


def telemetry_late_readings(spark: SparkSession, folder: str, limit_seconds: float = 60.0) -> DataFrame:
    """Per device and day, how far readings arrive behind their own time, to size a watermark."""
    return telemetry.late_readings(device_readings(spark, folder), limit_seconds)


TELEMETRY_LATE_READINGS_SQL = TELEMETRY_CTE + """
SELECT device, ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, count(*) AS readings,
       count(*) FILTER (WHERE delay > 60000000) AS late,
       list_sort(list(delay))[(count(*) * 99 + 99) // 100] / 1e6 AS p99_delay, max(delay) / 1e6 AS max_delay
FROM (SELECT *, epoch_us("timestamp") - epoch_us(ts) AS delay FROM good)
GROUP BY ALL
"""


def telemetry_temperature_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose temperature is far from their device's median that day.

    The readings are used three times, so they are parsed once and written to
    the session's checkpoint folder.
    """
    checkpoint_root(spark)
    rows = device_readings(spark, folder).select(*RECORD, "device", "ts", "temp").checkpoint()
    return telemetry.temperature_outliers(rows)


TELEMETRY_TEMPERATURE_OUTLIERS_SQL = TELEMETRY_CTE + """
, u AS (
  SELECT *, median(temp) OVER (PARTITION BY device, day) AS usual_temp
  FROM (SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS day FROM good)
), s AS (
  SELECT *, median(abs(temp - usual_temp)) OVER (PARTITION BY device, day) AS spread FROM u
)
SELECT "partition", "offset", device, ts, temp, usual_temp
FROM s WHERE abs(temp - usual_temp) > 3.0 * 1.4826 * spread
"""


def telemetry_outages(spark: SparkSession, folder: str, limit_seconds: int = 3600) -> DataFrame:
    """Periods without telemetry from a device, to send someone there; ``back_at`` is null while it is silent."""
    sent = read_table(spark, folder, "kafka_messages").where(F.col("topic") == "telemetry")
    now = sent.agg(F.max("timestamp").alias("now"))
    times = device_readings(spark, folder).where("device IS NOT NULL").select("device", "ts").distinct()
    return telemetry.silent_periods(times, limit_seconds).crossJoin(F.broadcast(now)).where(
        (F.unix_micros(F.coalesce("back_at", "now")) - F.unix_micros("silent_from")) > limit_seconds * 1_000_000
    ).drop("now")


TELEMETRY_OUTAGES_SQL = TELEMETRY_CTE + """
, d AS (SELECT DISTINCT device, ts FROM good WHERE device IS NOT NULL),
  n AS (SELECT device, ts AS silent_from, lead(ts) OVER (PARTITION BY device ORDER BY ts) AS back_at FROM d)
SELECT * FROM n
WHERE coalesce(back_at, (SELECT max("timestamp") FROM kafka_messages WHERE topic = 'telemetry'))
      - silent_from > INTERVAL 1 HOUR
"""
