"""Broker messages: Kafka values, replay copies, MQTT topic filters, queues."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import decode_utf8

KAFKA_RECORD_KEY = ("topic", "partition", "offset")


def message_values(df: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Drop the key and keep the value as UTF-8 text (null stays null)."""
    return df.select(*keep, decode_utf8("value").alias("value"))


def drop_replays(df: DataFrame, key: Sequence[str] = KAFKA_RECORD_KEY) -> DataFrame:
    """One row per record: copies share topic, partition and offset.

    Producer retries (the same key and value at a new offset) are separate
    records and stay.  The dedup is a hash aggregate, so copies collapse
    map-side before the shuffle.
    """
    return df.dropDuplicates(list(key))


def topic_filter_regex(topic_filter: str) -> str:
    """A Java regular expression equal to an MQTT subscription filter.

    ``+`` matches exactly one level (possibly empty), a final ``#`` matches
    the parent level and any number of further levels, other levels match
    exactly.  Filters starting with a wildcard never match ``$`` topics.
    """
    levels = topic_filter.split("/")
    if "#" in levels[:-1] or any("#" in lv and lv != "#" for lv in levels):
        raise ValueError(f"'#' must be a whole, final level: {topic_filter!r}")
    if any("+" in lv and lv != "+" for lv in levels):
        raise ValueError(f"'+' must be a whole level: {topic_filter!r}")
    parts = []
    for lv in levels:
        parts.append("[^/]*" if lv == "+" else ("#" if lv == "#" else re.escape(lv)))
    if parts[-1] == "#":
        body = "/".join(parts[:-1])
        pattern = f"(?:{body}(?:/.*)?)" if len(parts) > 1 else ".*"
    else:
        pattern = "/".join(parts)
    guard = "(?!\\$)" if levels[0] in ("+", "#") else ""
    return f"(?s)\\A{guard}{pattern}\\z"


def matches_topic(topic: Column, topic_filter: str) -> Column:
    return F.coalesce(topic.rlike(topic_filter_regex(topic_filter)), F.lit(False))


def topic_prefix(topic_filter: str) -> tuple[str, bool]:
    """The literal text every matching topic starts with, and whether it is the whole topic.

    ``site/+/x`` gives ``("site/", False)``, ``site/#`` gives ``("site", False)``
    (the parent level matches too) and ``a/b`` gives ``("a/b", True)``.
    """
    levels = topic_filter.split("/")
    literal = []
    for level in levels:
        if level in ("+", "#"):
            break
        literal.append(level)
    if len(literal) == len(levels):
        return topic_filter, True
    prefix = "/".join(literal)
    follows = levels[len(literal)]
    return (prefix + "/" if literal and follows == "+" else prefix), False


def filter_topic(df: DataFrame, topic_filter: str, topic: str = "topic") -> DataFrame:
    """Rows whose topic matches the subscription filter.

    The filter's literal prefix is added as a plain predicate, which reaches
    the Parquet scan; the exact level-by-level match follows.
    """
    prefix, exact = topic_prefix(topic_filter)
    if exact:
        return df.where(F.col(topic) == F.lit(prefix))
    if prefix:
        df = df.where(F.col(topic).startswith(prefix))
    return df.where(matches_topic(F.col(topic), topic_filter))


def topic_filter_matches(topic_counts: DataFrame, filters: Sequence[str],
                         topic: str = "topic") -> DataFrame:
    """One row per (filter, topic) that matches, for the given distinct topics.

    The filters are a short parameter list, so each becomes one predicate and
    the matches are exploded from an array; no join is needed.
    """
    hits = F.array(*[F.when(matches_topic(F.col(topic), f), F.lit(f)) for f in filters])
    return (topic_counts.select(F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("filter"),
                                "*"))


def queue_messages(df: DataFrame, queue: str) -> DataFrame:
    """Deliveries of exactly one named queue (case and spaces matter)."""
    return df.where(F.col("queue") == F.lit(queue))


def _offsets(offset: str) -> Column:
    """``{"topic":{"partition":offset}}`` of the rows of one topic, as Kafka readers take it."""
    pairs = F.array_sort(F.collect_list(F.struct("partition", F.col(offset).alias("offset"))))
    return F.to_json(F.map_from_arrays(F.array(F.first("topic")), F.array(F.map_from_entries(
        F.transform(pairs, lambda p: F.struct(p["partition"].cast("string"), p["offset"]))))))


def day_offsets(records: DataFrame) -> DataFrame:
    """For each topic and UTC day with records, the offsets from which and up to which that day lies.

    Columns: ``topic``, ``day``, ``starting_offsets`` and ``ending_offsets``, to be read with
    :func:`rillet.sources.live.read_kafka_range`.  A day begins at the lowest offset
    whose timestamp is not before it, and ends where the next day begins.

    Records are reduced to one row per partition and day before anything is sorted.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")).alias("day")
    lowest = records.groupBy("topic", "partition", day).agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    days, partitions = lowest.select("topic", "day").distinct(), lowest.groupBy("topic", "partition").agg(
        (F.max("high") + 1).alias("end"))
    later = Window.partitionBy("topic", "partition").orderBy("day")
    bound = lambda first: F.coalesce(F.min("low").over(later.rowsBetween(first, Window.unboundedFollowing)), "end")
    grid = days.join(partitions, "topic").join(lowest.drop("high"), ["topic", "partition", "day"], "left")
    return (grid.withColumns({"start": bound(0), "stop": bound(1)}).groupBy("topic", "day")
            .agg(_offsets("start").alias("starting_offsets"), _offsets("stop").alias("ending_offsets")))


def gap_offsets(audit: DataFrame) -> DataFrame:
    """Where to read each topic again that has lost offsets: from the first one lost to the last one landed.

    ``audit`` has ``topic, partition, last_offset`` and ``first_missing``; complete
    partitions are left out.
    """
    lost = audit.where("first_missing IS NOT NULL").withColumn("stop", F.col("last_offset") + 1)
    return lost.groupBy("topic").agg(_offsets("first_missing").alias("starting_offsets"),
                                     _offsets("stop").alias("ending_offsets"))
