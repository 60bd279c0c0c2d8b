"""Sensor telemetry lines to readings, documents and regression examples.

A value reads ``<yyyy-MM-dd HH:mm:ss>, <temp> <humidity>, cpu:<n> memory:<n> disk:<n>``
in the device's local time.  Fields are read by position: the value is split
on commas, fields 1 and 2 on single spaces, token 0 of each is skipped, and
the names before the colons are not checked.  Every token is trimmed of
white space and must be a finite decimal literal; field 0 must be a valid
local time.  Records failing any rule keep null readings and an ``error``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import decimal_or_null_sql, java_trim_sql
from rillet.functions.time import batch_start, utc_stamp
from rillet.operators.ranks import medians, same_group, tally, values_at_ranks

READINGS = ("temp", "humidity", "cpu", "memory", "disk")


def parse_telemetry(df: DataFrame, value: str = "value", zone: str = "+08:00") -> DataFrame:
    """Add ``ts`` and the five readings, plus ``error`` for records that fail.

    The parse runs in stages so that every intermediate value is computed
    once and the generated code stays small.
    """
    keep = [f"`{c}`" for c in df.columns]
    v = f"`{value}`"

    def after_colon(token: str) -> str:
        return f"get(split({java_trim_sql(token)}, ':'), 1)"

    raw = {
        "temp": java_trim_sql("get(_t1, 1)"),
        "humidity": java_trim_sql("get(_t1, 2)"),
        "cpu": after_colon("get(_t2, 1)"),
        "memory": after_colon("get(_t2, 2)"),
        "disk": after_colon("get(_t2, 3)"),
    }
    out = df.selectExpr("*", f"split({v}, ',') AS _f")
    out = out.selectExpr("*", "get(_f, 0) AS _f0", "get(_f, 2) AS _f2",
                         "split(get(_f, 1), ' ') AS _t1", "split(get(_f, 2), ' ') AS _t2")
    out = out.selectExpr("*", *[f"{sql} AS _s_{k}" for k, sql in raw.items()])
    out = out.selectExpr(
        "*", *[f"{decimal_or_null_sql(f'_s_{k}')} AS _{k}" for k in READINGS],
        f"try_to_timestamp(concat({java_trim_sql('_f0')}, ' {zone}'), "
        f"'yyyy-MM-dd HH:mm:ss XXX') AS _ts")
    bad_number = " OR ".join(f"_{k} IS NULL" for k in READINGS)
    error = (f"CASE WHEN {v} IS NULL THEN 'null value' "
             f"WHEN {v} = '' THEN 'empty value' "
             "WHEN _f2 IS NULL THEN 'fewer than three comma-separated fields' "
             f"WHEN {bad_number} THEN 'a reading is missing or not a finite number' "
             "WHEN _ts IS NULL THEN 'time is not yyyy-MM-dd HH:mm:ss' END")
    out = out.selectExpr("*", f"{error} AS error")
    return out.selectExpr(*keep, "error", "CASE WHEN error IS NULL THEN _ts END AS ts",
                          *[f"CASE WHEN error IS NULL THEN _{k} END AS {k}" for k in READINGS])


def telemetry_document(ts: str = "ts") -> F.Column:
    """JSON of the five readings and ``time``, the reading's instant in UTC."""
    return F.to_json(F.struct(*[F.col(k) for k in ("humidity", "temp", "cpu", "memory", "disk")],
                              utc_stamp(F.col(ts)).alias("time")))


def assemble_features(df: DataFrame, label: str = "temp",
                      features: Sequence[str] = ("memory", "cpu"),
                      scale: float | None = None) -> DataFrame:
    """``label`` and ``features`` (an array in the given order, optionally scaled)."""
    cols = [F.col(f) * F.lit(scale) if scale is not None else F.col(f) for f in features]
    return df.withColumns({"label": F.col(label).cast("double"),
                           "features": F.array(*[c.cast("double") for c in cols])})


def newest_readings(readings: DataFrame) -> DataFrame:
    """The newest reading of each ``device``, with all columns of ``readings``.

    Newest is the latest ``ts``, then the latest broker ``timestamp``, then the
    highest partition and offset, so neither the order of arrival nor repeated
    copies matter.  Maxima are combined before the shuffle.  Readings without a
    device are left out.
    """
    order = ["ts", "timestamp", "partition", "offset"]
    rest = [c for c in readings.columns if c not in ("device", *order)]
    newest = F.max(F.struct(*order, *rest)).alias("newest")
    return (readings.where(F.col("device").isNotNull()).groupBy("device").agg(newest)
            .select("device", "newest.*").select(readings.columns))


def late_readings(readings: DataFrame, limit_seconds: float = 60.0) -> DataFrame:
    """Per device and UTC day of broker time: how far readings arrive behind their own time.

    ``late`` counts delays above the limit.  ``p99_delay`` is the smallest delay
    that 99 of 100 readings do not exceed.  Delays are in seconds, negative where
    the device's clock runs ahead.
    """
    by, second = ["device", "day"], 1_000_000
    day = F.date_add(F.lit("1970-01-01").cast("date"),
                     F.floor(F.unix_micros("timestamp") / (86_400 * second)).cast("int"))
    delays = tally(readings.select("device", day.alias("day"),
                                   (F.unix_micros("timestamp") - F.unix_micros("ts")).alias("delay")), by, "delay")
    p99 = values_at_ranks(delays, by, "delay", {"p99": lambda n: F.floor((n * 99 + 99) / 100)}, cell_width=second)
    totals = delays.groupBy(*by).agg(
        F.sum("n").alias("readings"),
        F.sum(F.when(F.col("delay") > limit_seconds * second, F.col("n")).otherwise(0)).alias("late"),
        F.max("delay").alias("max"))
    return totals.alias("t").join(p99.alias("p"), same_group("t", "p", by)).select(
        "t.device", "t.day", "readings", "late", (F.col("p99") / second).alias("p99_delay"),
        (F.col("max") / second).alias("max_delay"))


def temperature_outliers(readings: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Readings far from the usual temperature of their device and UTC day, with ``usual_temp``.

    The usual temperature is the day's median.  The spread is the median distance
    from it, times 1.4826 to compare with a standard deviation.  Where the spread
    is 0, every other temperature is an outlier.
    """
    by = ["device", "day"]
    day = F.floor(F.unix_micros("ts") / 86_400_000_000)
    readings = readings.withColumn("day", day)
    temps = tally(readings, by, "temp")
    usual = medians(temps, by, "temp", "usual_temp")
    off = F.abs(F.col("temp") - F.col("usual_temp"))
    distances = (temps.alias("t").join(usual.alias("u"), same_group("t", "u", by))
                 .select("t.*", off.alias("off")).groupBy(*by, "off").agg(F.sum("n").alias("n")))
    spread = medians(distances, by, "off", "spread")
    limits = usual.alias("u").join(spread.alias("s"), same_group("u", "s", by)).select("u.*", "spread")
    return (readings.alias("r").join(limits.alias("l"), same_group("r", "l", by))
            .where(off > deviations * 1.4826 * F.col("spread")).select("r.*", "usual_temp").drop("day"))


def silent_periods(times: DataFrame, limit_seconds: float) -> DataFrame:
    """Each ``device``'s last time before a long silence, as ``silent_from``, and the next one, as ``back_at``.

    ``times`` has ``device`` and distinct ``ts``.  The last time of every device is
    always listed, with a null ``back_at``.  Days are sorted on their own and then
    chained, so a busy device is spread over many tasks.
    """
    by_day = times.withColumn("day", batch_start("ts", 86400.0))
    following = F.lead("ts").over(Window.partitionBy("device", "day").orderBy("ts"))
    days = by_day.groupBy("device", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    chained = days.select("device", F.col("last").alias("silent_from"),
                          F.lead("first").over(Window.partitionBy("device").orderBy("day")).alias("back_at"))
    inside = by_day.select("device", F.col("ts").alias("silent_from"), following.alias("back_at")).where(
        "back_at IS NOT NULL")
    silence = F.unix_micros("back_at") - F.unix_micros("silent_from")
    return inside.unionByName(chained).where(F.col("back_at").isNull() | (silence > int(limit_seconds * 1_000_000)))
