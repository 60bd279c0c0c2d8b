"""Sliding windows over event time.

A window of ``length`` sliding by ``slide`` is the union of
``length / slide`` consecutive panes of width ``slide``.  Every row belongs to
exactly one pane, so the jobs aggregate each pane once (sorting its lines or
counting its words) and only then fan the small pane results out to the
windows that contain them.  That replaces a 6x copy of every input row with a
6x copy of one row per pane (and word).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.time import batch_start

# Window lengths whose windows are counted together for a key.
STRETCH = 4


def _pane_windows(length: float, slide: float):
    panes = int(round(length / slide))
    if panes * slide != length:
        raise ValueError("the window length must be a multiple of the slide")
    width = int(round(slide * 1_000_000))
    offsets = F.array(*[F.lit(k * width) for k in range(panes)])
    return panes, offsets


def _window_starts(pane_start: str, length: float, slide: float):
    """One row per window holding the pane: ``window_start = pane - k * slide``."""
    _, offsets = _pane_windows(length, slide)
    return F.explode(F.transform(offsets, lambda off: F.timestamp_micros(
        F.unix_micros(F.col(pane_start)) - off)))


def sliding_concat(df: DataFrame, ts: str, value: str, order: Sequence[str] = (),
                   length: float = 30.0, slide: float = 5.0, sep: str = ",",
                   by: Sequence[str] = ()) -> DataFrame:
    """Join the values of each sliding window with ``sep``, in (ts, *order) order.

    Windows are ``[start, start + length)`` for every start that is a multiple
    of ``slide``; windows without rows give no row.  Values are used as they
    are: empty values leave adjacent separators and nothing is escaped.
    ``by`` keeps one window per key (for example per connection), which also
    spreads a busy window over several tasks.
    """
    by = list(by)
    keys = [ts, *order]
    item = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], F.col(value).alias("v"))
    panes = (df.select(*by, batch_start(ts, slide).alias("pane_start"), item.alias("item"))
             .groupBy(*by, "pane_start")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.array_join(F.transform(F.array_sort(F.collect_list("item")),
                                           lambda x: x["v"]), sep).alias("text")))
    windows = (panes.select(*by, _window_starts("pane_start", length, slide).alias("window_start"),
                            F.struct("pane_start", "text").alias("pane"), "n")
               .groupBy(*by, "window_start")
               .agg(F.sum("n").alias("n"),
                    F.array_join(F.transform(F.array_sort(F.collect_list("pane")),
                                             lambda p: p["text"]), sep).alias("lines")))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(int(length * 1_000_000)))
    return windows.select(*by, "window_start", end.alias("window_end"), "n", "lines")


def sliding_count(words: DataFrame, ts: str, key: str = "word", length: float = 30.0,
                  slide: float = 5.0, name: str = "count", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each key in every sliding window that holds it.

    Keys are counted per pane first (map-side combined).  The counts of a key
    then meet once for each stretch of ``STRETCH`` window lengths, and its windows are
    summed up there, so no task holds a copy of a count for every window.
    """
    by = list(by)
    per_pane = (words.select(*by, batch_start(ts, slide).alias("pane_start"), key)
                .groupBy(*by, "pane_start", key).agg(F.count(F.lit(1)).alias("c")))
    panes, offsets = _pane_windows(length, slide)
    width = int(round(length * 1_000_000))

    def stretch(start: Column) -> Column:
        return F.floor(start / F.lit(STRETCH * width))

    pane = F.unix_micros("pane_start")
    stretches = F.array_distinct(F.array(stretch(pane - F.lit(width - width // panes)), stretch(pane)))
    met = (per_pane.select(*by, key, F.struct(pane.alias("at"), "c").alias("pane"), F.explode(stretches).alias("stretch"))
           .groupBy(*by, key, "stretch").agg(F.collect_list("pane").alias("panes")))
    starts = F.array_distinct(F.flatten(F.transform("panes", lambda p: F.transform(offsets, lambda off: p["at"] - off))))
    each = met.select(*by, key, "panes", F.explode(
        F.filter(starts, lambda start: stretch(start).eqNullSafe(F.col("stretch")))).alias("start"))
    # Rows without a time are in as many windows without a start as others are in windows.
    total = F.aggregate("panes", F.lit(0).cast("bigint"), lambda acc, p: acc + F.when(
        F.col("start").isNull(), p["c"] * panes).when(
        (p["at"] >= F.col("start")) & (p["at"] < F.col("start") + width), p["c"]).otherwise(F.lit(0)))
    return each.select(*by, F.timestamp_micros("start").alias("window_start"), key, total.alias(name))
