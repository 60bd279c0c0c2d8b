"""Running counts: the table form of keyed state across batches.

A stream that keeps one counter per key and emits the new value at every
occurrence numbers the occurrences of each key in arrival order, starting
after the key's seed.  On a table that is a prefix count per key.

A plain ``row_number() over (partition by key)`` sends every occurrence of
a key to one task, so a word holding a third of all tokens would pin a third
of the data to one core.  Instead the count is split in two levels:

1. occurrences are bucketed by a coarse time bucket that follows the order
   (for example the 1-second batch); each ``(key, bucket)`` is counted and
   numbered on its own, so a hot key is spread over all its buckets;
2. a small prefix sum over the per-bucket counts of each key gives every
   bucket its offset, which is added back.

Both windows use the same ``(key, bucket)`` partitioning as the join that
adds the offsets, so the large side is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.time import batch_start


def running_count(occurrences: DataFrame, key: str, order: Sequence[str],
                  seed: DataFrame | None = None, seed_key: str = "word",
                  seed_value: str = "seed", bucket_seconds: float = 1.0,
                  name: str = "count") -> DataFrame:
    """Add ``name``: the key's seed plus its occurrences up to and including this row.

    ``order`` lists the columns that order occurrences; the first must be a
    timestamp, from which the bucket is cut.  Seeds of keys that never occur
    produce no rows.
    """
    ts = order[0]
    occ = occurrences.withColumn("_bucket", batch_start(ts, bucket_seconds))
    per_bucket = occ.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if seed is not None:
        seeds = seed.select(F.col(seed_key).alias(key), F.col(seed_value).alias("_seed"))
        offsets = (offsets.join(seeds, on=key, how="left")
                   .withColumn("_offset", F.col("_offset") + F.coalesce("_seed", F.lit(0)))
                   .drop("_seed"))
    within = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order))
    numbered = occ.withColumn("_rank", within)
    return (numbered.join(offsets.select(key, "_bucket", "_offset"), on=[key, "_bucket"])
            .withColumn(name, (F.col("_rank") + F.col("_offset")).cast("bigint"))
            .drop("_bucket", "_rank", "_offset"))
