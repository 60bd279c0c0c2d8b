"""As-of lookup: for each key time, the latest version time at or before it.

Spark has no as-of join, so it is composed from equi-joins and windows.
Both sides are first reduced to distinct times.  Times are bucketed (by day
by default); inside a bucket a window carries the last version forward, and
a key that precedes every version of its bucket takes the last version of
the closest earlier bucket, found with a window over the per-bucket maxima
(one row per bucket).  No window spans all rows and nothing is cross joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.time import batch_start


def latest_version(keys: DataFrame, versions: DataFrame, key: str, version: str,
                   name: str = "version", bucket_seconds: float = 86400.0) -> DataFrame:
    """Rows ``(key, name)``: the greatest version time ``<=`` each key time, or null."""
    k = keys.select(F.col(key).alias("_t")).distinct().withColumn("_is_key", F.lit(1))
    v = versions.select(F.col(version).alias("_t")).distinct().withColumn("_is_key", F.lit(0))
    both = k.unionByName(v).withColumn("_bucket", batch_start("_t", bucket_seconds))
    both = both.withColumn("_v", F.when(F.col("_is_key") == 0, F.col("_t")))
    carry = Window.partitionBy("_bucket").orderBy("_t", "_is_key").rowsBetween(
        Window.unboundedPreceding, 0)
    within = both.withColumn("_found", F.last("_v", ignorenulls=True).over(carry))
    per_bucket = v.withColumn("_bucket", batch_start("_t", bucket_seconds)).groupBy(
        "_bucket").agg(F.max("_t").alias("_bucket_last"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (within.select("_bucket").distinct()
               .join(per_bucket, on="_bucket", how="left")
               .withColumn("_prior", F.last("_bucket_last", ignorenulls=True).over(earlier))
               .select("_bucket", "_prior"))
    found = (within.where(F.col("_is_key") == 1)
             .join(buckets, on="_bucket", how="left")
             .select(F.col("_t").alias(key), F.coalesce("_found", "_prior").alias(name)))
    return found
