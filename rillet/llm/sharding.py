"""Cut a corpus into shards of near-equal bytes by histogram sort.

Documents are ordered by a key: the hash of their text, then the hash of their
id.  The keys that part the shards are found by counting the exact bytes below
evenly spaced candidate keys, then between the two candidates around each
boundary, until every boundary is within the tolerance.  Then the rows move
once.  Equal texts are neighbours and share a shard, unless a group of them is
so large that only a cut inside it meets the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.common import saved
from rillet.sources import read_table

SHARDS = 8
TOLERANCE = 0.002     # of a shard's bytes
DIGITS = 3            # hexadecimal digits that a round adds: 4096 candidates for each boundary
KEY_LENGTH = 32


def _hex(*columns) -> F.Column:
    return F.lpad(F.hex(F.xxhash64(*columns)), 16, "0")


def find_splitters(keys: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[str]:
    """``shards - 1`` keys; a shard starts at its key and ends before the next one.

    ``keys`` has ``key`` (hexadecimal, ``KEY_LENGTH`` digits) and ``size``.  A
    round returns ``16 ** DIGITS`` counts for each open boundary at most,
    whatever the number of rows.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    splitters: list[str] = [""] * (shards - 1)
    todo = {"": (0, list(range(shards - 1)))}       # open prefix: bytes below it, its boundaries
    length = 0
    while todo:
        length += DIGITS
        upper = F.substring("key", 1, max(length - DIGITS, 0)) if length > DIGITS else F.lit("")
        counts = (keys.where(upper.isin(list(todo))).groupBy(F.substring("key", 1, length).alias("p"))
                  .agg(F.sum("size").alias("n")).collect())
        following = {}
        for prefix, (below, boundaries) in todo.items():
            inside = sorted((r.p, r.n) for r in counts if r.p.startswith(prefix))
            for k in boundaries:
                goal, start = total * (k + 1) / shards, below
                for p, n in inside:
                    if start + n >= goal:
                        break
                    start += n
                else:
                    splitters[k] = "g"              # no rows: above all keys
                    continue
                if goal - start <= min(allowed, start + n - goal) or length >= KEY_LENGTH:
                    splitters[k] = p
                elif start + n - goal <= allowed:
                    splitters[k] = p + "g"          # just above all keys with this prefix
                else:
                    following.setdefault(p, (start, []))[1].append(k)
        todo = following
    return splitters


def shard_by_bytes(documents: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """The documents with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the number of UTF-8 bytes of the text plus 1; a null text has
    none, and the checksum of an empty one.  ``slot`` numbers the rows of a shard
    from 0 without gaps, in a hash-random order.  Input columns of these
    names are replaced.  Repeated rows are kept and stay in one shard.
    """
    key = F.concat(_hex(F.coalesce("text", F.lit(""))), _hex("doc_id", F.lit(9)))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    rows = documents.withColumns({"size": size, "_key": key})
    keys = saved(rows.select(F.col("_key").alias("key"), "size"), "keys")
    splitters = find_splitters(keys, shards, tolerance)

    def shard(column: str):
        above = F.filter(F.array(*[F.lit(s) for s in splitters]).cast("array<string>"), lambda s: s <= F.col(column))
        return F.size(above).cast("int")

    # Slots: rows before a range of id hashes in the same shard, then the place inside the range.
    part = lambda column: F.substring(column, 17, DIGITS)
    counts = keys.groupBy(shard("key").alias("shard"), part("key").alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(F.substring("_key", 17, 16), "_key"))
    return (rows.withColumns({"shard": shard("_key"), "_part": part("_key"),
                              "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary"))})
            .join(F.broadcast(offsets), ["shard", "_part"])     # 4096 rows for each shard at most
            .withColumn("slot", (F.col("_before") + place - 1).cast("bigint"))
            .select(*[c for c in documents.columns if c not in ("size", "text_crc32", "shard", "slot")],
                    "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard the table ``documents``; lists where each document goes."""
    found = shard_by_bytes(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
