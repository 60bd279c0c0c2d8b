"""Mix the sources of a corpus to target weights.

Every document gets a hash-random key.  In the order of the keys, each source
is read as often as its target needs whole epochs, and a last time up to the
word at which the target is reached exactly.  That cut is found by prefix sums
in two levels, over ranges of keys and then inside the one range that holds the
cut.  No task sees a whole source, and no text is moved: a document is taken or
left by comparing its key with the cut of its source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.common import WORD, saved
from rillet.sources import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2
RANGES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The words each source should give: ``source``, ``source_size`` and ``target``.

    The sources, in the order of their names with null last, take the weights
    in turn.  Together they give ``share`` times all words.  No target exceeds
    ``max_epochs`` times its source; what is above goes to the others by weight.
    ``sizes`` has ``source`` and ``size`` for each document.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(max_epochs)
    sources = (sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
               .withColumn("weight", weight).withColumn("limit", limit))
    # Sources fill up in the order of limit / weight.  With those before a source full, the rest share by weight.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum("source_size").over(Window.partitionBy()) * float(share)
    level = ((wanted - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    # The level at the first source that stays below its limit holds for all later ones.
    filled = sources.withColumn("level", level).withColumn("open", F.expr("level * weight < limit"))
    final = -F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), -F.col("level")))).over(
        Window.partitionBy())["col2"]
    return filled.withColumn("final", final).select(
        "source", "source_size",
        F.when(F.col("final").isNull(), F.col("limit"))
        .otherwise(F.least("limit", F.col("final") * F.col("weight"))).alias("target"))


def _sized(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` as the struct ``row``, with its source, words and random key."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return documents.select(F.struct("*").alias("row"), "source", words.alias("size"),
                            F.xxhash64("doc_id", F.lit(6)).alias("key"))


def _cuts(rows: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """For each source: its target, its whole epochs, and where the last epoch ends."""
    epochs = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    targets = saved(source_targets(rows, weights, share, max_epochs).withColumn("epochs", epochs).withColumn(
        "rest", F.floor("target") - F.col("epochs") * F.col("source_size")), "targets")
    same = F.col("r.source").eqNullSafe(F.col("t.source"))

    # Level 1: the range of keys in which the last epoch ends.
    span = F.floor(F.col("key") / (2.0 ** 64 / RANGES))
    upto = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (rows.groupBy("source", span.alias("span")).agg(F.sum("size").alias("words"))
              .withColumn("end", F.sum("words").over(upto)))
    cut = (ranges.alias("r").join(targets.alias("t"), same).where("end > rest AND end - words <= rest")
           .select("r.source", "span", F.expr("rest - (end - words)").alias("left")))
    # Level 2: the document of that range at which it ends.
    upto = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    inside = (rows.withColumn("span", span).alias("r")
              .join(cut.alias("t"), same & (F.col("r.span") == F.col("t.span")))
              .groupBy("r.source", "key", "left").agg(F.sum("size").alias("words"))
              .withColumn("end", F.sum("words").over(upto)).where("end > left AND end - words <= left")
              .select("source", F.col("key").alias("cut_key"), F.expr("left - (end - words)").alias("cut_words"),
                      F.col("words").alias("cut_size")))
    return saved(targets.alias("r").join(inside.alias("t"), same, "left").select(
        "r.*", "cut_key", "cut_words", "cut_size"), "cuts")


def _taken(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` with the words that the mix takes of each."""
    last = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.floor(F.col("cut_words") * F.col("size") / F.col("cut_size")))
            .otherwise(F.lit(0)))
    return rows.alias("r").join(cuts.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        "r.*", "source_size", "target", (F.col("epochs") * F.col("size") + last).cast("bigint").alias("taken"))


def plan_mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """How many words of each document the mix takes.

    Columns: ``doc_id``, ``source``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` and ``taken``.  The sum of ``taken`` over a
    source is its target, rounded down.  Rows with the same ``doc_id`` (null
    included) that the cut falls on share it by size, each rounded down.
    """
    rows = saved(_sized(documents).select("row.doc_id", "source", "size", "key"), "sizes")
    return _taken(rows, _cuts(rows, weights, share, max_epochs)).drop("key")


def mix_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                  max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus: each document as many times as the mix reads it, with its own columns.

    The document at which a source's last epoch ends is cut after the last word
    taken; other columns stay as they were.  Documents without words have
    nothing to give and are left out.
    """
    sized = _sized(documents)
    cuts = _cuts(saved(sized.drop("row"), "sizes"), weights, share, max_epochs)
    reads = F.transform(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")),
                        lambda i: F.least(F.col("size"), F.col("taken") - (i - 1) * F.col("size")))
    pieces = F.regexp_extract_all("row.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    begun = F.array_join(F.slice(pieces, F.lit(1), F.col("read").cast("int")), "")
    text = F.when(F.col("read") < F.col("size"), begun).otherwise(F.col("row.text"))
    return (_taken(sized, cuts).where("taken > 0").select("row", "size", F.explode(reads).alias("read"))
            .select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the table ``documents`` by source."""
    return plan_mix(read_table(spark, folder, "documents"))
