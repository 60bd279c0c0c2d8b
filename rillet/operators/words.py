"""Word jobs: tokens, per-word counts, whole-line counts, top-k, sketches.

All counts are hash aggregates, so Spark combines map-side before the
shuffle: a word that makes up a third of all tokens costs one partial row
per input partition, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import tokens


def tokenize(df: DataFrame, line: str = "line", keep: Sequence[str] = (),
             token: str = "token", position: str = "position") -> DataFrame:
    """One row per space-separated token, with its 0-based ``position`` in the line."""
    return df.select(*keep, F.posexplode(tokens(line)).alias(position, token))


def word_rows(df: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Each word occurrence paired with the count one, ready to be summed."""
    return (tokenize(df, line, keep, token="word")
            .withColumn("one", F.lit(1).cast("int")))


def word_count(words: DataFrame, by: Sequence[str] = (), word: str = "word",
               name: str = "count") -> DataFrame:
    """Occurrences per word (and per ``by`` keys, such as a batch)."""
    return words.groupBy(*by, word).agg(F.count(F.lit(1)).alias(name))


def count_by_value(df: DataFrame, value: str, by: Sequence[str] = (),
                   name: str = "count") -> DataFrame:
    """Rows per distinct value of a column (whole lines, not words)."""
    return df.groupBy(*by, value).agg(F.count(F.lit(1)).alias(name))


def top_words(counts: DataFrame, n: int = 100, word: str = "word",
              count: str = "count") -> DataFrame:
    """The ``n`` most frequent words, ranked 1..n; ties go to the smaller word.

    Strings compare by their UTF-8 bytes.  ``orderBy().limit()`` becomes a
    per-partition top-n followed by one merge of n rows per partition, so the
    rank window below only ever sees ``n`` rows.
    """
    order = [F.col(count).desc(), F.col(word).asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      word, count)


def heavy_hitters(words: DataFrame, fraction: float = 0.01, word: str = "word",
                  name: str = "count", materialize: bool = True) -> DataFrame:
    """Words that make up at least ``fraction`` of all tokens, with their counts.

    Counts are exact, which meets any error bound.  The total is a scalar
    subquery over the same per-word counts, so no row is cross joined and no
    data reaches the driver.  With ``materialize`` the per-word counts (one
    row per distinct word) are checkpointed first, so the text is scanned
    and tokenised once for both the counts and the total.
    """
    counts = word_count(words, word=word, name=name)
    if materialize:
        from rillet.session import checkpoint_root
        checkpoint_root(counts.sparkSession)
        counts = counts.checkpoint(eager=True)
    total = counts.select(F.sum(name)).scalar()
    return counts.where(F.col(name) >= F.lit(fraction) * total)


def approx_distinct_words(words: DataFrame, by: Sequence[str], word: str = "word",
                          rsd: float = 0.01) -> DataFrame:
    """Exact token count and a HyperLogLog++ distinct-word estimate per group.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps a
    5% error bound about five standard deviations away.  The sketch is merged
    map-side, so a group costs a fixed few kilobytes whatever its size.
    """
    return words.groupBy(*by).agg(F.count(F.lit(1)).alias("tokens"),
                                  F.approx_count_distinct(word, rsd).alias("distinct_words"))
