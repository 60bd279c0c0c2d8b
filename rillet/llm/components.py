"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: the smallest node that each node is connected to.

    ``edges`` has the columns ``a`` and ``b``, of one type that can be sorted.  Roots themselves, and
    nodes without an edge to another node, are not listed.

    Each step links every node's larger neighbours, then its smaller ones, to
    the smallest neighbour.  Stars remain after a number of steps that grows
    with the logarithm of the number of nodes.  Only minima per node are
    aggregated, so a node with very many neighbours needs no large group.
    """
    links = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u > v").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(low, "u").where("v > m")
                   .select(F.col("v").alias("u"), F.col("m").alias("v")))
        links = saved(smaller.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
