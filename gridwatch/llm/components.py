"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; the root is a component's smallest node.

    Alternating star contraction: each round links every node's larger
    neighbours, then its smaller ones, to the smallest node it knows, until
    every component is a star. Rounds grow with the logarithm of the longest
    chain. A node with very many neighbours only meets a minimum (combined
    before the shuffle) and a join; rebalancing the minima lets adaptive
    execution split the join's other side, which holds such a node's edges. Null
    ends and loops are ignored; an empty table gives an empty result.
    """
    star = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    seen = None
    while (state := _signature(star)) != seen:
        seen = state
        both = star.union(star.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")).hint("rebalance")
        upper = (both.where("b > a").join(low, "a").where("b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = upper.groupBy("a").agg(F.min("b").alias("low")).hint("rebalance")
        ends = F.explode(F.array("a", "b")).alias("a")
        star = stored(upper.join(least, "a").select(ends, F.col("low").alias("b")).where("a <> b").distinct(), "edges")
    return star.select(F.col("a").alias("node"), F.col("b").alias("root")).union(star.select("b", "b").distinct())


def _signature(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                           F.bit_xor(F.xxhash64("b", "a"))).first())
