"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of
    ``links(a, b)``; links to itself or to null count for nothing.

    Rounds alternate two steps: link every larger neighbour of a node, then
    every smaller one, to the smallest node around it.  Both keep components
    and turn them into stars in a few rounds.  A node with very many links
    costs one grouped minimum and a join that Spark can split.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(pairs):
        around = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = around.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(small.unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, or only larger neighbours."""
    ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        pairs.select(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1").isEmpty()
