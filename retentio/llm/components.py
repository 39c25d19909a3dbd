"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.common import stored


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """One row (node, component) per node of ``edges`` (columns a, b).

    The component is its smallest node.  Each round links every node's larger
    neighbours, then its smaller ones, to the smallest of them.  A node's
    minimum is combined in every task before the shuffle, so a node with a very
    large number of links is no bottleneck.  Null ends and self-links add
    nothing; an empty table gives an empty result.
    """
    def minima(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("low"))

    def larger_star(links: DataFrame) -> DataFrame:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.join(minima(both), "a").withColumn("low", F.least("a", "low"))
        return low.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))

    def smaller_star(links: DataFrame) -> DataFrame:
        low = links.join(minima(links), "a")
        return low.select(F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"),
                          F.col("low").alias("b"))

    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    for _ in range(max_rounds):
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        links = stored(smaller_star(larger_star(links)).where("a <> b").distinct(), "links")
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
