"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.common import stored


def _star(links: DataFrame) -> DataFrame:
    """Link every greater neighbour of each node, and the node, to the least of them."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    greater = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return greater.where("a <> b").distinct()


def _lower_star(links: DataFrame) -> DataFrame:
    """Link each node's lesser neighbours, and the node, to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    lesser = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return lesser.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b`` but the roots; a root is its component's least node."""
    state, links = None, stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        links = stored(_lower_star(_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
