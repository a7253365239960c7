"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import staged


def _stars(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    lowest = staged(links.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")
    moved = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``);
    a component is named by its smallest node.

    Links are pointed at ever smaller nodes until they form stars.  Each turn
    is a few joins and aggregations; no node's links are gathered anywhere.
    """
    def downward(df: DataFrame) -> DataFrame:
        return (df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())

    links = staged(downward(links.select("a", "b")), "links")
    state = None
    while True:
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            break
        state = new
        # Larger neighbours of a node move to its smallest neighbour.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = staged(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest-neighbours")
        moved = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = staged(downward(_stars(staged(downward(moved), "moved-links"))), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
