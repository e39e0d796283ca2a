"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import saved


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that ``links`` (a, b: bigint) mentions.

    A component is named by its smallest node. Each round rewires links to
    ever smaller nodes (alternating large-star and small-star steps), so long
    chains halve instead of shrinking by one, and no group of nodes is ever
    gathered in one place. Self-links are ignored; no links give no rows.
    """
    spark = links.sparkSession
    links = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: every larger neighbour is linked to the node's smallest neighbour or itself.
        least = _smallest_neighbours(both).select("a", F.least("a", "least").alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Small star: a node and its smaller neighbours are linked to the smallest of them.
        least = _smallest_neighbours(links)
        moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
