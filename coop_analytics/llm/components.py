"""Connected components of a graph of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coop_analytics.llm.tables import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on each node's least one: the larger neighbours, or the node and the smaller ones."""
    both = links if not large else links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    hung = both.join(least, "a")
    if large:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    own = least.select("a", F.col("m").alias("b"))
    return hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(own).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by its least node.

    Links to itself and links with NULL are left out. Each round halves the
    distance to the least node or more, and is written before the next begins.
    A node with very many links is a key of partial minima and of a join that
    Spark can split, never a group in one task.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        links = stored(_star(_star(links, True), False), "stars")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
