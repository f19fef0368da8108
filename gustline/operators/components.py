"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.session import cut_lineage


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (only larger ones, or only smaller ones and itself) to the smallest among them."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.filter("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select("a", F.least("a", "m").alias("m"))
    if larger:
        moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.filter("a <> b").distinct()


def component_of(links: DataFrame) -> DataFrame:
    """(node, component) for every node in links (a, b); a component is named by its smallest node.

    Every pass links neighbours to the smallest node near them, which keeps the
    components and halves the longest path, until each node points straight at its
    component's smallest.  Nothing but two totals per pass reaches the Spark driver.
    """
    links = cut_lineage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        links = cut_lineage(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
        total = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == seen:
            break
        seen = total
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
