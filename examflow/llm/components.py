"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.llm.storage import stored


def _only_stars(links: DataFrame) -> bool:
    """Whether every node that links to a smaller one has no other link."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("links"))
    return nodes.filter("up > 0 and links > 1").agg(F.count("*")).head()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for every node of `links` (a, b) with another.

    Every round links each node's neighbours to the smallest of them, first the
    larger neighbours, then the smaller ones, until only stars are left.  A hub
    is never gathered: its smallest neighbour is a partial aggregate, and its
    links are joined to that.  Each round's links are written to the shared
    folder, so the lineage stays short.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _only_stars(links):
        # Larger neighbours of each node go to the smallest node around it.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = links.join(smallest.withColumnRenamed("a", "b"), "b").select("a", F.least("b", "low").alias("b")).distinct()
        # Then each node and its smaller neighbours go to the smallest of these.
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        links = stored(joined.select("l.a", "l.b").filter("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
