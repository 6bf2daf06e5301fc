"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: node and component, the smallest node it can reach.

    ``links`` has the long columns a and b; direction, repeats and links of a node
    with itself don't matter.  Alternates between linking larger and smaller
    neighbours to the smallest one until only stars are left, which takes a number of
    steps that grows with the logarithm of the node count.  A node with very many
    links is summed before the shuffle, and no step gathers a node's links in one place.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(smallest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                  F.col("m").alias("b")).where("a != b").distinct())
        edges = stored(edges, "components")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            roots = edges.select("b").distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
        before = now
