"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Join every neighbour of a node to the smallest of its neighbourhood, itself included."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component_id) for every node of the undirected ``edges`` (a, b), named by the smallest id.

    Alternates large-star and small-star steps until every node points at its root.
    Each step minimises per node before it joins, so a node with very many edges is
    reduced where they lie; the edges of each step are written to the shared folder.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "edges")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("a > b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("b"))
        small = large.join(low.withColumnRenamed("b", "low"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(small.where("a > b").unionByName(low).distinct(), "edges")
        # Done when every node has one root, and no root is itself below another node.
        parents = links.groupBy("a").agg(F.count("*").alias("parents"))
        if parents.where("parents > 1").isEmpty() and links.join(
                parents.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
    rooted = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return rooted.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
