"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictlab.llm.tables import stored


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours (the larger ones, or the node and the smaller ones) to the least of them."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = near.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (columns a and b, long) with its component's least node: ``node``, ``component``.

    Alternates two rounds that link each node to the least node near it, until only such links
    are left. Nodes without an edge do not appear.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while True:
        edges = stored(_towards_least(_towards_least(edges, True).where("a != b").distinct(), False).where("a != b").distinct(), "links")
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select("b", "b").distinct().toDF("node", "component"))
