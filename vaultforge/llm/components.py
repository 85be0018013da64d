"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultforge.llm.texts import written


def _toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node in its neighbourhood: those
    larger than the node, or those up to the node and the node itself."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    if not larger:
        both = both.filter("b < a")
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    smallest = smallest.select("a", F.least("a", "m").alias("m"))
    moved = both.join(smallest, "a").filter("b > a" if larger else "b != m").select("b", "m")
    if not larger:
        moved = moved.union(smallest)
    return moved.toDF("a", "b").filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node (``node``) with the smallest node it is connected to (``root``).

    ``edges`` has two columns of integers; nulls and loops are ignored, repeated edges
    count once, and no edge gives no row. Every pass links nodes to ever smaller ones
    until each has its root as only neighbour, which takes about as many passes as the
    logarithm of the longest chain. Joins and partial minima keep a node with very many
    links spread over tasks, and each pass is written to the shared folder.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1000003)).first()
        if seen == mark or not seen[0]:
            return edges.toDF("node", "root").union(edges.select("b", "b").distinct())
        mark = seen
        edges = written(_toward_smallest(_toward_smallest(edges, True), False), "edges")
