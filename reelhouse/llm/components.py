"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import stage


def _linked_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to its smallest neighbour."""
    pairs = edges if not larger else edges.union(edges.select("b", "a"))
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).withColumnRenamed("a", "node")
    joined = pairs.join(least, F.col("a") == F.col("node"))
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select("a", F.col("least").alias("b")).union(
        joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that an edge (a, b) touches; root is the smallest node reachable.

    Repeats a large-star and a small-star step until the links no longer change. Each step is a
    grouped minimum and a join, so no task holds a component, however large. An edge from a node
    to itself and one with a null are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    while True:
        edges = stage(edges, "component-links")
        row = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state or row[0] == 0:
            break
        state = tuple(row)
        edges = _linked_to_smallest(_linked_to_smallest(edges, True).where("a > b").distinct(), False)
        edges = edges.where("a > b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b")).distinct()
