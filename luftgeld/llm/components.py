"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from luftgeld.llm.tables import written


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest neighbour, then its
    smaller ones.  Both steps keep components connected."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    large = both.join(smallest, "a").where("b > a").select(F.col("root").alias("a"), "b").distinct()
    smallest = large.groupBy("b").agg(F.min("a").alias("root"))
    held = large.join(smallest, "b")
    return (
        held.where("a <> root").select(F.col("root").alias("a"), F.col("a").alias("b")).union(held.select(F.col("root").alias("a"), "b"))
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b): root is the smallest
    node of its component.  The root itself is listed too.

    The number of rounds grows with the logarithm of the longest path; each
    round is written to the shared folder.  Loops and null ends are ignored,
    repeated edges count once."""
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b")
    edges, before = written(edges.distinct(), "components"), None
    state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
    while state != before:
        before = state
        edges = written(_towards_smallest(edges), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
