"""Connected components of a large undirected graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import written


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with m, the smallest of a and all its neighbours.

    The minimum is an aggregate, combined before the shuffle, and Spark splits
    a skewed join, so a node with very many neighbours holds up no single task.
    """
    return edges.join(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "a")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of `links` (columns a, b) to the smallest node it can reach.

    Returns node, component; a node that is its component's smallest, or that
    has no link, may be absent. Every round is written to the work folder, and
    rounds continue until the edges no longer change.
    """
    edges = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = _with_smallest(large)
        small = near.select("a", F.col("m").alias("b")).unionByName(near.select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = written(small.filter("a <> b").distinct(), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
