"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in the columns ``a`` and ``b`` of ``edges``.

    ``component`` is the smallest node reachable.  Each round first links the
    larger neighbours of a node to its smallest one, then the smaller ones,
    and writes the edges, until they no longer change; the number of rounds
    grows with the logarithm of the longest path.  No edges give no rows.
    """
    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    edges = materialize(edges.select(low, high).where("a < b").distinct(), "components")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(nearest, "a").select(F.col("m").alias("a"), "b").distinct()
        root = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(root, "b").where("a > m").select(F.col("m").alias("a"), F.col("a").alias("b"))
        edges = materialize(small.union(root.select(F.col("m").alias("a"), "b")).distinct(), "components")
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
