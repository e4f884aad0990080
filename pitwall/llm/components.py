"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or other) neighbours on its smallest neighbour.

    ``edges`` has ``u > v``.  The minimum of each node is an aggregate, so a node with very
    many neighbours is combined before the shuffle, and the join splits it if it is skewed.
    """
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    hung = both.join(least, "u")
    if larger:
        hung = hung.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        hung = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return hung.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)``; a component is its smallest node.

    Direction, repeats and self-links of the edges do not matter.  Each round writes its
    edges to the shared checkpoint folder, so a lost executor costs one round at most.  The
    rounds end when the edges no longer change: then each component is one star.
    """
    checkpoint_root(edges.sparkSession)
    now = (
        edges.where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    mark = None
    while True:
        now = _star(_star(now, larger=True), larger=False).checkpoint()
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
        if seen == mark:
            break
        mark = seen
    leaves = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.union(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
