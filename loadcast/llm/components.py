"""Connected components of a large edge list by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.session import checkpointed


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link every far end of ``a``'s edges, and ``a`` itself, to the smallest neighbour of ``a``.

    The minimum is a partial aggregate and the join leaves hot nodes to adaptive skew splitting, so
    no task holds all edges of a node.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``; the root is its component's smallest node.

    Each round links neighbours above a node to the node's smallest neighbour (large star), then the
    neighbours below it (small star). Rounds grow with the logarithm of the longest chain. Only an edge
    count and a checksum reach the driver. Edges with a null end and loops are ignored.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("ok"))
    state = checkpointed(pairs.where("ok").select("a", "b").distinct())
    seen = None
    while True:
        mark = tuple(state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == seen or mark[0] == 0:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                state.select("b", "b").distinct())
        seen = mark
        both = state.union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _towards_smallest(large)
        small = small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        state = checkpointed(small.select("e.*").where("a != b").distinct())
