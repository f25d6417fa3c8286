"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.session import checkpointed


#: Edges that one task handles at least; small graphs need few files.
EDGES = 1 << 18


def stars(edges: DataFrame) -> DataFrame:
    """Link the neighbours of each node, and the node itself, to the least of them."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("hub"))
    hubs = least.select("a", F.least("a", "hub").alias("hub"))
    linked = both.join(hubs, "a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
    return linked.union(hubs.select("a", F.col("hub").alias("b"))).where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of each node that has an edge: ``id`` and ``root``, the least id of its component.

    ``edges`` has integer columns ``a`` and ``b``; edges with a null or from a
    node to itself don't count. Each step links neighbours to their least
    neighbour, so paths shorten quickly, and ends in one star per component.
    """
    edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, parts = now, 1 + now[0] // EDGES
        edges = checkpointed(stars(edges.coalesce(parts)).coalesce(parts))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
