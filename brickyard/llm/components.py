"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.common import discard, stage


def _linked_to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or else smaller) neighbours to the least node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.filter("b < a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = both.join(least, "a")
    if larger:
        return near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    moved = near.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """The nodes of ``edges`` (a, b) with ``root``, the least node that each can reach.

    Alternates two steps that link neighbours to a node's least neighbour: every
    component shrinks to a star around its root in a few rounds, whatever its
    diameter, and a node's neighbours are never gathered.  Self-loops and null
    ends are ignored.
    """
    edges = stage(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "edges")
    state, before = None, ()
    while state != before:
        before = state
        halfway = stage(_linked_to_least(edges, larger=True), "edges")
        discard(edges)
        edges = stage(_linked_to_least(halfway, larger=False), "edges")
        discard(halfway)
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
