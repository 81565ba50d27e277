"""Connected components of an edge table, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import settled


def _pull(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest of them: the larger ones, or the rest and the node."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    side = both.where("b > a") if larger else near
    out = side.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        out = out.unionByName(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); the component is its smallest node.

    Each pass ties nodes to ever smaller neighbours until all edges are stars;
    passes grow with the logarithm of a component's size.  Self-loops and edges
    with a null end are ignored, so nodes with no other edge have no row.
    """
    edges = settled(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.count_distinct("a")).first()
        if not state[0]:
            break
        centres = edges.select("b").distinct().join(edges.select(F.col("a").alias("b")), "b", "left_semi")
        if state[0] == state[2] and centres.isEmpty() or state == seen:
            break
        seen = state
        edges = settled(_pull(_pull(edges, True), False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
