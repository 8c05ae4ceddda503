"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklex.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Every round moves each node's larger neighbours to its smallest neighbour,
    then its smaller ones, until all edges point at the smallest node of their
    component.  The number of rounds grows with the logarithm of the longest
    path, and no round has more edges than the first.
    """
    edges = _towards_smallest(edges.where("a <> b").select("a", "b"), larger=True)
    state = None
    while True:
        edges = stored(_towards_smallest(_towards_smallest(edges, larger=False), larger=True), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the smallest of all; a > b in the result."""
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    near = edges.select(F.inline(ends)) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
    near = near.join(least, "a")
    if larger:
        near = near.where("b > a")
    else:
        near = near.select("_least", F.explode(F.array("a", "b")).alias("b"))
    return near.where("b <> _least").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
