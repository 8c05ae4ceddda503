"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklex.sources.workspace import checkpoint


def connected_components(edges: DataFrame, a: str = "doc_a", b: str = "doc_b", node: str = "doc_id") -> DataFrame:
    """(node, component) for every node with an edge; the component is the smallest node reachable.

    Every round links each node's larger neighbours to its smallest one, then
    its smaller ones, until all edges point at the smallest node of their
    component.  The rounds grow with the logarithm of the longest chain, and
    each is checkpointed, so the lineage stays one round long.
    """
    links = edges.select(F.col(a).alias("_u"), F.col(b).alias("_v")).where("_u <> _v")
    links = _link_larger(links)
    state = None
    while True:
        links = checkpoint(_link_larger(_link_smaller(links)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("_u", "_v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("_v").alias(node)).distinct()
    return links.select(F.col("_u").alias(node), F.col("_v").alias("component")).unionByName(
        roots.select(node, F.col(node).alias("component"))
    )


def _link_larger(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours linked to the smallest among it and its neighbours."""
    both = links.unionByName(links.select(F.col("_v").alias("_u"), F.col("_u").alias("_v")))
    least = both.groupBy("_u").agg(F.least(F.min("_v"), F.col("_u")).alias("_least"))
    return both.join(least, "_u").where("_v > _u").select(F.col("_v").alias("_u"), F.col("_least").alias("_v")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours linked to the smallest of them."""
    least = links.groupBy("_u").agg(F.min("_v").alias("_least"))
    ends = links.join(least, "_u").select("_least", F.explode(F.array("_u", "_v")).alias("_u"))
    return ends.where("_u <> _least").select("_u", F.col("_least").alias("_v")).distinct()
