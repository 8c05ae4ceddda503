"""Queries whose users chose the same documents.

A query is a sparse vector of clicks per document; two are as related as the cosine
of their vectors.  Most queries lead to clicks on one document only.  Among these,
under one document, the nearest are the same for all, so a short list for each
document stands for every pair of them.  Only queries with several clicked
documents are compared with each other, where they share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklex.operators.vectors import dots, normalize_rows
from ranklex.sources.workspace import checkpoint

TIE_DIGITS = 9


def _first(rows: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` most related rows of every ``group``, with their rank."""
    order = [F.round("similarity", TIE_DIGITS).desc(), F.col("requests").desc(), F.split("related", "\n", -1)]
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= k)


def related_queries(clicks: DataFrame, sizes: DataFrame, k: int = 10) -> DataFrame:
    """(query, rank, related, similarity, requests): the ``k`` queries most related to each.

    ``clicks`` is (query, doc_name, n) with one row per pair, ``sizes`` (query,
    requests); a query is the text of its terms joined by line feeds.  Ties in
    similarity go to the query with more requests, then to the smaller terms.
    """
    unit = normalize_rows(clicks.select("query", F.col("doc_name").alias("term"), F.col("n").cast("double").alias("w")), "query")
    documents = unit.groupBy("query").agg((F.count("*") > 1).alias("several"))
    unit = checkpoint(unit.join(documents, "query").join(sizes, "query"))
    single, several = unit.where("not several"), unit.where("several")

    # One more than wanted, as a query may find itself in its document's list.
    offer = lambda rows: _first(rows.select("term", F.col("query").alias("related"), F.col("w").alias("similarity"), "requests"), "term", k + 1)
    singles = offer(single).select("term", "related", "requests")
    to_single = unit.select("query", "term", "w").join(singles, "term").select("query", "related", F.col("w").alias("similarity"), "requests")
    to_several = single.select("query", "term").join(offer(several), "term").select("query", "related", "similarity", "requests")

    pairs = dots(several.select("query", "term", "w"), several.select(F.col("query").alias("related"), "term", "w"), "query", "related")
    between = pairs.join(sizes.withColumnRenamed("query", "related"), "related").select("query", "related", F.col("dot").alias("similarity"), "requests")
    found = to_single.unionByName(to_several).unionByName(between).where("query <> related")
    return _first(found, "query", k).select("query", F.col("rank").cast("bigint").alias("rank"), "related", "similarity", "requests")
