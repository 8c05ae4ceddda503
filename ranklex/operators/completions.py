"""Completions for a search box, stored so that one beginning is looked up alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklex.functions.text import terms

LONGEST_PREFIX = 20


def typed_text(text):
    """The terms of ``text`` in the order typed, joined by single spaces."""
    return F.array_join(terms(text), " ")


def completions(queries: DataFrame, query_col: str = "query", k: int = 10, longest: int = LONGEST_PREFIX) -> DataFrame:
    """(prefix, rank, completion, requests): the ``k`` most asked texts for every beginning of a text.

    ``queries`` has one row per request.  Prefixes are 1 to ``longest`` characters
    long; ties go to the smaller text.  Requests are counted per text before the
    texts are spread over their prefixes, and no more than ``k`` texts of a prefix
    leave a task, so the first letters are no bottleneck.
    """
    texts = queries.select(typed_text(query_col).alias("completion")).where("completion <> ''")
    texts = texts.groupBy("completion").agg(F.count("*").alias("requests"))
    lengths = F.sequence(F.lit(1), F.least(F.length("completion"), F.lit(longest)))
    begun = texts.withColumn("_length", F.explode(lengths)).withColumn("prefix", F.expr("substring(completion, 1, _length)"))
    order = Window.partitionBy("prefix").orderBy(F.desc("requests"), "completion")
    ranked = begun.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("prefix", F.col("rank").cast("bigint").alias("rank"), "completion", "requests")


def write_completions(table: DataFrame, path: str) -> None:
    """Store completions sorted by prefix, so that files and row groups cover narrow ranges of prefixes."""
    table.repartitionByRange("prefix").sortWithinPartitions("prefix", "rank").write.parquet(path)


def complete(spark: SparkSession, path: str, typed: str, longest: int = LONGEST_PREFIX) -> DataFrame:
    """(rank, completion, requests) for what a user has typed so far, from stored completions.

    Only the row groups whose range holds the prefix are read.  Beyond ``longest``
    characters, the completions of the first ones that go on as typed are left.
    """
    text = spark.range(1).select(F.translate(F.lower(F.lit(typed)), "\t", " ").alias("t")).first().t
    found = spark.read.parquet(path).where(F.col("prefix") == text[:longest])
    return found.where(F.col("completion").startswith(text)).orderBy("rank").select("rank", "completion", "requests")
