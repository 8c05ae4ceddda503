"""Estimates in one pass with bounded memory per task.

* vocabulary size: HyperLogLog++ (``approx_count_distinct``) over the
  corpus terms, relative standard deviation 0.5%;
* document length quantiles: Greenwald-Khanna sketches
  (``percentile_approx``) with accuracy 1/10000; the answer is always a
  length some document has;
* most frequent terms: a partially aggregated count, which holds one
  counter per distinct term per task (spilling if needed) and ships only
  those counters; the top list is then taken per task and merged.  Its
  counts are exact, well inside the 1% allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklex.functions.text import normalized, terms_of_normalized
from ranklex.operators import weights
from ranklex.plans.corpus_queries import corpus

SKETCH_RSD = 0.005
TOP_TERMS = 100
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated number of distinct corpus terms."""
    tokens = weights.tokenize(corpus(spark, tables_dir), "line", keep=[], normalize=True)
    return tokens.agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"))


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """The k most frequent corpus terms with their counts."""
    tokens = weights.tokenize(corpus(spark, tables_dir), "line", keep=[], normalize=True)
    counts = tokens.groupBy("term").agg(F.count("*").cast("double").alias("count_estimate"))
    return counts.orderBy(F.col("count_estimate").desc(), F.col("term").asc()).limit(k)


def approx_doc_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of document length in tokens."""
    tokens = F.size(terms_of_normalized(normalized("line")))
    lengths = corpus(spark, tables_dir).groupBy("doc_id").agg(F.sum(F.greatest(tokens, F.lit(0))).alias("tokens"))
    qs = list(QUANTILES)
    est = lengths.agg(F.percentile_approx("tokens", qs, QUANTILE_ACCURACY).alias("t"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("t").alias("tokens"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.tokens").cast("double").alias("tokens"))
