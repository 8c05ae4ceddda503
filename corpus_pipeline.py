"""From raw documents to shards of training text.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of ``documents``; the last adds the shard.  ``run`` writes every
stage's result to the session's shared work folder and hands the stored table on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklex.llm.decontamination import find_benchmark_passages, without_passages
from ranklex.llm.jobs import SHARDS, SOURCE_WEIGHTS
from ranklex.llm.languages import UNDETERMINED, fit_language_model, predict_languages
from ranklex.llm.mixing import mix_sources
from ranklex.llm.near_duplicates import near_duplicate_groups
from ranklex.llm.sharding import rendezvous_shard
from ranklex.llm.storage import stored
from ranklex.sources.tables import load

LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose words mostly agree on a language; a missing ``lang`` is filled in.

    Null texts, texts without a letter and texts without a leading language go.
    """
    found = predict_languages(docs, fit_language_model(docs))
    found = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near duplicates; repeated rows are duplicates, whatever their ids."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_groups(rows, id_col="_row")
    return rows.join(groups.where("_row = group_id"), "_row", "left_semi").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark; those that were nothing else go."""
    found = find_benchmark_passages(docs, load(spark, tables_dir, "benchmark"))
    cut = F.size("spans") > 0
    found = without_passages(found).where(~cut | F.col("text").rlike(r"[\p{L}\p{N}]"))
    return found.withColumn("n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once, or up to three times."""
    key = F.sha2(F.concat_ws("\n", *[F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in ("doc_id", "source", "text")]), 256)
    rows = docs.withColumn("_key", key)
    copies = mix_sources(rows, SOURCE_WEIGHTS, id_col="_key").groupBy("_key").agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    mixed = rows.dropDuplicates(["_key"]).join(copies, "_key")
    return mixed.withColumn("_nth", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def deal_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its shard, which its id alone decides."""
    return docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("source mix", mix_to_weights),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a table folder."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
