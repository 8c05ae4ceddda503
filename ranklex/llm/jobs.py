"""The corpus operators applied to a folder of tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklex.llm.archives import read_archives, write_archives
from ranklex.llm.boilerplate import drop_site_lines
from ranklex.llm.decontamination import find_benchmark_passages
from ranklex.llm.languages import fit_language_model, predict_languages
from ranklex.llm.main_text import extract_main_text
from ranklex.llm.mixing import mix_sources
from ranklex.llm.near_duplicates import near_duplicate_groups
from ranklex.llm.near_vectors import near_vector_groups
from ranklex.llm.nearest import nearest_vectors as find_nearest
from ranklex.llm.repeats import remove_repeats
from ranklex.llm.sharding import assign_shards
from ranklex.sources.tables import load

SOURCE_WEIGHTS = [5, 2, 1]
SHARDS = 16
#: Of the vectors, every so many-th by id is looked up among all.
QUERY_STEP = 50
#: Lines on more than this share of a source's pages, and on at least so many, are its boilerplate.
LINE_RATIO, LINE_PAGES = 0.005, 5


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near duplicates; that one is kept."""
    groups = near_duplicate_groups(load(spark, tables_dir, "documents"))
    return groups.select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def held_out() -> Column:
    """A quarter of the documents, by a checksum of the id, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; ``held_out`` documents took no part in the training."""
    docs = load(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that at least five and over 0.5 % of its source's documents hold."""
    cleaned = drop_site_lines(load(spark, tables_dir, "documents"), LINE_RATIO, LINE_PAGES)
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 16, its place there, and its shard among 17."""
    placed = assign_shards(load(spark, tables_dir, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and in which items."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, load(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    items = F.sha2(F.array_join(F.array_sort("items"), ","), 256)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words every document gives to a mix in which the sources weigh 5, 2, 1, repeating."""
    mixed = mix_sources(load(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in strings of 200 bytes that occur again, and a digest of what remains."""
    cut = remove_repeats(load(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_byte"] - s["first_byte"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in the written archives states it."""
    pages = load(spark, tables_dir, "pages")
    kind = pages.schema["page_id"].dataType
    page = lambda name: F.when(F.col(name) != "", F.col(name)).cast(kind)
    records = read_archives(*write_archives(pages))
    return records.select(page("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates of its label and the smallest id of its group; that one is kept."""
    groups = near_vector_groups(load(spark, tables_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = extract_main_text(load(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all other vectors for every fiftieth one."""
    vectors = load(spark, tables_dir, "embeddings")
    return find_nearest(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
