"""Search and index reports over the corpus of the file-version tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklex.functions.text import terms
from ranklex.operators import index_store, ranking, retrieval, weights
from ranklex.plans.corpus_queries import CORPUS_INDEX_CTES, SAMPLE_TOPIC, corpus, corpus_index, counts_of, index_of, n_docs, topic_title
from ranklex.sources import corpus as corpus_src
from ranklex.sources.tables import load
from ranklex.sources.workspace import checkpoint, work_dir

# Report sizes and thresholds.
SAMPLE_K = 10
TOP_TERMS_PER_DOC = 10
STOPWORD_SHARE = 0.5
SKEW_REPORT_TERMS = 50
FOLDER_PREFIX = "input/manuals/"
MORE_LIKE_THIS_DOC = "merged_feed.log"
MORE_LIKE_THIS_HITS = 20
TOPIC_RUN_DEPTH = 100
FEEDBACK_ROUNDS = 2
FEEDBACK_DOCS = 5
FEEDBACK_TERMS = 5
FEEDBACK_DEPTH = 100


def build_index(spark: SparkSession, tables_dir: str, mode: str = "errorifexists", path: str | None = None) -> DataFrame:
    """Build the corpus index once and store it; return the stored table."""
    path = path or work_dir(spark, "index")
    index_store.write_index(corpus_index(spark, tables_dir), path, mode)
    return index_store.read_index(spark, path)


def indexed_search(spark: SparkSession, tables_dir: str, query: str | None = None, k: int | None = SAMPLE_K) -> DataFrame:
    """Top k hits (all with k None) of ``query``, by default the sample topic's title, from the stored index."""
    path = work_dir(spark, "index")
    build_index(spark, tables_dir, path=path)
    return index_store.indexed_search(spark, path, topic_title(spark, tables_dir) if query is None else query, k)


def top_terms(index: DataFrame, k: int = TOP_TERMS_PER_DOC, doc_col: str = "doc_id") -> DataFrame:
    """(doc, rank, term, tfidf): each document's k heaviest terms.

    The literal rank bound lets Spark cut every document to k rows inside
    each task before the shuffle, so a huge document costs k rows per task.
    """
    w = Window.partitionBy(doc_col).orderBy(F.col("tfidf").desc(), F.col("term").asc())
    return (
        index.select(doc_col, "term", "tfidf")
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select(doc_col, "rank", "term", "tfidf")
    )


def top_terms_per_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's ten heaviest terms by TF-IDF weight (its keywords)."""
    return top_terms(corpus_index(spark, tables_dir))


def stopword_candidates(spark: SparkSession, tables_dir: str, share: float = STOPWORD_SHARE) -> DataFrame:
    """Terms held by at least ``share`` of all documents."""
    c = corpus(spark, tables_dir)
    n = n_docs(spark, tables_dir)
    idf = weights.inverse_document_frequency(counts_of(c), n)
    return idf.where(F.col("doc_freq") >= F.lit(share) * n).select(
        "term", "doc_freq", (F.col("doc_freq") / n).alias("share"), "idf"
    )


def posting_skew_report(spark: SparkSession, tables_dir: str, k: int = SKEW_REPORT_TERMS) -> DataFrame:
    """The k longest posting lists and their share of all index entries."""
    c = corpus(spark, tables_dir)
    vocab = checkpoint(weights.vocabulary(counts_of(c), n_docs(spark, tables_dir)))
    entries = vocab.agg(F.sum("doc_freq")).scalar()
    order = [F.col("doc_freq").desc(), F.col("term").asc()]
    top = vocab.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "term",
        "doc_freq",
        "collection_count",
        (F.col("doc_freq") / entries).alias("entry_share"),
    )


def document_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: files, lines, tokens, distinct terms and vector length."""
    c = corpus(spark, tables_dir)
    shape = c.groupBy("doc_id").agg(
        F.countDistinct("file_id").alias("files"), F.count("line_no").alias("lines")
    )
    idx = index_of(c, n_docs(spark, tables_dir))
    sizes = idx.groupBy("doc_id").agg(
        F.sum("term_count").alias("tokens"),
        F.count("*").alias("distinct_terms"),
        F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("vector_norm"),
    )
    return shape.join(sizes, "doc_id", "left").select(
        "doc_id",
        "files",
        "lines",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("distinct_terms", F.lit(0)).cast("bigint").alias("distinct_terms"),
        F.coalesce("vector_norm", F.lit(0.0)).alias("vector_norm"),
    )


def folder_index(spark: SparkSession, tables_dir: str, prefix: str = FOLDER_PREFIX) -> DataFrame:
    """Index of one folder subtree, with N counted within it.

    The path filter is a plain prefix match pushed into the scan.
    """
    files = load(spark, tables_dir, "corpus_files").where(F.col("path").startswith(prefix))
    return corpus_index(spark, tables_dir, files=files).select("term", "doc_id", "tfidf")


def more_like(index: DataFrame, doc_id: str, k_terms: int = TOP_TERMS_PER_DOC, depth: int = MORE_LIKE_THIS_HITS) -> DataFrame:
    """Documents related to ``doc_id``: search with its k heaviest terms, each once."""
    keywords = top_terms(index.where(F.col("doc_id") == doc_id), k_terms).select("term").distinct()
    # At most k_terms rows: safe to broadcast.
    hits = (
        index.where(F.col("doc_id") != doc_id)
        .join(F.broadcast(keywords), "term")
        .groupBy("doc_id")
        .agg(F.sum("tfidf").alias("score"))
    )
    return ranking.top_k(hits, depth).select("position", "doc_id", "score")


def more_like_this(spark: SparkSession, tables_dir: str, doc_id: str = MORE_LIKE_THIS_DOC) -> DataFrame:
    """Documents related to one document, found by searching with its keywords."""
    return more_like(corpus_index(spark, tables_dir), doc_id)


def topic_bags(topics: DataFrame) -> DataFrame:
    """(topic_id, term, query_count) of every topic title."""
    return (
        topics.select("topic_id", F.explode(terms("title")).alias("term"))
        .groupBy("topic_id", "term")
        .agg(F.count("*").alias("query_count"))
    )


def runs_for_bags(index: DataFrame, bags: DataFrame, key: str, depth: int) -> DataFrame:
    """Top ``depth`` hits per query of a (key, term, query_count) table."""
    matches = bags.join(index.select("term", "doc_id", "tfidf"), "term")
    hits = retrieval.score_matches(matches, keys=[key])
    return ranking.top_k_per_group(hits, [key], depth).select(key, "position", "doc_id", "score")


def topic_runs(spark: SparkSession, tables_dir: str, depth: int = TOPIC_RUN_DEPTH) -> DataFrame:
    """A ranked run of the top ``depth`` documents for every topic's title."""
    index = corpus_index(spark, tables_dir)
    return runs_for_bags(index, topic_bags(load(spark, tables_dir, "topics")), "topic_id", depth)


def pseudo_relevance_feedback_run(
    index: DataFrame,
    query: str | None,
    rounds: int = FEEDBACK_ROUNDS,
    docs: int = FEEDBACK_DOCS,
    new_terms: int = FEEDBACK_TERMS,
    depth: int = FEEDBACK_DEPTH,
) -> DataFrame:
    """Expand ``query`` in rounds with the strongest terms of its top hits.

    Each round ranks with the current bag of terms, sums every term's tfidf
    over the top ``docs`` hits, and adds the ``new_terms`` highest-summing
    terms not yet in the bag (ties by term), each once.  Only the bag (a few
    dozen terms) and the top documents' ids travel to the driver.
    """
    spark = index.sparkSession
    bag = dict(retrieval.query_term_list(query, spark))
    for _ in range(rounds):
        if not bag:
            break
        hits = retrieval.score_matches(retrieval.match_terms(index, list(bag.items())))
        top = [r["doc_id"] for r in ranking.top_k(hits, docs).select("doc_id").collect()]
        if not top:
            break
        sums = (
            index.where(F.col("doc_id").isin(top) & ~F.col("term").isin(list(bag)))
            .groupBy("term")
            .agg(F.sum("tfidf").alias("weight"))
            .orderBy(F.round("weight", 10).desc(), F.col("term").asc())
            .limit(new_terms)
        )
        for r in sums.collect():
            bag[r["term"]] = 1
    hits = retrieval.score_matches(retrieval.match_terms(index, list(bag.items())))
    return ranking.top_k(hits, depth).select("position", "doc_id", "score")


def pseudo_relevance_feedback(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """Feedback-expanded ranking of ``query`` (default: the sample topic's title), from the stored index."""
    path = work_dir(spark, "index")
    build_index(spark, tables_dir, path=path)
    index = index_store.read_index(spark, path)
    return pseudo_relevance_feedback_run(index, topic_title(spark, tables_dir) if query is None else query)


# ------------------------------------------------ reference SQL (DuckDB)
# Restatements over the same tables, selecting from the CTEs of
# ranklex.plans.corpus_queries.CORPUS_INDEX_CTES.


BUILD_INDEX_SQL = CORPUS_INDEX_CTES + "SELECT term, doc_id, term_count, tf, doc_freq, idf, tfidf FROM idx"
INDEXED_SEARCH_SQL = CORPUS_INDEX_CTES + f"""
, hits AS (SELECT doc_id, sum(tfidf * query_count) AS score FROM idx JOIN tbag USING (term)
           WHERE topic_id = {SAMPLE_TOPIC} GROUP BY doc_id)
SELECT row_number() OVER (ORDER BY round(score, 10) DESC, doc_id) AS position, doc_id, score FROM hits
QUALIFY position <= {SAMPLE_K}
"""
TOP_TERMS_PER_DOC_SQL = CORPUS_INDEX_CTES + f"""
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, term) AS rank, term, tfidf FROM idx
QUALIFY rank <= {TOP_TERMS_PER_DOC}
"""
STOPWORD_CANDIDATES_SQL = CORPUS_INDEX_CTES + f"""
SELECT term, doc_freq, doc_freq / n_docs AS share, log10(1 + n_docs::DOUBLE / doc_freq) AS idf
FROM dfreq CROSS JOIN n WHERE doc_freq >= {STOPWORD_SHARE} * n_docs
"""
POSTING_SKEW_REPORT_SQL = CORPUS_INDEX_CTES + f"""
, v AS (SELECT term, sum(term_count)::BIGINT AS collection_count, count(*) AS doc_freq FROM counts GROUP BY term)
SELECT row_number() OVER (ORDER BY doc_freq DESC, term) AS rank, term, doc_freq, collection_count,
       doc_freq / (SELECT count(*) FROM counts) AS entry_share
FROM v QUALIFY rank <= {SKEW_REPORT_TERMS}
"""
DOCUMENT_STATS_SQL = CORPUS_INDEX_CTES + """
, shape AS (SELECT doc_id, count(DISTINCT file_id) AS files, count(line_no) AS lines FROM corpus GROUP BY doc_id)
, sizes AS (SELECT doc_id, sum(term_count)::BIGINT AS tokens, count(*) AS distinct_terms,
                   sqrt(sum(tfidf * tfidf)) AS vector_norm FROM idx GROUP BY doc_id)
SELECT doc_id, files, lines, coalesce(tokens, 0) AS tokens, coalesce(distinct_terms, 0) AS distinct_terms,
       coalesce(vector_norm, 0.0) AS vector_norm
FROM shape LEFT JOIN sizes USING (doc_id)
"""
FOLDER_INDEX_SQL = CORPUS_INDEX_CTES.replace(
    "FROM corpus_files", f"FROM (SELECT * FROM corpus_files WHERE starts_with(path, '{FOLDER_PREFIX}'))"
) + "SELECT term, doc_id, tfidf FROM idx"
MORE_LIKE_THIS_SQL = CORPUS_INDEX_CTES + f"""
, kw AS (SELECT term FROM idx WHERE doc_id = '{MORE_LIKE_THIS_DOC}'
         QUALIFY row_number() OVER (ORDER BY tfidf DESC, term) <= {TOP_TERMS_PER_DOC})
, hits AS (SELECT doc_id, sum(tfidf) AS score FROM idx JOIN kw USING (term)
           WHERE doc_id <> '{MORE_LIKE_THIS_DOC}' GROUP BY doc_id)
SELECT row_number() OVER (ORDER BY round(score, 10) DESC, doc_id) AS position, doc_id, score FROM hits
QUALIFY position <= {MORE_LIKE_THIS_HITS}
"""
TOPIC_RUNS_SQL = CORPUS_INDEX_CTES + f"""
, hits AS (SELECT topic_id, doc_id, sum(tfidf * query_count) AS score FROM idx JOIN tbag USING (term)
           GROUP BY topic_id, doc_id)
SELECT topic_id, row_number() OVER (PARTITION BY topic_id ORDER BY round(score, 10) DESC, doc_id) AS position,
       doc_id, score
FROM hits QUALIFY position <= {TOPIC_RUN_DEPTH}
"""
