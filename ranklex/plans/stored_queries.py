"""Jobs over the stored outputs of earlier index runs.

``stored_lines(run_name, kind, part_file, line_no, line)`` holds the raw text
lines of run folders: counts, tf and tfidf runs (``term&#&#&doc<TAB>value``)
and hits runs (``doc<TAB>score``).  Every line is validated on import (see
:mod:`ranklex.sources.stored`); invalid lines go to the quarantine with the
first rule they break, never silently away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklex.operators import ranking, retrieval, weights
from ranklex.plans.corpus_queries import topic_title
from ranklex.sources import stored
from ranklex.sources.tables import load
from ranklex.sources.workspace import work_dir

# Run folders used by the jobs below.
COUNTS_RUN = "nightly_2025_06_counts"
TF_RUN = "nightly_2025_06_tf"
OLD_TFIDF_RUN = "nightly_2025_06_tfidf"
TFIDF_RUN = "nightly_2026_01_tfidf"
HITS_RUN = "nightly_2026_01_hits"
# Two values are the same weight when they differ by at most this, relatively.
SAME_WEIGHT_RTOL = 1e-12


def run_lines(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    return load(spark, tables_dir, "stored_lines").where(F.col("run_name") == run)


def term_scores_of(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """Valid lines of a counts/tf/tfidf run: part_file, line_no, term, doc_id, value."""
    return stored.parse_term_scores(run_lines(spark, tables_dir, run).select("part_file", "line_no", "line")).select(
        "part_file", "line_no", "term", "doc_id", "value"
    )


def hits_of(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """Valid lines of a hits run: part_file, line_no, doc_id, score."""
    return stored.parse_hits(run_lines(spark, tables_dir, run).select("part_file", "line_no", "line")).select(
        "part_file", "line_no", "doc_id", "score"
    )


def read_term_scores(spark: SparkSession, tables_dir: str, run: str = COUNTS_RUN) -> DataFrame:
    """Typed rows of a stored counts, tf or tfidf run."""
    return term_scores_of(spark, tables_dir, run)


def read_hits(spark: SparkSession, tables_dir: str, run: str = HITS_RUN) -> DataFrame:
    """Typed rows of a stored hits run, negative scores kept."""
    return hits_of(spark, tables_dir, run)


def stored_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid line of every run, with the first rule it breaks; also stored."""
    bad = stored.quarantine(load(spark, tables_dir, "stored_lines")).select(
        "run_name", "part_file", "line_no", "line", "reason"
    )
    out = work_dir(spark, "stored_quarantine")
    bad.write.parquet(out)
    return spark.read.parquet(out)


def stored_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: line counts by validity and the spread of valid values."""
    rows = stored.classify(load(spark, tables_dir, "stored_lines"))
    valid = F.col("reason").isNull()
    return rows.groupBy("run_name").agg(
        F.first("kind").alias("kind"),
        F.count("*").alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid).alias("invalid_lines"),
        F.when(F.first("kind") != "hits", F.count_distinct(F.when(valid, F.col("term")))).alias("distinct_terms"),
        F.count_distinct(F.when(valid, F.col("doc_id"))).alias("distinct_docs"),
        F.min(F.when(valid, F.col("value"))).alias("min_value"),
        F.max(F.when(valid, F.col("value"))).alias("max_value"),
    )


def index_diff(old: DataFrame, new: DataFrame, rtol: float = SAME_WEIGHT_RTOL) -> DataFrame:
    """Entries added, removed or re-weighted between two (term, doc_id, value) sets.

    Several lines of one (term, doc_id) add up to its weight.
    """
    o = old.groupBy("term", "doc_id").agg(F.sum("value").alias("old_value"))
    n = new.groupBy("term", "doc_id").agg(F.sum("value").alias("new_value"))
    both = o.join(n, ["term", "doc_id"], "full_outer")
    ov, nv = F.col("old_value"), F.col("new_value")
    same = F.abs(ov - nv) <= F.lit(rtol) * F.greatest(F.abs(ov), F.abs(nv))
    change = F.when(ov.isNull(), "added").when(nv.isNull(), "removed").when(~same, "changed")
    return both.select("term", "doc_id", "old_value", "new_value", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def stored_index_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed between the old and the new stored TF-IDF run."""
    return index_diff(term_scores_of(spark, tables_dir, OLD_TFIDF_RUN), term_scores_of(spark, tables_dir, TFIDF_RUN))


def weigh_postings(tf_rows: DataFrame, n_docs=None) -> DataFrame:
    """TF-IDF of stored tf postings: every row is a posting of its term.

    ``n_docs`` defaults to the number of distinct documents among the rows.
    """
    n = F.lit(n_docs) if n_docs is not None else tf_rows.agg(F.countDistinct("doc_id")).scalar()
    dfreq = tf_rows.groupBy("term").agg(F.count("*").alias("doc_freq"))
    return tf_rows.join(dfreq, "term").withColumn(
        "tfidf", F.col("value") * weights.idf_column(n)
    )


def tfidf_from_stored_tf(spark: SparkSession, tables_dir: str, run: str = TF_RUN, n_docs: int | None = None) -> DataFrame:
    """Weight a stored TF run by term rarity; also write it as tfidf lines."""
    rows = weigh_postings(term_scores_of(spark, tables_dir, run), n_docs).select(
        "part_file", "line_no", "term", "doc_id", "tfidf"
    )
    out = work_dir(spark, "tfidf_from_tf")
    stored.write_term_scores(rows, out, "tfidf")
    return rows


def search_job(spark: SparkSession, tables_dir: str, query: str | None = None, run: str = TFIDF_RUN) -> DataFrame:
    """``query`` (default: the sample topic's title) scored against a stored TF-IDF run.

    Writes the hits as text lines, and next to them the run's malformed lines
    with their reasons.
    """
    index = term_scores_of(spark, tables_dir, run).withColumnRenamed("value", "tfidf")
    hits = retrieval.search(index, topic_title(spark, tables_dir) if query is None else query)
    out = work_dir(spark, "search")
    bad = stored.quarantine(run_lines(spark, tables_dir, run)).select("part_file", "line_no", "line", "reason")
    bad.write.parquet(f"{out}/rejected")
    stored.write_hits(hits, f"{out}/hits")
    return stored.read_hits(spark, f"{out}/hits")


def rank_job(spark: SparkSession, tables_dir: str, run: str = HITS_RUN) -> DataFrame:
    """All hits of a stored run in one global order, written in that order."""
    ranked = ranking.rank_all(hits_of(spark, tables_dir, run).select("doc_id", "score"))
    out = work_dir(spark, "rank")
    stored.write_hits(ranked.orderBy("position"), out)
    return ranked.select("position", "doc_id", "score")


ADHOC_HITS_RUN = "adhoc_2026_03_hits"


def best_hits(hits: DataFrame) -> DataFrame:
    """(doc_id, score, rank): each document's best score in a hits run, ranked."""
    best = hits.groupBy("doc_id").agg(F.max("score").alias("score"))
    return ranking.rank_all(best, position_col="rank")


def hits_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Documents of either run with their best score and rank in each.

    change: ``added`` (new run only), ``removed`` (old run only), ``moved``
    (rank differs) or ``same``.
    """
    o = best_hits(old).select("doc_id", F.col("score").alias("old_score"), F.col("rank").alias("old_rank"))
    n = best_hits(new).select("doc_id", F.col("score").alias("new_score"), F.col("rank").alias("new_rank"))
    both = o.join(n, "doc_id", "full_outer")
    change = (
        F.when(F.col("old_rank").isNull(), "added")
        .when(F.col("new_rank").isNull(), "removed")
        .when(F.col("old_rank") != F.col("new_rank"), "moved")
        .otherwise("same")
    )
    return both.select("doc_id", "old_score", "new_score", "old_rank", "new_rank", change.alias("change"))


def stored_hits_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the nightly hits run and the later ad-hoc hits run differ per document."""
    return hits_diff(
        hits_of(spark, tables_dir, HITS_RUN).select("doc_id", "score"),
        hits_of(spark, tables_dir, ADHOC_HITS_RUN).select("doc_id", "score"),
    )


# ------------------------------------------------ reference SQL (DuckDB)
# CLASSIFIED_LINES_CTES restates the line rules: ``c`` has every stored line
# with its parsed term, doc_id, value and reason (NULL when valid).

CLASSIFIED_LINES_CTES = r"""
WITH s AS (
  SELECT *, len(string_split(line, chr(9))) - 1 AS tabs,
         split_part(line, chr(9), 1) AS key,
         regexp_replace(split_part(line, chr(9), 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS vtext,
         kind IN ('counts', 'tf', 'tfidf') AS term_kind
  FROM stored_lines
), p AS (
  SELECT *, CASE WHEN term_kind THEN regexp_extract(key, '(?s)^(.*)&#&#&(.*)$', 1) END AS term,
         CASE WHEN term_kind THEN regexp_extract(key, '(?s)^(.*)&#&#&(.*)$', 2) ELSE key END AS doc_id,
         CASE WHEN regexp_matches(vtext, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(vtext AS DOUBLE) END AS num
  FROM s
), c AS (
  SELECT run_name, kind, part_file, line_no, line, term, doc_id,
         CASE WHEN isfinite(num) THEN num END AS value,
         CASE WHEN tabs = 0 THEN 'no_tab' WHEN tabs >= 2 THEN 'many_tabs'
              WHEN term_kind AND strpos(key, '&#&#&') = 0 THEN 'no_separator'
              WHEN term_kind AND term = '' THEN 'empty_term'
              WHEN doc_id = '' THEN 'empty_doc'
              WHEN num IS NULL OR NOT isfinite(num) THEN 'bad_value' END AS reason
  FROM p
)
"""

READ_TERM_SCORES_SQL = CLASSIFIED_LINES_CTES + (
    f"SELECT part_file, line_no, term, doc_id, value FROM c WHERE run_name = '{COUNTS_RUN}' AND reason IS NULL"
)
READ_HITS_SQL = CLASSIFIED_LINES_CTES + (
    f"SELECT part_file, line_no, doc_id, value AS score FROM c WHERE run_name = '{HITS_RUN}' AND reason IS NULL"
)
STORED_LINE_QUARANTINE_SQL = CLASSIFIED_LINES_CTES + (
    "SELECT run_name, part_file, line_no, line, reason FROM c WHERE reason IS NOT NULL"
)
STORED_RUN_SUMMARY_SQL = CLASSIFIED_LINES_CTES + """
SELECT run_name, any_value(kind) AS kind, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_lines,
       CASE WHEN any_value(kind) <> 'hits' THEN count(DISTINCT term) FILTER (WHERE reason IS NULL) END AS distinct_terms,
       count(DISTINCT doc_id) FILTER (WHERE reason IS NULL) AS distinct_docs,
       min(value) FILTER (WHERE reason IS NULL) AS min_value,
       max(value) FILTER (WHERE reason IS NULL) AS max_value
FROM c GROUP BY run_name
"""
STORED_INDEX_DIFF_SQL = CLASSIFIED_LINES_CTES + f"""
, o AS (SELECT term, doc_id, sum(value) AS old_value FROM c
        WHERE run_name = '{OLD_TFIDF_RUN}' AND reason IS NULL GROUP BY ALL)
, n AS (SELECT term, doc_id, sum(value) AS new_value FROM c
        WHERE run_name = '{TFIDF_RUN}' AND reason IS NULL GROUP BY ALL)
, j AS (SELECT coalesce(o.term, n.term) AS term, coalesce(o.doc_id, n.doc_id) AS doc_id, old_value, new_value
        FROM o FULL OUTER JOIN n ON o.term = n.term AND o.doc_id = n.doc_id)
SELECT term, doc_id, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM j
WHERE old_value IS NULL OR new_value IS NULL
   OR abs(old_value - new_value) > {SAME_WEIGHT_RTOL} * greatest(abs(old_value), abs(new_value))
"""
TFIDF_FROM_STORED_TF_SQL = CLASSIFIED_LINES_CTES + f"""
, v AS (SELECT * FROM c WHERE run_name = '{TF_RUN}' AND reason IS NULL)
, d AS (SELECT term, count(*) AS doc_freq FROM v GROUP BY term)
, n AS (SELECT count(DISTINCT doc_id) AS n_docs FROM v)
SELECT part_file, line_no, term, doc_id, value * log10(1 + n_docs::DOUBLE / doc_freq) AS tfidf
FROM v JOIN d USING (term) CROSS JOIN n
"""
SEARCH_JOB_SQL = CLASSIFIED_LINES_CTES + r"""
, q AS (
  SELECT term, count(*) AS query_count FROM (
    SELECT unnest(regexp_extract_all(replace(lower(title), chr(9), ' '),
      '[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*|[^\p{L}\p{Nd}_\x00-\x20](?:[^\p{L}\p{Nd}_\r\n]*[^\p{L}\p{Nd}_\x00-\x20])?')) AS term
    FROM topics WHERE topic_id = 301) GROUP BY term
)
""" + f"""
SELECT doc_id, sum(value * query_count) AS score FROM c JOIN q USING (term)
WHERE run_name = '{TFIDF_RUN}' AND reason IS NULL GROUP BY doc_id
"""
RANK_JOB_SQL = CLASSIFIED_LINES_CTES + f"""
SELECT row_number() OVER (ORDER BY value DESC, doc_id) AS position, doc_id, value AS score
FROM c WHERE run_name = '{HITS_RUN}' AND reason IS NULL
"""
STORED_HITS_DIFF_SQL = CLASSIFIED_LINES_CTES + f"""
, o AS (SELECT doc_id, max(value) AS old_score FROM c WHERE run_name = '{HITS_RUN}' AND reason IS NULL GROUP BY doc_id)
, n AS (SELECT doc_id, max(value) AS new_score FROM c WHERE run_name = '{ADHOC_HITS_RUN}' AND reason IS NULL GROUP BY doc_id)
, ro AS (SELECT *, row_number() OVER (ORDER BY old_score DESC, doc_id) AS old_rank FROM o)
, rn AS (SELECT *, row_number() OVER (ORDER BY new_score DESC, doc_id) AS new_rank FROM n)
SELECT coalesce(ro.doc_id, rn.doc_id) AS doc_id, old_score, new_score, old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed'
            WHEN old_rank <> new_rank THEN 'moved' ELSE 'same' END AS change
FROM ro FULL OUTER JOIN rn ON ro.doc_id = rn.doc_id
"""
