"""Jobs over the search request log.

``search_requests(request_id, session_id, query, k, submitted_at, received_at)``
logs every request; a request logged twice has identical rows and counts
once.  A query's *form* is its sorted bag of terms, so queries differing in
case, spacing or term order share one form and every score.

Work that depends only on the query text is done once per distinct form
and joined back to the requests: the popular queries that make up a large
share of the log are scored once, not once per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklex.functions.text import term_form, terms
from ranklex.operators import many_queries, ranking, weights
from ranklex.plans.corpus_queries import CORPUS_INDEX_CTES, corpus, corpus_index, counts_of, index_of, n_docs
from ranklex.sources.tables import load
from ranklex.sources.workspace import checkpoint

POPULAR_QUERIES = 100
# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.005


def requests(search_requests: DataFrame) -> DataFrame:
    """One row per request_id.

    A request logged twice has identical rows, so ``distinct`` removes the
    copy; it plans as a hash aggregate rather than a sort.
    """
    return search_requests.distinct()


def utc_hour(moment: str):
    """Start of the UTC clock hour of a timestamp, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(moment) / 3600) * 3600)


def with_form(reqs: DataFrame) -> DataFrame:
    return reqs.withColumn("form", term_form("query"))


def request_terms(reqs: DataFrame) -> DataFrame:
    """(request_id, term, query_count) of every request's query."""
    return (
        reqs.select("request_id", F.explode(terms("query")).alias("term"))
        .groupBy("request_id", "term")
        .agg(F.count("*").alias("query_count"))
    )


def form_key(form: str = "form"):
    """An exact string key for a form: its terms joined by LF.

    No term contains a line break, so distinct forms get distinct keys;
    a string hashes and sorts much faster than an array.
    """
    return F.array_join(F.col(form), "\n")


def numbered_forms(reqs: DataFrame) -> DataFrame:
    """Distinct non-empty forms with a numeric ``form_id`` and their largest k.

    Materialized in the checkpoint directory, so the ids are assigned once
    and every later use sees the same numbering.
    """
    forms = (
        reqs.where(F.size("form") > 0)
        .groupBy(form_key().alias("form_key"))
        .agg(F.max("k").alias("form_k"))
        .withColumn("form_id", F.monotonically_increasing_id())
    )
    return checkpoint(forms)


def numbered_form_terms(forms: DataFrame) -> DataFrame:
    """(form_id, form_k, term, query_count) from :func:`numbered_forms`."""
    return (
        forms.select("form_id", "form_k", F.explode(F.split("form_key", "\n", -1)).alias("term"))
        .groupBy("form_id", "form_k", "term")
        .agg(F.count("*").alias("query_count"))
    )


def answer_forms(index: DataFrame, forms: DataFrame) -> DataFrame:
    """(form_id, form_k, position, doc_id, score): the first form_k hits of every numbered form."""
    asked = numbered_form_terms(forms).withColumnsRenamed({"form_id": "query_id", "form_k": "k"})
    hits = many_queries.best_documents(asked, index).withColumnsRenamed({"query_id": "form_id", "k": "form_k"})
    return ranking.top_k_per_group(hits, ["form_id"], "form_k")


def answer_requests(index: DataFrame, reqs: DataFrame) -> DataFrame:
    """(request_id, position, doc_id, score): each request's top k hits.

    Scored once per distinct form with that form's largest k, then joined
    back to requests.
    """
    reqs = with_form(reqs).select("request_id", "k", "form")
    forms = numbered_forms(reqs)
    return request_answers(reqs, forms, answer_forms(index, forms)).select("request_id", "position", "doc_id", "score")


def request_answers(reqs: DataFrame, forms: DataFrame, answers: DataFrame) -> DataFrame:
    """The answers of every request's form, down to the request's own k."""
    keyed = reqs.where(F.size("form") > 0).select("request_id", "k", form_key().alias("form_key"))
    return keyed.join(forms.select("form_key", "form_id"), "form_key").join(answers, "form_id").where(F.col("position") <= F.col("k"))


def form_stats(index_terms: DataFrame, forms: DataFrame) -> DataFrame:
    """(form_id, known_terms, hits) for numbered forms; ``index_terms`` is (term, doc_id).

    known_terms counts the form's distinct terms present in the index; hits
    counts the distinct documents holding any of them.
    """
    ft = numbered_form_terms(forms).select("form_id", "term")
    vocab = index_terms.select("term").distinct()
    known = ft.join(vocab, "term").groupBy("form_id").agg(F.count("*").alias("known_terms"))
    hits = many_queries.matching_documents(ft.withColumnRenamed("form_id", "query_id"), index_terms)
    return known.join(hits.select(F.col("query_id").alias("form_id"), F.col("docs").alias("hits")), "form_id", "left")


# ------------------------------------------------------------------ jobs


def tokenize_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request's query as (request_id, term, query_count)."""
    return request_terms(requests(load(spark, tables_dir, "search_requests")))


def batch_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top k hits of every logged request from the corpus index."""
    index = corpus_index(spark, tables_dir)
    return answer_requests(index, requests(load(spark, tables_dir, "search_requests")))


def request_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: query terms, terms the index knows, documents hit."""
    reqs = with_form(requests(load(spark, tables_dir, "search_requests"))).withColumn("k", F.lit(0))
    forms = numbered_forms(reqs)
    counts = checkpoint(counts_of(corpus(spark, tables_dir)).select("term", "doc_id"))
    stats = form_stats(counts, forms).join(forms.select("form_key", "form_id"), "form_id")
    keyed = reqs.withColumn("form_key", form_key())
    return keyed.join(stats, "form_key", "left").select(
        "request_id",
        F.size("form").cast("bigint").alias("query_terms"),
        F.coalesce("known_terms", F.lit(0)).cast("bigint").alias("known_terms"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
    )


def zero_hit_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms of queries that find nothing: requests, sessions, first seen."""
    reqs = with_form(requests(load(spark, tables_dir, "search_requests"))).withColumn("form_key", form_key())
    vocab = counts_of(corpus(spark, tables_dir)).select("term").distinct()
    forms = reqs.select("form_key").distinct()
    known_forms = (
        forms.select("form_key", F.explode(F.split("form_key", "\n", -1)).alias("term"))
        .join(vocab, "term", "left_semi")
        .select("form_key")
        .distinct()
    )
    return (
        reqs.join(known_forms, "form_key", "left_anti")
        .groupBy(F.col("form").alias("terms"))
        .agg(
            F.count("*").alias("requests"),
            F.countDistinct("session_id").alias("sessions"),
            F.min("submitted_at").alias("first_submitted"),
        )
    )


def popular_queries(spark: SparkSession, tables_dir: str, k: int = POPULAR_QUERIES) -> DataFrame:
    """The k most asked non-empty forms (ties by form, element by element)."""
    reqs = with_form(requests(load(spark, tables_dir, "search_requests")))
    per_form = (
        reqs.where(F.size("form") > 0)
        .groupBy(F.col("form").alias("terms"))
        .agg(F.count("*").alias("requests"), F.countDistinct("session_id").alias("sessions"))
    )
    order = [F.col("requests").desc(), F.col("terms").asc()]
    return per_form.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "terms", "requests", "sessions"
    )


def query_term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per searched term: requests using it, its doc_freq and idf in the corpus."""
    c = corpus(spark, tables_dir)
    n = n_docs(spark, tables_dir)
    df = weights.document_frequency(counts_of(c))
    used = tokenize_queries(spark, tables_dir).groupBy("term").agg(F.count("*").alias("requests"))
    return used.join(df, "term", "left").select(
        "term",
        "requests",
        F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq"),
        F.when(F.col("doc_freq") > 0, weights.idf_column(n)).alias("idf"),
    )


def approx_distinct_queries(spark: SparkSession, tables_dir: str, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per UTC day: requests, and an estimate of distinct non-empty forms."""
    reqs = with_form(requests(load(spark, tables_dir, "search_requests")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("submitted_at") / 86400).cast("int"))
    return reqs.groupBy(day.alias("day")).agg(
        F.count("*").alias("requests"),
        F.approx_count_distinct(F.when(F.size("form") > 0, F.col("form")), rsd).cast("double").alias("distinct_forms"),
    )


def request_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of submission: how long requests took to reach the log.

    Sizes the allowance for late arrivals of the hourly windows.  Delays are
    seconds, negative if received first; a percentile is the smallest delay
    that so many percent of the hour's requests do not exceed.  Equal delays
    are counted before they are ordered.
    """
    reqs = requests(load(spark, tables_dir, "search_requests")).where("submitted_at is not null and received_at is not null")
    start, received = utc_hour("submitted_at"), F.unix_micros("received_at")
    delays = reqs.groupBy(start.alias("window_start"), (received - F.unix_micros("submitted_at")).alias("delay")).agg(
        F.count("*").alias("n"), F.max(received).alias("last")
    )
    hour = Window.partitionBy("window_start")
    placed = delays.withColumn("total", F.sum("n").over(hour)).withColumn("upto", F.sum("n").over(hour.orderBy("delay")))
    seconds = F.col("delay") / 1e6
    percentile = lambda p: F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, seconds))
    after_end = (F.max("last") - (F.unix_seconds("window_start") + 3600) * 1000000) / 1e6
    return placed.groupBy("window_start").agg(
        F.sum("n").alias("requests"),
        F.min(seconds).alias("min_delay"),
        percentile(50).alias("median_delay"),
        percentile(90).alias("p90_delay"),
        percentile(99).alias("p99_delay"),
        F.max(seconds).alias("max_delay"),
        F.greatest(after_end, F.lit(0.0)).alias("allowance_needed"),
    )


def term_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of terms asked together, with the number of requests that hold both.

    Requests with the same set of terms are counted first, so a popular query
    pairs its terms once.
    """
    reqs = with_form(requests(load(spark, tables_dir, "search_requests")))
    sets = reqs.groupBy(F.array_distinct("form").alias("terms")).agg(F.count("*").alias("n"))
    first = sets.select("terms", "n", F.posexplode("terms").alias("_at", "term_a"))
    pairs = first.select("term_a", F.explode(F.slice("terms", F.col("_at") + 2, F.size("terms"))).alias("term_b"), "n")
    return pairs.groupBy("term_a", "term_b").agg(F.sum("n").alias("requests"))


# ------------------------------------------------ reference SQL (DuckDB)


REQUEST_FORMS_CTES = CORPUS_INDEX_CTES + r"""
, req AS (SELECT DISTINCT * FROM search_requests)
, rq AS (
  SELECT *, list_sort(coalesce(regexp_extract_all(replace(lower(query), chr(9), ' '),
    '[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*|[^\p{L}\p{Nd}_\x00-\x20](?:[^\p{L}\p{Nd}_\r\n]*[^\p{L}\p{Nd}_\x00-\x20])?'),
    []::VARCHAR[])) AS form
  FROM req
), rterms AS (
  SELECT request_id, term, count(*) AS query_count FROM (SELECT request_id, unnest(form) AS term FROM rq)
  GROUP BY request_id, term
)
"""

TOKENIZE_QUERIES_SQL = REQUEST_FORMS_CTES + "SELECT request_id, term, query_count FROM rterms"
BATCH_SEARCH_SQL = REQUEST_FORMS_CTES + """
, hits AS (SELECT r.request_id, i.doc_id, sum(i.tfidf * r.query_count) AS score
           FROM rterms r JOIN idx i USING (term) GROUP BY r.request_id, i.doc_id)
SELECT h.request_id, row_number() OVER (PARTITION BY h.request_id ORDER BY round(h.score, 10) DESC, h.doc_id) AS position,
       h.doc_id, h.score
FROM hits h JOIN rq USING (request_id)
QUALIFY position <= any_value(rq.k) OVER (PARTITION BY h.request_id)
"""
REQUEST_HIT_COUNTS_SQL = REQUEST_FORMS_CTES + """
, known AS (SELECT request_id, count(*) AS known_terms FROM rterms WHERE term IN (SELECT term FROM dfreq) GROUP BY request_id)
, hits AS (SELECT request_id, count(DISTINCT doc_id) AS hits FROM rterms JOIN counts USING (term) GROUP BY request_id)
SELECT request_id, len(form)::BIGINT AS query_terms, coalesce(known_terms, 0) AS known_terms, coalesce(hits, 0) AS hits
FROM rq LEFT JOIN known USING (request_id) LEFT JOIN hits USING (request_id)
"""
ZERO_HIT_QUERIES_SQL = REQUEST_FORMS_CTES + """
SELECT form AS terms, count(*) AS requests, count(DISTINCT session_id) AS sessions, min(submitted_at) AS first_submitted
FROM rq WHERE NOT EXISTS (SELECT 1 FROM rterms r JOIN dfreq d USING (term) WHERE r.request_id = rq.request_id)
GROUP BY form
"""
POPULAR_QUERIES_SQL = REQUEST_FORMS_CTES + f"""
, f AS (SELECT form AS terms, count(*) AS requests, count(DISTINCT session_id) AS sessions FROM rq
        WHERE len(form) > 0 GROUP BY form)
SELECT row_number() OVER (ORDER BY requests DESC, terms) AS rank, terms, requests, sessions FROM f
QUALIFY rank <= {POPULAR_QUERIES}
"""
QUERY_TERM_STATS_SQL = REQUEST_FORMS_CTES + """
SELECT r.term, count(*) AS requests, coalesce(any_value(d.doc_freq), 0) AS doc_freq,
       CASE WHEN any_value(d.doc_freq) > 0 THEN log10(1 + any_value(n.n_docs)::DOUBLE / any_value(d.doc_freq)) END AS idf
FROM rterms r LEFT JOIN dfreq d USING (term) CROSS JOIN n GROUP BY r.term
"""

REQUEST_LATENCY_SQL = """
WITH r AS (SELECT DISTINCT * FROM search_requests), d AS (
  SELECT date_trunc('hour', submitted_at) AS window_start, received_at,
         (epoch_us(received_at) - epoch_us(submitted_at)) / 1e6 AS delay FROM r
)
SELECT window_start, count(*) AS requests, min(delay) AS min_delay, quantile_disc(delay, 0.5) AS median_delay,
       quantile_disc(delay, 0.9) AS p90_delay, quantile_disc(delay, 0.99) AS p99_delay, max(delay) AS max_delay,
       greatest((epoch_us(max(received_at)) - epoch_us(window_start + INTERVAL 1 HOUR)) / 1e6, 0.0) AS allowance_needed
FROM d WHERE delay IS NOT NULL GROUP BY window_start
"""
TERM_COOCCURRENCE_SQL = REQUEST_FORMS_CTES + """
SELECT a.term AS term_a, b.term AS term_b, count(*) AS requests
FROM rterms a JOIN rterms b ON a.request_id = b.request_id AND a.term < b.term GROUP BY ALL
"""
