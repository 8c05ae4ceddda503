"""Jobs that learn from what users clicked: relevance, related searches, better wordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranklex.operators import clicks as click_ops
from ranklex.operators.related import related_queries
from ranklex.plans.request_queries import form_key, requests, with_form
from ranklex.sources.tables import load
from ranklex.sources.workspace import stored_table


def asked_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request whose query has terms, with its form as ``form_key``."""
    reqs = with_form(requests(load(spark, tables_dir, "search_requests")))
    return reqs.where(F.size("form") > 0).withColumn("form_key", form_key()).drop("form", "query")


def page_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, doc_name) of every document that was clicked on its request's page."""
    found = click_ops.attribute_clicks(load(spark, tables_dir, "result_pages"), load(spark, tables_dir, "result_clicks"))
    return found.where("reason is null").select("request_id", "doc_name").distinct()


def click_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How relevant each document is to each query by its clicks, the advantage of high positions taken out.

    The table is written, and so is the chance that a position is looked at.
    """
    forms = asked_forms(spark, tables_dir).select("request_id", "form_key")
    clicked = page_clicks(spark, tables_dir).withColumn("clicked", F.lit(True))
    views = click_ops.page_views(load(spark, tables_dir, "result_pages")).join(forms, "request_id")
    views = views.join(clicked, ["request_id", "doc_name"], "left").withColumn("clicked", F.coalesce("clicked", F.lit(False)))
    relevance, chances = click_ops.click_model(views, ["form_key", "doc_name"])
    stored_table(spark.createDataFrame(sorted(chances.items()), "position long, examination double"), "position_examination")
    terms = F.split("form_key", "\n", -1).alias("terms")
    return stored_table(relevance.select(terms, "doc_name", "views", "clicks", "relevance"), "click_relevance")


def related_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each query, the ten others whose users chose the same documents."""
    forms = asked_forms(spark, tables_dir).select("request_id", F.col("form_key").alias("query"))
    chosen = page_clicks(spark, tables_dir).join(forms, "request_id").groupBy("query", "doc_name").agg(F.count("*").alias("n"))
    found = related_queries(chosen, forms.groupBy("query").agg(F.count("*").alias("requests")))
    terms = lambda c: F.split(c, "\n", -1).alias("terms" if c == "query" else c)
    return found.select(terms("query"), "rank", terms("related"), "similarity", "requests")


def query_rewrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What users searched for instead, after a search that led to no click.

    Sessions are read a day at a time, so one that never ends is spread over many
    tasks; a failed search without a later success on its day takes the first
    success of the next day that has one.
    """
    worked = page_clicks(spark, tables_dir).select("request_id").distinct().withColumn("worked", F.lit(True))
    asked = asked_forms(spark, tables_dir).where("session_id is not null").join(worked, "request_id", "left")
    day = F.floor(F.unix_seconds("submitted_at") / 86400)
    success = F.when(F.col("worked"), F.col("form_key"))
    asked = asked.select("session_id", "submitted_at", "request_id", "form_key", day.alias("day"), success.alias("success"))
    asked = stored_table(asked, "session_requests")

    # Latest first: the rows before a request are those that followed it.
    later = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy("session_id", "day").orderBy(F.desc("submitted_at"), F.desc("request_id"))
    next_days = Window.partitionBy("session_id").orderBy(F.desc("day"))
    first = F.min(F.when(F.col("success").isNotNull(), F.struct("submitted_at", "request_id", "success")))["success"]
    days = asked.groupBy("session_id", "day").agg(first.alias("first"))
    days = days.select("session_id", "day", F.last("first", ignorenulls=True).over(later(next_days)).alias("next_day"))
    followed = asked.withColumn("next", F.last("success", ignorenulls=True).over(later(same_day)))
    followed = followed.where("success is null").join(days, ["session_id", "day"]).withColumn("rewritten", F.coalesce("next", "next_day"))
    counted = followed.where("rewritten <> form_key").groupBy("form_key", "rewritten").agg(
        F.count("*").alias("rewrites"), F.countDistinct("session_id").alias("sessions")
    )
    return counted.select(F.split("form_key", "\n", -1).alias("terms"), F.split("rewritten", "\n", -1).alias("rewritten"), "rewrites", "sessions")


# ------------------------------------------------ reference SQL (DuckDB)


CLICK_CTES = r"""
WITH rq AS (
  SELECT *, list_sort(regexp_extract_all(replace(lower(query), chr(9), ' '),
    '[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*|[^\p{L}\p{Nd}_\x00-\x20](?:[^\p{L}\p{Nd}_\r\n]*[^\p{L}\p{Nd}_\x00-\x20])?')) AS form
  FROM (SELECT DISTINCT * FROM search_requests)
), asked AS (SELECT * FROM rq WHERE len(form) > 0)
, page AS (SELECT DISTINCT * FROM result_pages)
, clicked AS (
  SELECT DISTINCT c.request_id, c.doc_name FROM result_clicks c JOIN page p USING (request_id)
  WHERE list_contains(p.docs, c.doc_name) AND abs(epoch_us(c.clicked_at) - epoch_us(p.shown_at)) <= 3600000000
)
"""
RELATED_SEARCHES_SQL = CLICK_CTES + """
, size AS (SELECT form, count(*) AS requests FROM asked GROUP BY form)
, v AS (SELECT form, doc_name, count(*) AS n FROM clicked JOIN asked USING (request_id) GROUP BY ALL)
, len AS (SELECT form, sqrt(sum(n * n)) AS length FROM v GROUP BY form)
, dot AS (SELECT a.form AS terms, b.form AS related, sum(a.n * b.n) AS dot FROM v a JOIN v b USING (doc_name) WHERE a.form <> b.form GROUP BY ALL)
SELECT d.terms, row_number() OVER (PARTITION BY d.terms ORDER BY round(dot / (x.length * y.length), 9) DESC, s.requests DESC, d.related) AS rank,
       d.related, dot / (x.length * y.length) AS similarity, s.requests
FROM dot d JOIN len x ON x.form = d.terms JOIN len y ON y.form = d.related JOIN size s ON s.form = d.related
QUALIFY rank <= 10
"""
QUERY_REWRITES_SQL = CLICK_CTES + """
, r AS (SELECT *, request_id IN (SELECT request_id FROM clicked) AS worked FROM asked WHERE session_id IS NOT NULL)
, paired AS (
  SELECT f.session_id, f.request_id, f.form AS terms, arg_min(s.form, (s.submitted_at, s.request_id)) AS rewritten
  FROM r f JOIN r s ON s.session_id = f.session_id AND (s.submitted_at, s.request_id) > (f.submitted_at, f.request_id)
  WHERE NOT f.worked AND s.worked GROUP BY ALL
)
SELECT terms, rewritten, count(*) AS rewrites, count(DISTINCT session_id) AS sessions
FROM paired WHERE terms <> rewritten GROUP BY ALL
"""
