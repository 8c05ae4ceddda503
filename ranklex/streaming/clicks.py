"""Joining the stream of clicks with the stream of result pages, in any order and however late.

The state of a request is its page, once that has come, and its clicks, kept as a
running aggregate.  Whenever a request changes, the outcomes of its clicks are
reported again, and a click's latest report counts: one that waits for its page is
set aside until then.  So every click that has arrived has exactly one outcome at
any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklex.operators.clicks import click_outcomes
from ranklex.streaming.jobs import run_until_drained
from ranklex.streaming.tables import latest_per_key, read_all, use_scalable_state, write_batch

OUTCOMES = "click_id long, request_id long, doc_name string, position long, wait_seconds double, reason string"


def attribute_click_stream(pages: DataFrame, clicks: DataFrame, checkpoint: str, out: str) -> None:
    """Keep the outcome of every click at ``out`` while ``pages`` and ``clicks`` stream in.

    Copies of a page or click change nothing.  Run again with the same locations,
    the job continues where it stopped.
    """
    use_scalable_state(pages.sparkSession)
    page, click = "struct<shown_at: timestamp, docs: array<string>>", "struct<click_id: bigint, doc_name: string, clicked_at: timestamp>"
    shown = pages.select("request_id", F.struct("shown_at", "docs").cast(page).alias("page"), F.lit(None).cast(click).alias("click"))
    chosen = clicks.select("request_id", F.lit(None).cast(page).alias("page"), F.struct("click_id", "doc_name", "clicked_at").cast(click).alias("click"))
    requests = shown.unionByName(chosen).groupBy("request_id").agg(F.max("page").alias("page"), F.collect_set("click").alias("clicks"))

    def report(changed: DataFrame, batch_id: int) -> None:
        joined = changed.select("request_id", "page.*", F.col("page").isNotNull().alias("_shown"), F.inline("clicks"))
        write_batch(click_outcomes(joined), out, batch_id)

    writer = requests.writeStream.outputMode("update").foreachBatch(report)
    run_until_drained(writer, checkpoint)


def read_click_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """One row per click that has arrived; ``reason`` is null where it belongs to its page."""
    names = [field.split()[0] for field in OUTCOMES.split(", ")]
    return latest_per_key(read_all(spark, out, OUTCOMES), ["click_id"]).select(*names)
