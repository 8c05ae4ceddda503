"""Removing lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklex.llm.storage import stored


def drop_site_lines(
    docs: DataFrame, ratio: float, min_pages: int = 3, text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """``docs`` without the lines that more than ``ratio`` of a site's pages hold.

    Lines are compared without surrounding white space and by a 64-bit hash; a
    page counts once however often it repeats a line, and pages with the same
    lines count as one, so that copies of an article do not make it boilerplate.
    A line must stand on ``min_pages`` pages, so that small sites keep their
    text, and blank lines always stay.  Adds ``n_lines`` and ``n_dropped``.  Null texts stay
    null with no lines; rows without a site form one site; an empty table stays
    empty.  A site has at most (lines per page / ratio) such lines, so its list is
    short however many pages it has.
    """
    key = lambda line: F.xxhash64(F.trim(line))
    lines = F.split(F.col(text_col), "\n", -1)
    site = F.struct(F.col(site_col).isNull(), F.coalesce(F.col(site_col).cast("string"), F.lit(""))).alias("_site")
    pages = docs.select(site, F.array_distinct(F.transform(F.filter(lines, lambda x: F.trim(x) != ""), key)).alias("_keys")).distinct()
    totals = pages.groupBy("_site").agg(F.count("*").alias("_pages"))
    held = pages.select("_site", F.explode("_keys").alias("_key")).groupBy("_site", "_key").agg(F.count("*").alias("_n"))
    common = held.where(F.col("_n") >= min_pages).join(totals, "_site").where(F.col("_n") > ratio * F.col("_pages"))
    common = stored(common.groupBy("_site").agg(F.collect_list("_key").alias("_common")), "site-lines")

    keep = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(F.coalesce("_common", F.array().cast("array<bigint>")), key(x)))
    out = docs.withColumn("_site", site).join(common, "_site", "left").withColumn("_kept", keep)
    n_lines = F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines)).cast("long")
    dropped = F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines) - F.size("_kept")).cast("long")
    out = out.withColumns({"n_lines": n_lines, "n_dropped": dropped})
    return out.withColumn(text_col, F.array_join("_kept", "\n")).drop("_site", "_common", "_kept")
