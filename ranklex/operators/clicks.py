"""Clicks on shown result pages: which result each click chose, and what the clicks say about it.

The click model explains a click by two chances: that the document suits the
query (its relevance) and that the user looked at its position at all.  Both are
learned by expectation maximisation, so a document is not taken for a good one
merely because it always stood first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklex.sources.workspace import checkpoint

MOST_WAIT_MICROS = 3_600_000_000
NO_PAGE, NOT_ON_PAGE, TOO_FAR_APART = "no page", "not on the page", "over an hour apart"


def attribute_clicks(pages: DataFrame, clicks: DataFrame) -> DataFrame:
    """(click_id, request_id, doc_name, position, wait_seconds, reason) for every distinct click.

    ``reason`` is null for a click that belongs to its request's page; the others
    say why they were set aside and have neither position nor wait.  ``pages`` is
    (request_id, shown_at, docs), ``clicks`` (click_id, request_id, doc_name,
    clicked_at); both may hold copies.  A failed page, without docs, holds no document.
    """
    shown = pages.select("request_id", "shown_at", "docs", F.lit(True).alias("_shown")).distinct()
    return click_outcomes(clicks.select("click_id", "request_id", "doc_name", "clicked_at").distinct().join(shown, "request_id", "left"))


def click_outcomes(joined: DataFrame) -> DataFrame:
    """What became of each click, from rows that hold it with its request's page (``_shown`` if there is one)."""
    place = F.coalesce(F.array_position("docs", F.col("doc_name")), F.lit(0))
    wait = F.unix_micros("clicked_at") - F.unix_micros("shown_at")
    reason = F.when(~F.coalesce("_shown", F.lit(False)), NO_PAGE).when(place == 0, NOT_ON_PAGE).when(F.abs(wait) > MOST_WAIT_MICROS, TOO_FAR_APART)
    found = joined.select("click_id", "request_id", "doc_name", place.alias("_place"), (wait / 1e6).alias("_wait"), reason.alias("reason"))
    kept = lambda c: F.when(F.col("reason").isNull(), F.col(c))
    return found.select("click_id", "request_id", "doc_name", kept("_place").alias("position"), kept("_wait").alias("wait_seconds"), "reason")


def page_views(pages: DataFrame) -> DataFrame:
    """(request_id, doc_name, position): every distinct document of a page, at its first place."""
    places = pages.select("request_id", "docs").distinct().select("request_id", F.posexplode("docs").alias("_at", "doc_name"))
    first = places.where("doc_name is not null").groupBy("request_id", "doc_name").agg((F.min("_at") + 1).cast("bigint").alias("position"))
    return first


def click_model(views: DataFrame, keys: list[str], rounds: int = 20) -> tuple[DataFrame, dict[int, float]]:
    """Relevance of every ``keys`` group of ``views``, and the chance that each position is looked at.

    ``views`` has ``keys``, position and clicked (boolean).  Returns (``keys``,
    views, clicks, relevance) and {position: chance}.  Views of a group at one
    position are added up first, so a round reads one row for each group; only the
    chances, one number for each position of a page, pass through the driver.
    """
    counted = views.groupBy(*keys, "position").agg(F.count("*").alias("n"), F.count_if("clicked").alias("c"))
    shown = F.collect_list(F.struct("position", "n", "c")).alias("shown")
    groups = counted.groupBy(*keys).agg(F.sum("n").alias("views"), F.sum("c").alias("clicks"), shown)
    groups = checkpoint(groups.withColumn("relevance", F.lit(0.5)))
    chances = {r.position: 0.5 for r in groups.select(F.explode("shown.position").alias("position")).distinct().collect()}
    for _ in range(rounds):
        seen = groups.select("relevance", F.inline("shown")).withColumn("e", _of_position(chances, F.col("position")))
        looked = F.col("c") + (F.col("n") - F.col("c")) * _without_click("e", "relevance")
        means = seen.groupBy("position").agg((F.sum(looked) / F.sum("n")).alias("e"))
        groups = checkpoint(groups.withColumn("relevance", _next_relevance(chances))) if chances else groups
        chances = {r.position: r.e for r in means.collect()}
    return groups.select(*keys, "views", "clicks", "relevance"), chances


def _of_position(chances: dict[int, float], position: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in chances.items() for x in pair])[position] if chances else F.lit(0.5)


def _without_click(one: str | Column, other: str | Column) -> Column:
    """The chance that ``one`` held although there was no click, which takes both."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    return one * (1 - other) / (1 - one * other)


def _next_relevance(chances: dict[int, float]) -> Column:
    """(1 + clicks + expected relevance of the views without one) / (2 + views)."""
    suits = lambda s: (s["n"] - s["c"]) * _without_click(F.col("relevance"), _of_position(chances, s["position"]))
    return (1 + F.aggregate("shown", F.col("clicks").cast("double"), lambda total, s: total + suits(s))) / (2 + F.col("views"))
