"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklex.llm.running import ROWS_PER_BUCKET, running_total
from ranklex.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], budget_share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to (source, source_size): the words each source should give.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``budget_share`` of all words by them.  No target passes ``max_repeats``
    times its source; what that frees goes to the others by weight.  In order of
    ``cap / weight``, the sources up to some point are at their cap and the rest
    share what is left at one level per unit of weight; the first source whose
    cap reaches that level marks the point.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    table = sizes.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    table = table.withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(budget_share)) - capped) / sharing
    table = table.withColumn("_level", F.when(level <= F.col("_cap") / F.col("_w"), level))
    common = F.max("_level").over(everything)
    return table.select("source", "source_size", F.least("_cap", F.coalesce(common * F.col("_w"), F.col("_cap"))).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    budget_share: float = 1.0,
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often each document enters a mix that gives every source its target.

    Returns ``id_col``, ``size`` in words, ``source``, ``source_size``, ``target``,
    ``copies`` (0 to ``max_repeats``) and ``taken`` (``copies * size``), one row per
    input row.  A source's documents queue in a fixed shuffled order, again and
    again; one whose middle lies n words into its source's queue is due at time
    ``n / target``.  Every source reaches its target at time 1, and together they
    have then spent the budget: the mix takes what is due by then.  So no source ends
    further from its target than half of one document.  Documents
    without words give and take nothing and stay in the mix once.  Repeated rows
    count each for itself; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col), word_count(F.col(text_col)).alias("size"), F.col(source_col).alias("source"))
    rows = rows.groupBy(id_col, "size", "source").agg(F.count("*").alias("_same"))
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("_same")).alias("source_size"))
    targets = stored(source_targets(sizes, weights, budget_share, max_repeats), "mix-targets")
    known = lambda left: left.join(targets, left["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    buckets = rows.agg(F.sum("_same")).first()[0] or 0
    buckets = buckets // ROWS_PER_BUCKET + 1

    place = F.xxhash64(id_col, "size")
    shuffled = [place, F.col(id_col), F.col("size")]
    words = rows.where("size > 0").withColumn("_words", F.col("size") * F.col("_same"))
    queue = running_total(words, "_words", ["source"], F.floor((place / F.lit(2.0**64) + 0.5) * buckets), shuffled, "_before")
    queue = known(queue).select("*", F.explode(F.sequence(F.lit(1), F.col("_same"))).alias("_nth"))
    queue = queue.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("_round"))
    middle = F.col("_round") * F.col("source_size") + F.col("_before") + (F.col("_nth") - 0.5) * F.col("size")
    taken = queue.where(middle <= F.col("target")).groupBy("_row", "_nth").agg(F.count("*").alias("_n"))

    every = known(rows).select("*", F.explode(F.sequence(F.lit(1), F.col("_same"))).alias("_nth")).join(taken, ["_row", "_nth"], "left")
    n = F.when(F.col("size") == 0, 1).otherwise(F.coalesce("_n", F.lit(0))).cast("long")
    return every.select(id_col, "size", "source", "source_size", "target", n.alias("copies"), (n * F.col("size")).alias("taken"))
