"""Dealing records to shards by rendezvous hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklex.llm.running import ROWS_PER_BUCKET, running_total


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard in which ``key`` draws the highest score; shard i gets a share of weights[i].

    Every (key, shard) pair has its own hash u in (0, 1) and scores
    ``weight / -ln(u)``.  A further shard only wins the keys for which its own
    score is the highest, so no record moves between the earlier shards.  A null
    key is a key like any other.
    """
    unit = lambda i: (F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    scores = [F.struct((F.lit(float(w)) / -F.log(unit(i))).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(docs: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each record's shard and its place in it.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 1; a null text has
    none), ``text_crc32``, ``shard``, ``slot`` (0, 1, 2 ... within the shard) and
    ``grown_shard`` (the shard if there were one more, of the mean weight).  The
    key alone decides the shard: equal ids share one, whatever their texts.
    Identical rows are counted before anything is sorted and dealt consecutive
    slots.  An empty table gives an empty result.
    """
    key = F.col(id_col)
    body = F.coalesce(F.col(text_col), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    rows = docs.select(key, (F.octet_length(body).cast("long") + 1).alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"))
    rows = rows.groupBy(id_col, "size", "text_crc32").agg(F.count("*").alias("_copies"))
    rows = rows.select("*", rendezvous_shard(key, weights).alias("shard"), rendezvous_shard(key, grown).alias("grown_shard"))
    buckets = docs.count() // ROWS_PER_BUCKET + 1
    place = F.xxhash64(id_col, "size", "text_crc32")
    bucket = F.floor((place / F.lit(2.0**64) + 0.5) * buckets)
    order = [place, F.col(id_col), F.col("size"), F.col("text_crc32")]
    placed = running_total(rows, "_copies", ["shard"], bucket, order, "_first")
    slots = F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_copies") - 1)).alias("slot")
    return placed.select(id_col, "size", "text_crc32", "shard", slots, "grown_shard")
