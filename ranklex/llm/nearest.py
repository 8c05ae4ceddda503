"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree gives a vector a long string of bits, each the side of a random plane on
which it lies, and keeps the strings sorted.  A query goes down each tree to the
vectors with the longest common beginning.  Then it goes up in all trees at once, one
bit at a time, until they show enough candidates together; those are compared in full.
Close vectors share long beginnings in some trees, wherever in space they lie.

Vectors and queries are dealt into blocks; a task builds the forest of one block of
vectors and answers one block of queries from it.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranklex.llm.storage import stored

TREES, BITS = 128, 24
#: Going up ends where the trees show so many candidates for each vector of the block, repeats counted.
SHOWN = 0.6
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 20_000, 2_000
FOUND = "size int, query_id long, id long, score double"


def usable(vector: Column) -> Column:
    """Not null, without null, NaN or infinite components, and not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


@cache
def _planes(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, TREES * BITS)).astype(np.float32)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one size as unit rows; scaling by a power of two first keeps squares from overflowing."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = np.ldexp(flat, -np.frexp(np.abs(flat).max(axis=1))[1][:, None])
    return flat / np.sqrt(np.einsum("ij,ij->i", flat, flat))[:, None]


def hash_strings(unit: np.ndarray) -> np.ndarray:
    """Each vector's bit string in each tree, as one number per tree: (trees, vectors)."""
    out = np.empty((TREES, len(unit)), np.int64)
    for low in range(0, len(unit), 4096):
        side = (unit[low : low + 4096].astype(np.float32) @ _planes(unit.shape[1]) > 0).reshape(-1, TREES, BITS)
        out[:, low : low + 4096] = (side @ (1 << np.arange(BITS - 1, -1, -1))).T
    return out


class Forest:
    """The sorted hash strings of one block of vectors."""

    def __init__(self, unit: np.ndarray) -> None:
        strings = hash_strings(unit)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def candidates(self, unit: np.ndarray, enough: float):
        """For each query, the vectors that the trees show at the deepest level where they show ``enough``."""
        strings = hash_strings(unit)
        low, high = np.zeros((2, len(unit), TREES), np.int64)
        high += self.strings.shape[1]
        for depth in range(BITS, -1, -1):
            # Queries that have enough stop going up; the others take the next shorter beginning.
            rising = np.flatnonzero((high - low).sum(axis=1) < enough) if depth < BITS else np.arange(len(unit))
            if not len(rising):
                break
            first = strings[:, rising] >> (BITS - depth) << (BITS - depth)
            for t in range(TREES):
                low[rising, t] = np.searchsorted(self.strings[t], first[t])
                high[rising, t] = np.searchsorted(self.strings[t], first[t] + (1 << (BITS - depth)))
        for q in range(len(unit)):
            seen = np.zeros(self.strings.shape[1], bool)
            for t in range(TREES):
                seen[self.order[t, low[q, t] : high[q, t]]] = True
            yield np.flatnonzero(seen)


def _search(k: int):
    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = {"size": [], "query_id": [], "id": [], "score": []}
        if asked.num_rows and held.num_rows:
            queries, unit = _matrix(asked["vector"]), _matrix(held["vector"])
            own, ids = asked["id"].to_numpy(), held["id"].to_numpy()
            # With (k + 1) for every tree, one tree at least shows k besides the query itself.
            enough = min(max(SHOWN * len(ids), TREES * (k + 1)), TREES * len(ids))
            for query, query_id, seen in zip(queries, own, Forest(unit).candidates(queries, enough)):
                seen = seen[ids[seen] != query_id]
                score = np.einsum("ij,j->i", unit[seen], query)
                best = np.lexsort((ids[seen], -score))[:k]
                out["id"] += ids[seen[best]].tolist()
                out["score"] += score[best].tolist()
                out["query_id"] += [int(query_id)] * len(best)
            out["size"] = [unit.shape[1]] * len(out["id"])
        return pa.table(out, pa.schema([("size", pa.int32()), ("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))

    return search


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, <id_col>, score): the ``k`` nearest vectors found for every query, by cosine.

    Both tables have a whole-number id and an array of numbers.  A row with the query's
    own id is never its neighbour; equal scores go to the smaller id.  Vectors of
    another size, null, zero or with null, NaN or infinite components take no part, nor
    do rows without an id; repeated rows count once.  A table of at most ``k`` other
    vectors is returned whole.
    """
    clean = lambda rows: rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    held = clean(vectors).distinct().withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1).drop("nth")
    sized = lambda rows, purpose: stored(rows.withColumn("size", F.size("vector")), purpose)
    held, asked = sized(held, "vectors"), sized(clean(queries).distinct(), "vector-queries")
    held_blocks, asked_blocks = -(-held.count() // VECTORS_PER_BLOCK) or 1, -(-asked.count() // QUERIES_PER_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("asked_block", block(asked_blocks)).withColumn("held_block", every(held_blocks))
    right = held.withColumn("held_block", block(held_blocks)).withColumn("asked_block", every(asked_blocks))
    keys = ["size", "asked_block", "held_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search(k), FOUND)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
