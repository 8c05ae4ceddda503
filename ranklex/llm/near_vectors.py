"""Groups of near-duplicate vectors, found by counting collisions on one-dimensional projections.

Unit vectors are projected on random directions.  On one direction, two vectors
collide when the window around one holds the other; near vectors collide on
almost all directions, others on few.  Only pairs with at least the count that
near pairs reach are compared in full.

To bring possible pairs together without comparing all, every direction's sorted
order is also cut into cells, and ``TABLES`` tables deal the vectors by their
cells on ``CELLS`` directions at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklex.llm.components import connected_components
from ranklex.llm.storage import stored
from ranklex.llm.texts import lists, mix

TABLES, CELLS = 96, 12
DIRECTIONS = 32
#: Cells are this many standard deviations of a pair at the threshold wide, and windows reach so many to each side.
CELL_WIDTH, REACH = 4.0, 2.0
STRIPE_ROWS = 1000
PAIRS_AT_ONCE = 1 << 18
LINKS = "a long, b long, n long"


def needed_count(missed: float = 1e-4) -> int:
    """The collision count that a pair at the threshold falls short of with a chance of at most ``missed``."""
    hit = erf(REACH / sqrt(2))
    chance, total, count = (1 - hit) ** DIRECTIONS, 0.0, 0
    while total + chance <= missed:
        total += chance
        chance *= (DIRECTIONS - count) / (count + 1) * hit / (1 - hit)
        count += 1
    return count


@cache
def _directions(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng(size)
    return random.standard_normal((size, DIRECTIONS)), random.standard_normal((size, TABLES * CELLS)), random.random(TABLES * CELLS)


def cells_of(unit: np.ndarray, spread: float) -> np.ndarray:
    """Each vector's cell in each table, as a hash."""
    _, directions, offsets = _directions(unit.shape[1])
    cells = np.floor(unit @ directions / (CELL_WIDTH * spread) + offsets).astype(np.int64).view(np.uint64).reshape(len(unit), TABLES, CELLS)
    out = np.zeros((len(unit), TABLES), np.uint64) + np.arange(TABLES, dtype=np.uint64)
    for i in range(CELLS):
        out = mix(out * np.uint64(31) + cells[:, :, i])
    return out


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Unit vectors of one size as a matrix."""
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _deal(spread: float):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                cells = pa.array(cells_of(_matrix(part.column("vector")), spread).view(np.int64).ravel(), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), lists(cells, np.repeat(np.arange(len(part)), TABLES), len(part))], ["id", "label", "cells"])

    return deal


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches regrouped so that no group of equal ``keys`` is cut and the first key is the same throughout, with each group's first row."""
    waiting = None
    for batch in chain(batches, [None]):
        table = waiting if batch is None else pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
        if table is None or not len(table):
            continue
        columns = [table.column(k).to_numpy() for k in keys]
        first = np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))
        end = len(table) if batch is None else int(first[-1])
        waiting = table.slice(end)
        for start, stop in _runs(columns[0][:end]):
            yield table.slice(start, stop - start).combine_chunks(), first[(first >= start) & (first < stop)] - start


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of the runs of equal values."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    if len(values):
        yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)])


def _pairs(first: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs within the groups, in portions of about PAIRS_AT_ONCE."""
    ends = np.repeat(np.append(first[1:], n), np.diff(np.append(first, n)))
    later = ends - np.arange(n) - 1
    total = np.cumsum(later)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + PAIRS_AT_ONCE, side="right")))
        count = later[low:high]
        left = np.repeat(np.arange(low, high), count)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
        low = high


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node reachable) for the nodes of the links between 0..n-1."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            nodes = np.flatnonzero(label != np.arange(n))
            return nodes, label[nodes]


def _compare(threshold: float, spread: float, count: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches, ["size", "kind", "cell", "low", "high"]):
            ids, copies, low, high, stripe = (table.column(c).to_numpy() for c in ("id", "copies", "low", "high", "stripe"))
            unit = _matrix(table.column("vector").combine_chunks())
            places = (unit @ _directions(unit.shape[1])[0]).astype(np.float32)
            cells = cells_of(unit, spread)
            number = (cells == table.column("cell").to_numpy().view(np.uint64)[:, None]).argmax(axis=1)
            for a, b in _pairs(first, len(ids)):
                apart = (low[a] == high[a]) | (stripe[a] != stripe[b])
                a, b = a[apart], b[apart]
                collisions = np.zeros(len(a), np.int8)
                for place in places.T:
                    collisions += np.abs(place[a] - place[b]) <= REACH * spread
                a, b = a[collisions >= count], b[collisions >= count]
                near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
                a, b = a[near], b[near]
                new = (cells[a] == cells[b]).argmax(axis=1) == number[a]
                a, b = a[new], b[new]
                links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                linked = np.flatnonzero(links)
                node, root = _forest(a, b, len(ids))
                made = [np.concatenate(x) for x in ((ids[linked], ids[node]), (ids[linked], ids[root]), (links[linked].astype(np.int64), np.zeros(len(node), np.int64)))]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in made], ["a", "b", "n"])

    return compare


def near_vector_groups(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(``id_col``, ``n_links``, ``component_id``) for every row.

    Two rows are linked when their labels are equal and the cosine of their vectors
    is at least ``threshold``, computed in double precision.  ``n_links`` counts a
    row's links, and ``component_id`` is the smallest id that links lead to.  With
    the default threshold, a pair at exactly 0.93 is missed about once in a thousand,
    at 0.95 once in 50,000; no link is below the threshold.  Rows without a label, and vectors that are
    null, empty, zero or hold a null, NaN or infinity, link with nothing, nor do
    vectors of different sizes.  Equal vectors are one from the start, and rows that
    share an id are counted each.  Ids are integers; a null id gets no component.

    Cells of many vectors are dealt in stripes of about a thousand, every two of
    which meet in one task, so a group of any size spreads over the cluster and
    only counts leave it, never pairs.
    """
    spread = sqrt(max(2 - 2 * threshold, 1e-12))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.col("id").isNotNull() & F.coalesce(finite, F.lit(False))
    rows = rows.withColumn("same", F.when(usable, F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.transform("vector", lambda x: (x + 0.0).cast("string"))), 256)))
    firsts = rows.where("same is not null").groupBy("same").agg(F.min(F.struct("id", "label", "vector")).alias("one"), F.count("*").alias("copies"))
    firsts = stored(firsts.select(F.monotonically_increasing_id().alias("key"), "same", "copies", "one.*"), "distinct-vectors")
    known = firsts.select(F.col("key").alias("id"), "label", "vector", "copies")

    label = vectors.schema[label_col].dataType.simpleString()
    cells = known.mapInArrow(_deal(spread), f"id long, label {label}, cells array<bigint>")
    cells = stored(cells.select("id", F.xxhash64("label").alias("kind"), F.explode("cells").alias("cell")), "cells")
    full = cells.groupBy("kind", "cell").agg(F.count("*").alias("n")).where("n > 1")
    stripes = F.floor(F.col("n") / STRIPE_ROWS).cast("int") + 1
    met = cells.join(full.withColumn("stripes", stripes), ["kind", "cell"]).withColumn("stripe", F.pmod(F.xxhash64("id"), "stripes").cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)))
    met = met.select("id", "kind", "cell", "stripe", F.least("stripe", "other").alias("low"), F.greatest("stripe", "other").alias("high"))
    met = met.join(known.drop("label"), "id").withColumn("size", F.size("vector"))
    met = met.repartition("kind", "cell", "low", "high").sortWithinPartitions("size", "kind", "cell", "low", "high")
    links = stored(met.mapInArrow(_compare(threshold, spread, needed_count()), LINKS), "vector-links")

    counts = links.where("n > 0").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("others"))
    near = links.where("n = 0").select("a", "b").distinct()
    groups = connected_components(near).select(F.col("node").alias("key"), "component")
    found = firsts.drop("label", "vector").join(counts, "key", "left").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = found.groupBy("component").agg(F.min("id").alias("component_id"))
    found = found.join(smallest, "component").select("same", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.select("id", "same").join(found, "same", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
