"""Groups of near-duplicate texts: dart signatures, banded candidates, exact similarities."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklex.llm.components import connected_components
from ranklex.llm.darts import dart_signatures, parities, shingles, similarity
from ranklex.llm.storage import stored
from ranklex.llm.texts import lists, mix, slices

COORDINATES, BANDS, ROWS = 128, 64, 8
#: The signature coordinates that make up each band.
CHOSEN = np.stack([np.random.default_rng(band).permutation(COORDINATES)[:ROWS] for band in range(BANDS)])

#: Bits of a candidate's sketch.
SKETCH_BITS = 2048
#: Bands after which groups are merged, before further bands are looked at.
MERGE_AFTER = [4, 16, BANDS]
SKETCH = "by_darts boolean, allowed double, bits array<bigint>"


def _sign(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            present, signature = dart_signatures(shingles(part.column("text"), width), part.num_rows, COORDINATES)
            bands = np.zeros((len(present), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                bands = mix(bands * np.uint64(31) + signature[:, CHOSEN[:, i]])
            values = pa.array(bands.view(np.int64).ravel(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("same"), lists(values, np.repeat(present, BANDS), part.num_rows)], ["id", "same", "bands"]
            )

    return sign


def _sketch(width: int, threshold: float):
    share = (1 - threshold) / 2
    most_darts = SKETCH_BITS * share + 4 * (SKETCH_BITS * share * (1 - share)) ** 0.5

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", rows=64):
            keys = shingles(part.column("text"), width)
            sizes = np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=part.num_rows)
            short, long = np.flatnonzero((sizes > 0) & (sizes <= SKETCH_BITS)), sizes > SKETCH_BITS * threshold
            present, signature = dart_signatures(keys[long[(keys >> np.uint64(52)).astype(np.int64)]], part.num_rows, SKETCH_BITS)
            made = [
                (False, short, parities(keys, part.num_rows, SKETCH_BITS)[short], sizes[short] * ((1 - threshold) / (1 + threshold)) + 1e-6),
                (True, present, (signature >> np.uint64(40) & np.uint64(1)).astype(bool), np.full(len(present), most_darts / 2)),
            ]
            for by_darts, at, bits, allowed in made:
                words = pa.array(np.packbits(bits, axis=1).view(np.int64).ravel(), pa.int64())
                words = lists(words, np.repeat(np.arange(len(at)), SKETCH_BITS // 64), len(at))
                columns = [part.column("id").take(pa.array(at)), pa.array([by_darts] * len(at), pa.bool_()), pa.array(allowed, pa.float64()), words]
                yield pa.RecordBatch.from_arrays(columns, ["id", "by_darts", "allowed", "bits"])

    return sketch


def _compare(width: int, threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text_a"):
            found = similarity(shingles(part.column("text_a"), width), shingles(part.column("text_b"), width), part.num_rows)
            yield part.select(["a", "b"]).filter(pa.array(found >= threshold))

    return compare


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(``id_col``, ``group_id``) for every row: the smallest id of its group of near duplicates.

    Two texts are linked when the weighted Jaccard similarity of their runs of
    ``width`` words (counted as often as they occur) is at least ``threshold``;
    groups are chains of links.  In scripts written without spaces every character
    is a word.  A text of fewer words is one run.  Equal texts
    are one document from the start, so thousands of copies cost no more than
    one.  Null texts stay alone, texts without words match only equal texts, and
    rows sharing an id share a group.  An empty table gives an empty result.

    Candidates share one of 64 bands of 8 signature coordinates.  Two texts at
    exactly 0.8 miss each other in all bands about once in a thousand pairs, at
    0.85 once in a million; texts that only share a passage seldom meet.  Within a band's
    bucket, one document is compared with the others first.  Where several groups
    remain in a bucket, every document outside its largest group meets all
    documents of other groups, and those whose sketches allow a link are compared.
    Groups that are linked in the first bands are one group in the next ones, so
    texts that are linked in many ways are not compared in as many.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.sha2(F.col(text_col), 256).alias("same"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, same string, bands array<bigint>"
    signed = stored(rows.mapInArrow(_sign(width), schema), "signatures")
    copies = signed.where("same is not null").groupBy("same").agg(F.min("id").alias("first"))
    copies = stored(copies, "copies")
    firsts = signed.join(copies, "same").where("id = first")
    buckets = firsts.select("id", F.posexplode("bands").alias("nth", "band")).distinct()
    crowded = buckets.groupBy("band").agg(F.count("*").alias("_n"), F.min("id").alias("lead")).where("_n > 1")
    buckets = stored(buckets.join(crowded.select("band", "lead"), "band"), "buckets")

    members = stored(buckets.select("id").distinct(), "candidates")
    texts = stored(rows.join(members, "id", "left_semi").select("id", "text"), "candidate-texts")
    links = signed.join(copies, "same").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    links = stored(links, "links")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
        pairs = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        pairs = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_compare(width, threshold), links.schema)

    star = buckets.select(F.col("lead").alias("a"), F.col("id").alias("b"))
    groups = stored(connected_components(stored(verified(star), "links")), "groups")
    open_ = _open_buckets(buckets, groups).select("id").distinct()
    sketched = texts.join(open_, "id", "left_semi").mapInArrow(_sketch(width, threshold), f"id {texts.schema['id'].dataType.simpleString()}, {SKETCH}")
    sketched = stored(sketched, "sketches")
    for first, end in zip([0, *MERGE_AFTER], MERGE_AFTER):
        some = buckets.where((F.col("nth") >= first) & (F.col("nth") < end))
        found = stored(verified(_across_groups(some, groups, sketched)), "links")
        if not found.isEmpty():
            groups = stored(connected_components(found.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))), "groups")
    groups = connected_components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    out = signed.select("id").join(groups, F.col("id") == F.col("node"), "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("component", "id").alias("group_id"))


def _open_buckets(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """(band, id, group, main) of the buckets that hold several groups; ``main`` is the largest of them."""
    placed = buckets.join(groups, F.col("id") == F.col("node"), "left").select("band", "id", F.coalesce("component", "id").alias("group"))
    sizes = placed.groupBy("band", "group").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max(F.struct("n", "group"))["group"].alias("main"), F.count("*").alias("_groups"))
    return placed.join(main.where("_groups > 1").drop("_groups"), "band")


def _across_groups(buckets: DataFrame, groups: DataFrame, sketched: DataFrame) -> DataFrame:
    """(a, b): candidates of one bucket that lie in different groups and whose sketches allow a link.

    The sketch of a text of up to 2048 runs of words says for each of 2048 cells whether an odd
    number of runs falls there.  Each run in which two texts differ changes one cell, so texts
    that differ in more cells than a link allows are surely not linked.  Longer texts have one bit
    of each of 2048 darts instead, which turn away a pair at the threshold once in 30,000.  Texts
    near that length have both sketches, so no link lies between the two kinds.
    """
    open_ = stored(_open_buckets(buckets, groups).join(sketched, "id"), "open-buckets")
    rest = open_.where("group <> main").select("band", "by_darts", *[F.col(c).alias(f"{c}_a") for c in ("id", "group", "allowed", "bits")])
    differ = sum((F.bit_count(F.get("bits_a", F.lit(i)).bitwiseXOR(F.get("bits", F.lit(i)))) for i in range(SKETCH_BITS // 64)), F.lit(0))
    alike = (F.col("group_a") != F.col("group")) & (differ <= F.col("allowed_a") + F.col("allowed"))
    return rest.join(open_.drop("main"), ["band", "by_darts"]).where(alike).select(F.col("id_a").alias("a"), F.col("id").alias("b"))
