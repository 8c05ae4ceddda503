"""Removing long byte strings that occur more than once in a corpus.

The suffixes of all texts are grouped by 64-bit fingerprints of parts of their
first ``window`` bytes, in several passes, and only groups of more than one suffix
go on to the next pass.  Nothing is sorted: equal strings only have to meet, and
hashes spread them evenly where leading bytes would not.  Two suffixes that stay
together to the end begin the same ``window``-byte string.

A suffix's first key, or digit, is the ``PIECE``-byte piece with the smallest hash among
those of its first ``window`` bytes.  Neighbouring suffixes mostly share that
piece, so one row stands for about 75 of them, and equal strings always pick
the same piece at the same distance.  The second digit is everything the row's
suffixes cover.  Where a piece repeats in different surroundings, a third digit
is what neighbouring suffixes share, and the last is the whole string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklex.llm.storage import stored
from ranklex.llm.texts import BASE, BYTE_CODES, lists, mix, powers, slices, spans_of, text_bytes

PIECE = 50
LOW = np.uint64(0xFFFFFFFF)
#: BASE times INVERSE is 1 modulo 2**64.
INVERSE = pow(BASE, -1, 1 << 64)
#: Rows of suffixes: the text, the piece's place, and its first and last suffix.
GROUPS = "k1 long, k2 long, place long, first long, last long, piece long, around long"
SURROUNDINGS = "piece long, around long, back long, covered binary"
SUFFIXES = "piece long, around long, number long, digit long"
#: Suffixes compared together, by what they share, before they are compared one by one.
STEP = 38


class Fingerprints:
    """64-bit fingerprints of any substrings of a byte buffer."""

    def __init__(self, joined: np.ndarray) -> None:
        codes = BYTE_CODES[joined] * powers(len(joined))[: len(joined)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
        back = np.full(len(joined) + 1, INVERSE, np.uint64)
        back[0] = 1
        self.back = np.cumprod(back, dtype=np.uint64)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def _group(window: int):
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            joined, offsets = text_bytes(part.column("text"))
            if len(joined) < window:
                continue
            prints = Fingerprints(joined)
            at = np.arange(len(joined) - PIECE + 1)
            pieces = prints.of(at, at + PIECE)
            chosen = smallest_ahead(pieces & ~LOW | at.astype(np.uint64), window - PIECE + 1) & LOW
            start = np.flatnonzero(np.arange(len(chosen)) + window <= np.repeat(offsets[1:], np.diff(offsets))[: len(chosen)])
            if not len(start):
                continue
            place = chosen[start].astype(np.int64)
            fresh = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (np.diff(start) != 1)]))
            first, last, place = start[fresh], start[np.append(fresh[1:], len(start)) - 1], place[fresh]
            around = mix(prints.of(first, last + window) + (place - first).astype(np.uint64))
            text = np.searchsorted(offsets, first, side="right") - 1
            ours = [part.column(k).take(pa.array(text)) for k in ("k1", "k2")]
            made = [place - offsets[text], first - offsets[text], last - offsets[text], pieces[place].view(np.int64), around.view(np.int64)]
            yield pa.RecordBatch.from_arrays([*ours, *[pa.array(x, pa.int64()) for x in made]], [f.split()[0] for f in GROUPS.split(", ")])

    return group


def _surround(window: int):
    """The bytes that each listed group of suffixes covers to the full depth."""

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 20):
            joined, offsets = text_bytes(part.column("text"))
            groups = part.column("groups")
            base = np.repeat(offsets[:-1], np.diff(groups.offsets.to_numpy()))
            place, first, last, piece, around = (groups.flatten().field(n) for n in ("place", "first", "last", "piece", "around"))
            starts, ends = first.to_numpy() + base, last.to_numpy() + base + window
            covered = pa.array([joined[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([piece, around, pa.array(place.to_numpy() - first.to_numpy()), covered], [f.split()[0] for f in SURROUNDINGS.split(", ")])

    return surround


def _next_digits(window: int, step: int, chosen: bool):
    """Fingerprints that tell suffixes of one piece apart.

    The suffixes of a group are taken ``step`` at a time, by their distance to the
    piece, and compared by the bytes that all suffixes at these distances share;
    with a step of 1, that is the whole string.  ``chosen`` names the distances that
    are still open, in units of ``STEP``.
    """

    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "covered"):
            joined, offsets = text_bytes(part.column("covered"))
            prints, back = Fingerprints(joined), part.column("back").to_numpy()
            least = back - (np.diff(offsets) - window)
            count = back // step - least // step + 1
            owner = np.repeat(np.arange(len(back)), count)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + (least // step)[owner]
            if chosen:
                lists_ = part.column("chosen")
                open_ = np.zeros((len(back), window // STEP + 1), bool)
                open_[np.repeat(np.arange(len(back)), np.diff(lists_.offsets.to_numpy())), lists_.flatten().to_numpy()] = True
                keep = open_[owner, number * step // STEP]
                owner, number = owner[keep], number[keep]
            piece = offsets[owner] + back[owner]
            made = [number, prints.of(piece - number * step, piece - (number + 1) * step + 1 + window).view(np.int64)]
            made = [*(part.column(n).to_numpy()[owner] for n in ("piece", "around")), *made]
            for i in range(0, len(owner), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[i : i + 100_000], pa.int64()) for x in made], [f.split()[0] for f in SUFFIXES.split(", ")])

    return digits


def _repeated(rows: DataFrame) -> DataFrame:
    """(piece, around, numbers): the rows whose digit another surrounding of the piece has too.

    The repeated digits are stored before the join, so that Spark can split the rows of a frequent one.
    """
    keys = ["piece", "number", "digit"]
    several = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return rows.join(stored(several, "repeated-digits"), keys).groupBy("piece", "around").agg(F.collect_list("number").alias("numbers"))


def _cut(window: int, text_col: str, names: list[str]):
    """Take the strings that begin at the listed suffixes out of the texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            joined, offsets = text_bytes(part.column(text_col))
            runs = part.column("_runs")
            text = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
            change = np.zeros(len(joined) + 1, np.int64)
            np.add.at(change, runs.flatten().field("first").to_numpy() + offsets[text], 1)
            np.add.at(change, runs.flatten().field("last").to_numpy() + offsets[text] + window, -1)
            first, end = spans_of(np.cumsum(change)[:-1] > 0, offsets)
            owner = np.searchsorted(offsets, first, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array(first - offsets[owner]), pa.array(end - offsets[owner])], ["first_byte", "end_byte"])
            keep = np.cumsum(change)[:-1] <= 0
            kept = [joined[a:b][keep[a:b]].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            made = {
                "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                "spans": lists(spans, owner, part.num_rows),
                "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                "kept": pa.array(kept, pa.binary()),
            }
            yield pa.RecordBatch.from_arrays([made[n] if n in made else part.column(n) for n in names], names)

    return cut


def remove_repeats(docs: DataFrame, window: int = 200, text_col: str = "text") -> DataFrame:
    """``docs`` without the bytes covered by a ``window``-byte string that also starts elsewhere.

    Adds ``n_bytes``, ``spans`` (the removed runs, as byte positions in the UTF-8
    text), ``kept`` (the remaining bytes; a cut may fall within a character) and
    ``kept_sha256``.  Occurrences may overlap and may lie in one text, but never
    cross texts, and all are judged on the input.  Repeated rows are texts of their
    own.  A null text is empty; an empty table stays empty.  ``window`` must be
    over 50, and ``docs`` must not have columns of the added names.
    """
    texts = docs.withColumns({"_k1": F.xxhash64(text_col), "_k2": F.xxhash64(F.lit(1), text_col)})
    keyed = texts.select(F.col("_k1").alias("k1"), F.col("_k2").alias("k2"), F.col(text_col).alias("text"))
    groups = stored(keyed.mapInArrow(_group(window), GROUPS), "suffix-groups")
    several = groups.groupBy("piece").agg(F.count("*").alias("_n"), (F.min("around") != F.max("around")).alias("differ")).where("_n > 1").drop("_n")
    groups = stored(groups.join(stored(several, "pieces"), "piece"), "repeated-pieces")

    ones = groups.where("differ").groupBy("piece", "around").agg(F.count("*").alias("n"), F.min(F.struct("k1", "k2", "place", "first", "last")).alias("one"))
    ones = stored(ones, "surroundings")
    wanted = ones.select("one.*", "piece", "around").groupBy("k1", "k2").agg(F.collect_list(F.struct("place", "first", "last", "piece", "around")).alias("groups"))
    covered = keyed.dropDuplicates(["k1", "k2"]).join(wanted, ["k1", "k2"]).select("text", "groups")
    covered = stored(covered.mapInArrow(_surround(window), SURROUNDINGS), "covered-strings")
    near = stored(_repeated(stored(covered.mapInArrow(_next_digits(window, STEP, False), SUFFIXES), "digits")), "open-suffixes")
    near = covered.join(near.withColumnRenamed("numbers", "chosen"), ["piece", "around"])
    equal = _repeated(stored(near.mapInArrow(_next_digits(window, 1, True), SUFFIXES), "suffixes"))

    whole = groups.where("not differ").select("k1", "k2", "first", "last")
    copied = ones.where("n > 1").select("piece", "around", F.lit(True).alias("whole"))
    edges = stored(copied.join(equal, ["piece", "around"], "full"), "equal-suffixes")
    edges = groups.where("differ").join(edges, ["piece", "around"])
    runs = F.when(F.col("whole"), F.array(F.struct("first", "last"))).otherwise(
        F.transform("numbers", lambda back: F.struct((F.col("place") - back).alias("first"), (F.col("place") - back).alias("last")))
    )
    runs = whole.unionByName(edges.select("k1", "k2", F.inline(runs))).distinct()
    runs = stored(runs.groupBy("k1", "k2").agg(F.collect_list(F.struct("first", "last")).alias("_runs")), "repeated-strings")
    out = texts.join(runs.withColumnsRenamed({"k1": "_k1", "k2": "_k2"}), ["_k1", "_k2"], "left").drop("_k1", "_k2")
    out = out.withColumn("_runs", F.coalesce("_runs", F.array().cast("array<struct<first:bigint,last:bigint>>")))
    added = "n_bytes long, spans array<struct<first_byte:bigint,end_byte:bigint>>, kept_sha256 string, kept binary"
    names = [*docs.columns, *[field.split()[0] for field in added.split(", ")]]
    schema = docs.schema
    for field in docs.sparkSession.createDataFrame([], added).schema:
        schema = schema.add(field)
    return out.mapInArrow(_cut(window, text_col, names), schema)
