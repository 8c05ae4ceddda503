"""Finding benchmark passages in a training corpus with an FM-index per shard of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklex.llm.fm_index import FMIndex
from ranklex.llm.texts import lists, slices, spans_of, text_bytes, words_of

#: Text under one index; a task holds about thirty times as much while it makes one.
SHARD_BYTES = 2 << 20
PHRASES_PER_BLOCK = 200_000
SPANS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("first_word", "end_word", "first_byte", "end_byte")]))


def phrases_of(items: list[tuple[str | None, str | None]], window: int) -> dict[tuple[int, ...], set[str]]:
    """Each run of ``window`` words of the items (or a shorter item whole), as word hashes, with the items that hold it."""
    words = words_of(*text_bytes(pa.array([text for _, text in items], pa.string())))
    found: dict[tuple[int, ...], set[str]] = {}
    for (item, _), first, n in zip(items, words.first.tolist(), words.per_text.tolist()):
        hashes = words.hash[first : first + n].tolist()
        for i in range(max(n - window, 0) + 1 if n else 0):
            found.setdefault(tuple(hashes[i : i + window]), set()).update([item] if item is not None else [])
    return found


class PhraseBlock:
    """Phrases ready to be looked up in many shards."""

    def __init__(self, phrases: dict[tuple[int, ...], set[str]], window: int) -> None:
        self.lengths = np.array([len(p) for p in phrases], np.int64)
        self.items = [sorted(x) for x in phrases.values()]
        self.vocabulary = np.unique(np.array([w for p in phrases for w in p], np.uint64))
        self.symbols = np.zeros((len(phrases), window), np.int64)
        for row, phrase in enumerate(phrases):
            self.symbols[row, window - len(phrase) :] = np.searchsorted(self.vocabulary, np.array(phrase, np.uint64)) + 2
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.vocabulary & np.uint64((1 << 20) - 1)] = True

    def occurrences(self, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, first word) of every occurrence within one text.

        Only runs of phrase words as long as the shortest phrase are indexed, as
        no phrase can lie elsewhere; symbol 1 stands between the runs.
        """
        none = np.empty(0, np.int64)
        if not len(self.lengths):
            return none, none
        symbol = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self.seen[hashes & np.uint64((1 << 20) - 1)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes[maybe]
        symbol[maybe[known]] = at[known] + 2
        first, end = spans_of(symbol > 0, np.flatnonzero(np.diff(text)) + 1)
        long = end - first >= self.lengths.min()
        first, length = first[long], (end - first)[long]
        if not len(first):
            return none, none
        place = np.repeat(first - np.cumsum(length + 1) + length + 1, length + 1) + np.arange((length + 1).sum())
        sequence = symbol[np.minimum(place, len(symbol) - 1)]
        sequence[np.cumsum(length + 1) - 1] = 1
        phrase, start = FMIndex(sequence).find(self.symbols, self.lengths)
        return phrase, place[start]


def _scan(block: PhraseBlock, text_col: str, names: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in slices(batches, text_col, SHARD_BYTES, 1 << 20):
            joined, offsets = text_bytes(shard.column(text_col))
            words = words_of(joined, offsets)
            phrase, start = block.occurrences(words.hash, words.text)
            change = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + block.lengths[phrase], -1)
            before = shard.column("spans")
            old = before.flatten()
            owner = np.repeat(np.arange(len(before)), np.diff(before.offsets.to_numpy()))
            for name, sign in (("first_word", 1), ("end_word", -1)):
                np.add.at(change, old.field(name).to_numpy() + words.first[owner], sign)
            first, end = spans_of(np.cumsum(change)[:-1] > 0, words.first[:-1])
            text = words.text[first]
            spans = [first - words.first[text], end - words.first[text], words.start[first] - offsets[text], words.end[end - 1] - offsets[text]]
            spans = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in spans], ["first_word", "end_word", "first_byte", "end_byte"])
            items = [set(x) for x in shard.column("items").to_pylist()]
            for t, p in np.unique(np.stack([words.text[start], phrase]), axis=1).T.tolist():
                items[t].update(block.items[p])
            made = {
                "n_words": pa.array(words.per_text, pa.int64()),
                "spans": lists(spans, text, shard.num_rows),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([made.get(n, shard.column(n) if n not in made else None) for n in names], names)

    return scan


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with the places where they repeat benchmark items.

    Adds ``n_words``, ``spans`` (merged runs of words covered by occurrences, as
    word and byte positions) and ``items`` (ids of the items that occur).  An
    item occurs where ``window`` consecutive words of it do; an item of fewer
    words must occur whole, and one without words never does.  Word comparison
    ignores ASCII case and everything between words.  Null texts have no words.
    ``docs`` must not have columns of the added names.

    The benchmark's phrases go to the executors in blocks of bounded size; the
    documents pass once for each block, so a benchmark may be of any length.
    """
    out = docs.withColumns(
        {"n_words": F.lit(0).cast("long"), "spans": F.array().cast(SPANS), "items": F.array().cast("array<string>")}
    )
    for block in _blocks(benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col)), window):
        out = out.mapInArrow(_scan(block, text_col, out.columns), out.schema)
    return out


def without_passages(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The result of ``find_benchmark_passages`` with the found passages cut out of the texts."""
    data = F.col(text_col).cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end_byte"))
    ends = F.concat(F.col("spans.first_byte"), F.array(F.octet_length(text_col).cast("long")))
    piece = lambda p: F.substring(data, (p["start"] + 1).cast("int"), (p["end"] - p["start"]).cast("int")).cast("string")
    pieces = F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), piece)
    return docs.withColumn(text_col, F.when(F.size("spans") > 0, F.array_join(pieces, "")).otherwise(F.col(text_col)))


def _blocks(items: DataFrame, window: int) -> Iterator[PhraseBlock]:
    waiting: list[tuple[str | None, str | None]] = []
    size, any_block = 0, False
    for item, text in items.toLocalIterator():
        waiting.append((item, text))
        size += len(text or "") // 4 + 1
        if size >= PHRASES_PER_BLOCK:
            yield PhraseBlock(phrases_of(waiting, window), window)
            waiting, size, any_block = [], 0, True
    if waiting or not any_block:
        yield PhraseBlock(phrases_of(waiting, window), window)
