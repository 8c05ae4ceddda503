"""Text columns of Arrow batches as NumPy arrays: bytes, words and word hashes.

A word is a run of ASCII letters, digits and bytes above 0x7F (every character
outside ASCII), with A-Z read as a-z.  Where ``by_script`` is set, spaces and
punctuation outside ASCII separate words too, and every character of a script
written without spaces, and every symbol, is a word.  All work is on whole byte buffers, never
row by row, in slices of bounded size; one text longer than a slice is taken
whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
WORD_BYTE = np.zeros(256, dtype=bool)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    WORD_BYTE[_first : _last + 1] = True

#: Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, Tai, Balinese, Javanese, Chinese, Japanese and Yi.
UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x2E80, 0x312F), (0x31A0, 0x31FF),
    (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAA7F), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF),
)
LETTER, SEPARATOR, ALONE, MARK = range(4)

BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): the texts end to end; text i is bytes[offsets[i]:offsets[i+1]].  Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    joined = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return joined, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose ``column`` holds at most ``limit`` bytes, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            last = min(last, first + rows)
            yield batch.slice(first, last - first)
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit of the input."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """BASE to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """The words of several texts: where each lies, its text's index and its hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    per_text: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.concatenate([[0], np.cumsum(self.per_text)])


@cache
def _kinds() -> np.ndarray:
    """What every character outside ASCII is to the words around it."""
    kinds = np.full(0x110000, LETTER, np.uint8)
    for first, last in UNSPACED:
        kinds[first : last + 1] = ALONE
    by_category = {"Z": SEPARATOR, "P": SEPARATOR, "Cc": SEPARATOR, "S": ALONE, "M": MARK, "Cf": MARK}
    for code in (*range(0x80, 0x20000), *range(0xE0000, 0xE0200)):
        name = category(chr(code))
        kind = by_category.get(name, by_category.get(name[0]))
        if kind is not None:
            kinds[code] = kind
    kinds[[0x200B, 0xFEFF]] = SEPARATOR
    return kinds


def _apply_scripts(joined: np.ndarray, inside: np.ndarray, cut: np.ndarray) -> None:
    """Take separators outside ASCII out of ``inside``, and ``cut`` around characters that are words; marks stay with theirs."""
    start = np.flatnonzero(joined >= 0xC0)
    if not len(start):
        return
    lead = joined[start].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> size)
    for i in range(1, 4):
        more = size > i
        code[more] = code[more] << 6 | joined[start[more] + i] & 0x3F
    kind, end = _kinds()[code], start + size
    for i in range(4):
        inside[(start + i)[(kind == SEPARATOR) & (size > i)]] = False
    attached = (kind == MARK) & ~cut[start]
    attached[0] = False
    attached[1:] &= start[1:] == end[:-1]
    base = np.maximum.accumulate(np.where(attached, 0, np.arange(len(start))))
    alone = kind[base] == ALONE
    cut[start[alone & ~attached]] = True
    cut[end[alone & ~np.append(attached[1:], False)]] = True


def words_of(joined: np.ndarray, offsets: np.ndarray, by_script: bool = False) -> Words:
    """All words of the texts that ``text_bytes`` returned."""
    n_texts = len(offsets) - 1
    lower = LOWER[joined]
    inside = np.zeros(len(joined) + 2, bool)
    inside[1:-1] = WORD_BYTE[lower]
    cut = np.zeros(len(joined) + 1, bool)
    cut[offsets] = True
    if by_script:
        _apply_scripts(joined, inside[1:-1], cut)
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    text = np.searchsorted(offsets, start, side="right") - 1
    length = end - start
    if len(start):
        at = np.flatnonzero(inside[1:-1])
        place = np.arange(len(at)) - np.repeat(np.cumsum(length) - length, length)
        codes = BYTE_CODES[lower[at]] * powers(int(length.max()))[place]
        hashes = mix(np.add.reduceat(codes, np.cumsum(length) - length) + length.astype(np.uint64))
    else:
        hashes = np.empty(0, np.uint64)
    return Words(start, end, text, hashes, np.bincount(text, minlength=n_texts))


def spans_of(covered: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, end) of the maximal runs of True, broken at the positions ``cut``."""
    inside = np.zeros(len(covered) + 2, bool)
    inside[1:-1] = covered
    edge = np.zeros(len(covered) + 1, bool)
    edge[cut] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | edge)), np.flatnonzero(inside[:-1] & (~inside[1:] | edge))


def lists(values: pa.Array, owner: np.ndarray, n: int) -> pa.Array:
    """One list per owner 0..n-1 of the values, which come sorted by owner."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
