"""Weighted MinHash signatures from darts thrown at the elements of a set."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ranklex.llm.texts import mix, text_bytes, words_of

LOW = np.uint64(12)
ONE = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array, width: int) -> np.ndarray:
    """The runs of ``width`` words of up to 4096 texts, a text of fewer words being one run.

    Sorted 64-bit keys: the text's index in the upper 12 bits, a hash of the run
    below.  A run that a text repeats has another hash each time, so the share of
    common keys is the weighted Jaccard similarity with counts as weights.
    """
    words = words_of(*text_bytes(texts), by_script=True)
    padded = np.concatenate([words.hash, np.zeros(width, np.uint64)])
    last = words.first[words.text + 1]
    at = np.arange(len(words.hash))
    hashes = np.zeros(len(at), np.uint64)
    for i in range(width):
        hashes = hashes * ONE + np.where(at + i < last, padded[i : i + len(at)], np.uint64(0))
    begins = (at + width <= last) | (at == words.first[words.text])
    owner = words.text[begins].astype(np.uint64) << np.uint64(52)
    keys = np.sort(owner | mix(hashes[begins]) >> LOW)
    fresh = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, bool)
    nth = np.arange(len(keys)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1] if len(keys) else np.empty(0, np.int64)
    again = np.flatnonzero(nth)
    repeated = mix(keys[again] << LOW ^ mix(nth[again].astype(np.uint64))) >> LOW
    keys[again] = keys[again] >> np.uint64(52) << np.uint64(52) | repeated
    return np.sort(keys) if len(again) else keys


def dart_signatures(keys: np.ndarray, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(texts with elements, their signatures): ``size`` dart hashes for each.

    Darts hit the region of every element, one unit of weight wide, at the times
    of a Poisson process that the element's hash fixes.  A text watches its own
    region just long enough for about ``size * (log(size) + 3)`` darts.  Each dart
    falls on one coordinate, which keeps its earliest dart; texts with a
    coordinate left empty watch twice as long.  Two texts agree on a coordinate
    with the probability of their weighted Jaccard similarity.
    """
    text, element = (keys >> np.uint64(52)).astype(np.int64), keys << LOW
    counts = np.bincount(text, minlength=n_texts)
    watch = size * (np.log(size) + 3) / np.maximum(counts, 1)
    signature = np.zeros((n_texts, size), np.uint64)
    todo = counts > 0
    while todo.any():
        chosen = todo[text]
        signature[todo], filled = _throw(text[chosen], element[chosen], watch, n_texts, size, todo)
        todo[np.flatnonzero(todo)[filled]] = False
        watch = watch * 2
    present = np.flatnonzero(counts)
    return present, signature[present]


def _throw(text, element, watch, n_texts, size, todo):
    times, places, darts = [], [], []
    clock = np.zeros(len(text))
    nth = 0
    while len(text):
        nth += 1
        draw = mix(element + mix(np.array([nth], np.uint64)))
        clock = clock - np.log((draw >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)
        hit = np.flatnonzero(clock < watch[text])
        text, element, clock = text[hit], element[hit], clock[hit]
        dart = mix(draw[hit] ^ ONE)
        times.append(clock)
        places.append(text * size + (dart % np.uint64(size)).astype(np.int64))
        darts.append(dart)
    times, places, darts = (np.concatenate(x) for x in (times, places, darts))
    latest_first = np.argsort(-times)
    out = np.zeros(n_texts * size, np.uint64)
    full = np.zeros(n_texts * size, bool)
    out[places[latest_first]] = darts[latest_first]
    full[places] = True
    return out.reshape(n_texts, size)[todo], full.reshape(n_texts, size)[todo].all(axis=1)


def similarity(first: np.ndarray, second: np.ndarray, n: int) -> np.ndarray:
    """Weighted Jaccard similarity of text i of ``first`` and text i of ``second``, for i below ``n``."""
    both = np.sort(np.concatenate([first, second]))
    common = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(52)).astype(np.int64), minlength=n)
    total = np.bincount((both >> np.uint64(52)).astype(np.int64), minlength=n)
    return common / np.maximum(total - common, 1)


def parities(keys: np.ndarray, n_texts: int, bits: int) -> np.ndarray:
    """For every text and each of ``bits`` cells, whether an odd number of the text's elements falls there."""
    cells = (keys >> np.uint64(52)).astype(np.int64) * bits + (keys % np.uint64(bits)).astype(np.int64)
    return (np.bincount(cells, minlength=n_texts * bits) % 2 == 1).reshape(n_texts, bits)
