"""An FM-index over a sequence of symbols: phrases are found by backward search."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the compared length."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - length, 0)] = rank[length:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = fresh
        if n == 0 or fresh[-1] == n - 1:
            return order
        length *= 2


class WaveletMatrix:
    """Counts of any symbol before any position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(symbols) - int(bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        first = np.zeros_like(end)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            bit = (symbol >> level) & 1 == 1
            first = np.where(bit, zeros + ones[first], first - ones[first])
            end = np.where(bit, zeros + ones[end], end - ones[end])
        return end - first


class FMIndex:
    """Finds phrases in ``symbols`` (positive integers); every ``sample``-th position is kept for locating."""

    def __init__(self, symbols: np.ndarray, sample: int = 8) -> None:
        symbols = np.append(symbols.astype(np.int64), 0)
        order = suffix_array(symbols)
        self.last = symbols[order - 1]
        self.tree = WaveletMatrix(self.last)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.position = np.where(order % sample == 0, order, -1)

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.tree.rank(symbol, row)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, start) of every occurrence.  Row i of ``phrases`` holds lengths[i] symbols, right-aligned."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        active = np.arange(len(phrases))
        for step in range(1, phrases.shape[1] + 1):
            active = active[(lengths[active] >= step) & (low[active] < high[active])]
            symbol = phrases[active, -step]
            known = symbol < len(self.smaller) - 1
            high[active[~known]] = low[active[~known]]
            active, symbol = active[known], symbol[known]
            low[active], high[active] = self._back(symbol, low[active]), self._back(symbol, high[active])
        return self._locate(low, np.maximum(high - low, 0))

    def _locate(self, low: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        phrase = np.repeat(np.arange(len(low)), count)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
        start, steps = self.position[row], np.zeros(len(row), np.int64)
        open_ = np.flatnonzero(start < 0)
        while len(open_):
            row[open_] = self._back(self.last[row[open_]], row[open_])
            steps[open_] += 1
            start[open_] = self.position[row[open_]]
            open_ = open_[start[open_] < 0]
        return phrase, start + steps
