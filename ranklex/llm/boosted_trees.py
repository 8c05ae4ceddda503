"""Gradient-boosted decision trees for yes-or-no labels over a feature matrix."""

from __future__ import annotations

import numpy as np

#: Limits tried for each feature.
LIMITS = 15


class BoostedTrees:
    """``score`` returns log odds.  All trees have ``depth`` levels and are stored as arrays."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 5, rate: float = 0.25, least: float = 1.0) -> None:
        self.depth = depth
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, LIMITS + 2)[:-1], method="lower")) for column in features.T]
        tests = [(i, edge) for i, column in enumerate(edges) for edge in column.tolist()]
        passed = np.stack([features[:, i] > edge for i, edge in tests], axis=1).astype(np.float32)
        self.feature = np.zeros((trees, 2**depth - 1), np.int64)
        self.limit = np.full((trees, 2**depth - 1), np.inf)
        self.value = np.zeros((trees, 2**depth))
        total, rows, leaves = np.zeros(len(labels)), np.arange(len(labels)), 2**depth
        for tree in range(trees):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = labels - chance, chance * (1 - chance)
            place = np.zeros(len(labels), np.int64)
            for level in range(depth):
                nodes = 2**level
                (right, all_), (right_bend, all_bend) = (self._sums(x, place, nodes, passed) for x in (slope, bend))
                gain = right**2 / (right_bend + least) + (all_ - right) ** 2 / (all_bend - right_bend + least) - all_**2 / (all_bend + least)
                best = gain.argmax(axis=1)
                for node in np.flatnonzero(gain.max(axis=1) > 1e-3):
                    self.feature[tree, node + nodes - 1], self.limit[tree, node + nodes - 1] = tests[best[node]]
                node = place + nodes - 1
                place = place * 2 + (features[rows, self.feature[tree, node]] > self.limit[tree, node])
            self.value[tree] = rate * np.bincount(place, slope, leaves) / (np.bincount(place, bend, leaves) + least)
            total += self.value[tree, place]

    @staticmethod
    def _sums(amount: np.ndarray, place: np.ndarray, nodes: int, passed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each node's sum over the rows that pass each test, and over all its rows."""
        spread = np.zeros((nodes, len(amount)), np.float32)
        spread[place, np.arange(len(amount))] = amount
        return spread @ passed, spread.sum(axis=1, keepdims=True)

    def score(self, features: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            place = np.zeros(len(features), np.int64)
            for level in range(self.depth):
                node = place + 2**level - 1
                place = place * 2 + (features[rows, feature[node]] > limit[node])
            total += value[place]
        return total
