"""Histogram gradient-boosted trees in numpy, for a model small enough to ship with tasks."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier of complete trees, kept in flat arrays.

    Node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``; rows walk all trees at
    once, one level a step.  A node that did not split sends every row left.
    """

    def __init__(self, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.ridge = trees, depth, rate, bins, ridge

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        rows, columns = x.shape
        inner = (1 << self.depth) - 1
        self.feature = np.zeros((self.trees, inner), np.int64)
        self.limit = np.full((self.trees, inner), np.inf)
        self.leaf = np.zeros((self.trees, inner + 1))
        mean = np.clip(y.mean() if rows else 0.5, 1e-3, 1 - 1e-3)
        self.start = float(np.log(mean / (1 - mean)))
        if not rows:
            return self
        cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, self.bins + 1)[1:-1])) for j in range(columns)]
        binned = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], axis=1)
        score = np.full(rows, self.start)
        for t in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = chance - y, chance * (1 - chance)
            node = np.zeros(rows, np.int64)
            for level in range(self.depth):
                first, width = (1 << level) - 1, 1 << level
                self._split(t, first, width, node, binned, cuts, slope, curve)
                right = x[np.arange(rows), self.feature[t, node]] > self.limit[t, node]
                node = 2 * node + 1 + right
            leaf = node - inner
            total = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
            self.leaf[t] = -self.rate * total[0] / (total[1] + self.ridge)
            score += self.leaf[t, leaf]
        return self

    def _split(self, t, first, width, node, binned, cuts, slope, curve) -> None:
        """Choose each node's best feature and limit from histograms of all its rows."""
        best = np.full(width, 1e-6)
        place = (node - first) * self.bins
        for j, cut in enumerate(cuts):
            if not len(cut):
                continue
            at = place + binned[:, j]
            g = np.bincount(at, slope, width * self.bins).reshape(width, -1).cumsum(axis=1)
            h = np.bincount(at, curve, width * self.bins).reshape(width, -1).cumsum(axis=1)
            all_g, all_h = g[:, -1:], h[:, -1:]
            gain = (
                g**2 / (h + self.ridge) + (all_g - g) ** 2 / (all_h - h + self.ridge) - all_g**2 / (all_h + self.ridge)
            )[:, : len(cut)]
            top = gain.argmax(axis=1)
            better = np.flatnonzero(gain[np.arange(width), top] > best)
            best[better] = gain[better, top[better]]
            self.feature[t, first + better], self.limit[t, first + better] = j, cut[top[better]]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        node, tree = np.zeros((len(x), self.trees), np.int64), np.arange(self.trees)
        for _ in range(self.depth):
            value = np.take_along_axis(x, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (value > self.limit[tree, node])
        leaves = self.leaf[tree, node - self.feature.shape[1]]
        return 1 / (1 + np.exp(-(self.start + leaves.sum(axis=1))))
