"""Histogram gradient-boosted trees for a bounded number of labelled rows, which may stand for many each.

Training looks at binned features only.  A fitted model is three arrays, one
row per tree in heap order, so scoring walks all rows down a level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """``feature`` and ``cut`` of every inner node, ``value`` of every leaf."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        total = np.full(len(rows), self.start)
        every, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, classes: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        bins: int = 64, least_weight: float = 2.0, counts: np.ndarray | None = None) -> BoostedTrees:
    """Boost trees on log loss; rows of the rarer class count as much as the others.

    ``counts`` tells how many rows each one stands for (one unless given).

    Without rows of both classes the model gives every row the same score:
    that of the class present, or one half.
    """
    classes = np.asarray(classes, np.float64)
    counts = np.ones(len(classes)) if counts is None else counts
    ones, inner = classes.sum(), 2 ** depth - 1
    if not 0 < ones < len(classes):
        flat = 0.0 if not len(classes) else 3.0 if ones else -3.0
        return BoostedTrees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), flat)
    weight = counts * np.where(classes > 0, 0.5 / counts[classes > 0].sum(), 0.5 / counts[classes == 0].sum()) * counts.sum()
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1], method="lower")) for c in rows.T]
    binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T)], axis=1)
    total, every, model = np.zeros(len(rows)), np.arange(len(rows)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = weight * (chance - classes), weight * np.maximum(chance * (1 - chance), 1e-6)
        feature, at, cut = np.zeros(inner, int), np.full(inner, bins), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            place = (node - first) * bins
            best = np.zeros(width)
            for f in range(rows.shape[1]):
                g, h = (np.bincount(place + binned[:, f], x, width * bins).reshape(width, bins).cumsum(axis=1)
                        for x in (slope, bend))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
                gain[(h < least_weight) | (all_h - h < least_weight)] = 0
                gain[:, len(cuts[f]):] = 0
                top = gain.argmax(axis=1)
                for n in np.flatnonzero(gain[np.arange(width), top] > best + 1e-9):
                    best[n] = gain[n, top[n]]
                    feature[first + n], at[first + n], cut[first + n] = f, top[n], cuts[f][top[n]]
            node = 2 * node + 1 + (binned[every, feature[node]] > at[node])
        leaf = node - inner
        value = -rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        total += value[leaf]
        model.append((feature, cut, value))
    return BoostedTrees(*map(np.array, zip(*model)), 0.0)
