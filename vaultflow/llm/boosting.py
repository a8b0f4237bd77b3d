"""Histogram gradient-boosted trees for a bounded training table, in numpy.

Features are binned once; each level of a tree is grown from per-bin sums of gradients.  A
fitted model is a few flat arrays, and scoring walks all rows of a batch through a tree at
the same time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature``, ``threshold`` and ``value`` have a row per tree and a column per node of a
    complete binary tree: node ``i`` has the children ``2i + 1`` and ``2i + 2``, and rows go
    left where the feature is at most the threshold."""

    base: float
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, smoothing: float = 5.0) -> Trees:
    """Fit logistic loss.  Without rows or with one class only, the score is constant."""
    n, width = x.shape
    share = (y.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    if n == 0 or y.min() == y.max():
        trees = 0
    nodes = 2 ** (depth + 1) - 1
    feature = np.zeros((trees, nodes), np.int64)
    threshold = np.full((trees, nodes), np.inf)
    value = np.zeros((trees, nodes))
    if not trees:
        return Trees(base, depth, feature, threshold, value)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    raw = np.full(n, base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-raw))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-9)
            for f in range(width):
                cell = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(cell, v, count * bins).reshape(count, bins).cumsum(1)
                        for v in (gradient, weight))
                gain = (g ** 2 / (h + smoothing) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smoothing)
                        - g[:, -1:] ** 2 / (h[:, -1:] + smoothing))[:, :len(cuts[f])]
                if gain.shape[1] == 0:
                    continue
                at = gain.argmax(1)
                for k in np.flatnonzero(gain[np.arange(count), at] > best):
                    best[k] = gain[k, at[k]]
                    feature[tree, first + k], threshold[tree, first + k] = f, cuts[f][at[k]]
            node = 2 * node + 1 + (x[np.arange(n), feature[tree, node]] > threshold[tree, node])
        g, h = np.bincount(node, gradient, nodes), np.bincount(node, weight, nodes)
        value[tree] = rate * g / (h + smoothing)
        raw += value[tree, node]
    return Trees(base, depth, feature, threshold, value)
