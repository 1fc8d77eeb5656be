"""Gradient-boosted regression trees for two classes, and isotonic calibration.

Models are fitted on a bounded sample and then travel to the tasks that score rows;
a fitted model holds a few kilobytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Tree:
    """A complete binary tree: node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(self.depth):
            at = 2 * at + 1 + (x[rows, self.feature[at]] > self.cut[at])
        return self.value[at]


@dataclass
class BoostedTrees:
    """Logistic boosting over histograms of at most ``bins`` quantile bins per feature."""

    trees: int = 60
    depth: int = 4
    rate: float = 0.15
    bins: int = 48
    ridge: float = 1.0
    start: float = 0.0
    fitted: list[Tree] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None) -> BoostedTrees:
        weight = np.ones(len(y)) if weight is None else weight
        mean = np.clip(np.average(y, weights=weight) if len(y) else 0.5, 1e-4, 1 - 1e-4)
        self.start, self.fitted = float(np.log(mean / (1 - mean))), []
        if len(np.unique(y)) < 2:
            return self
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[:-1])) for c in x.T]
        coded = np.stack([np.searchsorted(k, c, "left") for k, c in zip(cuts, x.T)], axis=1)
        score = np.full(len(y), self.start)
        for _ in range(self.trees):
            p = _sigmoid(score)
            tree = self._grow(coded, cuts, weight * (y - p), weight * np.maximum(p * (1 - p), 1e-6))
            self.fitted.append(tree)
            score += tree.predict(x)
        return self

    def _grow(self, coded: np.ndarray, cuts: list[np.ndarray], grad: np.ndarray, hess: np.ndarray) -> Tree:
        nodes, width = 2 ** (self.depth + 1) - 1, self.bins + 1
        feature, cut, value = np.zeros(nodes, np.int64), np.full(nodes, np.inf), np.zeros(nodes)
        at = np.zeros(len(coded), np.int64)
        for level in range(self.depth):
            first, count = 2**level - 1, 2**level
            gain = np.zeros(count)
            for f, edges in enumerate(cuts):
                cell = (at - first) * width + coded[:, f]
                g, h = (np.bincount(cell, v, count * width).reshape(count, width).cumsum(axis=1) for v in (grad, hess))
                all_g, all_h = g[:, -1:], h[:, -1:]
                split = g**2 / (h + self.ridge) + (all_g - g) ** 2 / (all_h - h + self.ridge) - all_g**2 / (all_h + self.ridge)
                split = np.where((h > 1e-3) & (all_h - h > 1e-3), split, 0)[:, : len(edges)]
                best = split.argmax(axis=1)
                better = split[np.arange(count), best] > gain + 1e-9
                own = first + np.flatnonzero(better)
                gain[better], feature[own], cut[own] = split[better, best[better]], f, edges[best[better]]
            edge = np.array([np.searchsorted(cuts[f], c) if np.isfinite(c) else width for f, c in zip(feature, cut)])
            at = 2 * at + 1 + (coded[np.arange(len(coded)), feature[at]] > edge[at])
        g, h = np.bincount(at, grad, nodes), np.bincount(at, hess, nodes)
        value[:] = self.rate * g / (h + self.ridge)
        return Tree(feature, cut, value, self.depth)

    def decision(self, x: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for each row."""
        return self.start + sum((t.predict(x) for t in self.fitted), np.zeros(len(x)))


@dataclass
class Isotonic:
    """A non-decreasing map from scores to probabilities, linear between its knots."""

    at: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(cls, score: np.ndarray, y: np.ndarray) -> Isotonic:
        """Pool adjacent violators over the sorted scores, after one pseudo-count each way."""
        blocks: list[list[float]] = []
        keys, inverse = np.unique(score, return_inverse=True)
        n, positive = np.bincount(inverse), np.bincount(inverse, y)
        for k, size, hits in zip(keys, n, positive):
            blocks.append([hits, size, k * size])
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
        if not blocks:
            return cls(np.zeros(1), np.full(1, 0.5))
        hits, size, total = np.array(blocks).T
        return cls(total / size, hits / size)

    def __call__(self, score: np.ndarray) -> np.ndarray:
        return np.interp(score, self.at, self.value)
