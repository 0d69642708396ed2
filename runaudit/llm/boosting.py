"""Gradient-boosted trees over small whole-number features, for two classes."""

from __future__ import annotations

import numpy as np

DEPTH, ROUNDS, RATE = 3, 40, 0.3
#: Added to each leaf's curvature, so that few rows decide little.
SMOOTH = 1.0


class Boosted:
    """Complete trees of depth DEPTH fitted to the logistic loss. Features are numbers from 0 to 63."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        score = np.full(len(x), self.start)
        for _ in range(ROUNDS):
            p = 1 / (1 + np.exp(-score))
            self.trees.append(self.grow(x, p - y, p * (1 - p)))
            score += self.value(x, self.trees[-1])

    @staticmethod
    def grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A tree: the feature and highest left value of each inner node, and the leaves' values."""
        feature, cut = np.zeros(2**DEPTH - 1, int), np.full(2**DEPTH - 1, 63)
        node = np.zeros(len(x), int)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f in range(x.shape[1]):
                cell = (node - first) * 64 + x[:, f]
                g, h = (np.bincount(cell, v, width * 64).reshape(width, 64).cumsum(axis=1) for v in (slope, curve))
                whole = g[:, -1:] ** 2 / (h[:, -1:] + SMOOTH)
                gain = g**2 / (h + SMOOTH) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + SMOOTH) - whole
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[np.arange(width), at][better]
                feature[first : first + width][better], cut[first : first + width][better] = f, at[better]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        leaf = node - (2**DEPTH - 1)
        g, h = (np.bincount(leaf, v, 2**DEPTH) for v in (slope, curve))
        return feature, cut, -RATE * g / (h + SMOOTH)

    @staticmethod
    def value(x: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        feature, cut, leaves = tree
        node = np.zeros(len(x), int)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        return leaves[node - (2**DEPTH - 1)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        return 1 / (1 + np.exp(-self.start - sum(self.value(x, t) for t in self.trees)))
