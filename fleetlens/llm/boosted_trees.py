"""Gradient-boosted decision trees for labels of 0 and 1, on histograms of binned features."""

from __future__ import annotations

import numpy as np

_BINS = 32


class BoostedTrees:
    """Complete trees of one depth, kept as arrays so that all rows descend at once."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.25):
        self.depth = depth
        self.edges = [np.unique(np.quantile(column, np.arange(1, _BINS) / _BINS)) for column in x.T]
        binned = self._binned(x)
        count = x.shape[1]
        share = min(max(float(y.mean()), 0.01), 0.99)
        self.start = np.log(share / (1 - share))
        self.features, self.borders, self.leaves = [], [], []
        raw = np.full(len(y), self.start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-raw))
            slope, bend = p - y, p * (1 - p)
            features, borders = np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, _BINS)
            node = np.zeros(len(y), np.int64)
            for level in range(depth):
                width = 2 ** level
                sums = np.empty((2, count, width, _BINS))
                for f in range(count):
                    slots = node * _BINS + binned[:, f]
                    sums[0, f] = np.bincount(slots, slope, width * _BINS).reshape(width, _BINS)
                    sums[1, f] = np.bincount(slots, bend, width * _BINS).reshape(width, _BINS)
                left = sums.cumsum(axis=3)
                right = left[..., -1:] - left
                gain = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
                gain = gain.transpose(1, 0, 2).reshape(width, -1)
                best = gain.argmax(axis=1)
                first = width - 1
                features[first:first + width], borders[first:first + width] = best // _BINS, best % _BINS
                node = node * 2 + (binned[np.arange(len(y)), features[first + node]] > borders[first + node])
            leaf = -rate * np.bincount(node, slope, 2 ** depth) / (np.bincount(node, bend, 2 ** depth) + 1)
            raw += leaf[node]
            self.features.append(features)
            self.borders.append(borders)
            self.leaves.append(leaf)

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(self.edges)]).astype(np.uint8)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        binned = self._binned(x).reshape(-1)
        row = np.arange(len(x)) * x.shape[1]
        raw = np.full(len(x), self.start)
        for features, borders, leaves in zip(self.features, self.borders, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (binned[row + features[node]] > borders[node])
            raw += leaves[node - (2 ** self.depth - 1)]
        return raw
