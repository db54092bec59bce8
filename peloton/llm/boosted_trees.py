"""Gradient-boosted trees for small tables, with monotonic constraints, scored from flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees: node ``i`` leads to ``2i + 1``, or to ``2i + 2`` if the value exceeds the threshold.

    Rows of the arrays are trees.  A node that doesn't split has an infinite threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), int)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def _sums(bins: np.ndarray, values: np.ndarray, n_bins: int) -> np.ndarray:
    """Cumulative sums of ``values`` by feature and bin."""
    n_features = bins.shape[1]
    keys = (bins + np.arange(n_features) * n_bins).ravel()
    sums = np.bincount(keys, np.repeat(values, n_features), n_features * n_bins)
    return sums.reshape(n_features, n_bins).cumsum(axis=1)


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, *, trees: int = 60, depth: int = 3,
        rate: float = 0.2, n_bins: int = 64, l2: float = 1.0) -> Trees:
    """Fit to 0/1 labels ``y``.

    ``monotone`` has one entry per feature: 1 if the score may only rise with
    it, -1 if it may only fall, 0 for no constraint.  Without rows, or with one
    label only, the score is the smoothed share of label 1.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    inner = 2 ** depth - 1
    out = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), int),
                np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if len(np.unique(y)) < 2:
        return out
    edges = np.quantile(x, np.linspace(0, 1, n_bins + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(edges[:, j], x[:, j], side="left") for j in range(x.shape[1])], axis=1)
    total = np.full(len(y), out.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        nodes = {0: (np.arange(len(y)), -np.inf, np.inf)}  # rows, and the bounds that constraints put on the value
        for node in range(inner):
            rows, low, high = nodes.pop(node)
            left, right = (rows, low, high), (rows[:0], low, high)
            if len(rows) > 20:
                g, h = _sums(bins[rows], slope[rows], n_bins), _sums(bins[rows], curve[rows], n_bins)
                a, b = g / (h + l2), (g[:, -1:] - g) / (h[:, -1:] - h + l2)
                gain = a * g + b * (g[:, -1:] - g) - g[:, -1:] ** 2 / (h[:, -1:] + l2)
                gain[(b - a) * monotone[:, None] < 0] = -np.inf
                gain[:, -1] = -np.inf
                j, k = np.unravel_index(gain.argmax(), gain.shape)
                if gain[j, k] > 1e-6:
                    out.feature[t, node], out.threshold[t, node] = j, edges[k, j]
                    over = bins[rows, j] > k
                    middle = float(np.clip((a[j, k] + b[j, k]) / 2, low, high))
                    left = rows[~over], middle if monotone[j] < 0 else low, middle if monotone[j] > 0 else high
                    right = rows[over], middle if monotone[j] > 0 else low, middle if monotone[j] < 0 else high
            nodes[2 * node + 1], nodes[2 * node + 2] = left, right
        for node, (rows, low, high) in nodes.items():
            value = rate * float(np.clip(slope[rows].sum() / (curve[rows].sum() + l2), low, high))
            out.leaf[t, node - inner] = value
            total[rows] += value
    return out
