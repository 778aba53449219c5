"""Gradient-boosted trees with monotonic constraints, kept as flat node arrays.

Every tree is complete: node i has the children 2i + 1 and 2i + 2. So scoring
walks all rows down all trees with one array step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature``, ``threshold`` and ``value`` have a row per tree and a column per node."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(x), len(tree)), np.int64)
        for _ in range(self.value.shape[1].bit_length() - 1):
            seen = np.take_along_axis(x, self.feature[tree, node], 1)
            node = 2 * node + 1 + (seen > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.base - self.value[tree, node].sum(1)))


def fit(x: np.ndarray, y: np.ndarray, signs: np.ndarray, n_trees: int = 60, depth: int = 3, rate: float = 0.2,
        bins: int = 64, ridge: float = 1.0) -> Trees:
    """Boosts the log loss. ``signs``: 1 where the score may only rise with a feature, -1 only fall, 0 free."""
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, j], x[:, j]) for j in range(x.shape[1])], 1)
    slots = binned + np.arange(x.shape[1]) * bins
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    out = Trees(np.zeros((n_trees, 2 ** depth - 1), np.int64), np.full((n_trees, 2 ** depth - 1), np.inf),
                np.zeros((n_trees, 2 ** (depth + 1) - 1)), base)
    margin = np.full(len(y), base)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = p - y, p * (1 - p)
        # Each node has its rows and the range its leaves may take.
        nodes = {0: (np.arange(len(y)), -np.inf, np.inf)}
        for node in range(2 ** (depth + 1) - 1):
            rows, low, high = nodes[node]
            if node >= 2 ** depth - 1:
                leaf = np.clip(-slope[rows].sum() / (curve[rows].sum() + ridge), low, high) * rate
                out.value[t, node] = leaf
                margin[rows] += leaf
                continue
            cells = slots[rows].ravel()
            sums = [np.bincount(cells, np.repeat(v[rows], x.shape[1]), x.shape[1] * bins).reshape(-1, bins)
                    for v in (slope, curve)]
            left = [s.cumsum(1)[:, :-1] for s in sums]
            right = [s.sum(1, keepdims=True) - part for s, part in zip(sums, left, strict=True)]
            best = [np.clip(-s / (c + ridge), low, high) for s, c in (left, right)]
            gain = -sum(s * w + (c + ridge) * w * w / 2 for (s, c), w in zip((left, right), best, strict=True))
            gain[(best[1] - best[0]) * signs[:, None] < 0] = -np.inf
            j, cut = np.unravel_index(np.argmax(gain), gain.shape)
            middle = (best[0][j, cut] + best[1][j, cut]) / 2
            out.feature[t, node], out.threshold[t, node] = j, edges[cut, j]
            goes_right = binned[rows, j] > cut
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
                int(signs[j]), ((low, high), (low, high)))
            nodes[2 * node + 1] = (rows[~goes_right], *bounds[0])
            nodes[2 * node + 2] = (rows[goes_right], *bounds[1])
    return out
