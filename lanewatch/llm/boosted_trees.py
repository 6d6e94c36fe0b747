"""Gradient-boosted trees for two classes, flattened into numpy arrays.

Features can be constrained to never raise (-1) or never lower (+1) the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """All trees as node arrays of shape (trees, nodes).

    Node ``k`` has children ``2k + 1`` and ``2k + 2``; a node that was not split
    sends every row left, down to a leaf with its own value.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float
    depth: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        margin = self.base + self.leaf[trees, node - (2**self.depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2,
    bins: int = 32, smooth: float = 5.0,
) -> BoostedTrees:
    """Fit on features ``x`` and classes ``y`` (0 or 1); ``signs`` constrains each feature."""
    inner, leaves = 2**depth - 1, 2**depth
    share = min(max(float(y.mean()) if len(y) else 0.5, 1e-3), 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    out = BoostedTrees(np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf),
                       np.zeros((trees, leaves)), base, depth)
    if not len(y) or y.min() == y.max():
        return out
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    code = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)], axis=1)
    margin = np.full(len(y), base)

    def value(g, h):
        return -g / (h + smooth)

    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = p - y, p * (1 - p)
        # Each open node: its rows and the range its leaves may take, so that constraints hold across splits.
        level = [(np.arange(len(y)), -np.inf, np.inf)]
        for d in range(depth):
            below = []
            for k, (rows, low, high) in enumerate(level):
                best, split = 1e-6, None
                g, h = grad[rows].sum(), hess[rows].sum()
                for f, sign in enumerate(signs):
                    gl = np.cumsum(np.bincount(code[rows, f], grad[rows], len(cuts[f]) + 1))[:-1]
                    hl = np.cumsum(np.bincount(code[rows, f], hess[rows], len(cuts[f]) + 1))[:-1]
                    left, right = np.clip(value(gl, hl), low, high), np.clip(value(g - gl, h - hl), low, high)
                    gain = -(gl * left + (hl + smooth) * left**2 / 2 + (g - gl) * right + (h - hl + smooth) * right**2 / 2)
                    gain -= g * g / (h + smooth) / 2
                    gain[(sign * (right - left) < 0) | (hl < 1) | (h - hl < 1)] = -1
                    if len(gain) and gain.max() > best:
                        c = int(gain.argmax())
                        best, split = gain[c], (f, c, sign, (left[c] + right[c]) / 2)
                if split is None:
                    below += [(rows, low, high), (rows[:0], low, high)]
                    continue
                f, c, sign, middle = split
                node = 2**d - 1 + k
                out.feature[t, node], out.threshold[t, node] = f, cuts[f][c]
                goes = code[rows, f] > c
                limits = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
                (a, b), (e, z) = limits.get(sign, ((low, high), (low, high)))
                below += [(rows[~goes], a, b), (rows[goes], e, z)]
            level = below
        for k, (rows, low, high) in enumerate(level):
            leaf = np.clip(value(grad[rows].sum(), hess[rows].sum()), low, high) * rate if len(rows) else 0.0
            out.leaf[t, k] = leaf
            margin[rows] += leaf
    return out
