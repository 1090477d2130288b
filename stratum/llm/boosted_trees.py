"""Gradient-boosted trees for two classes, fitted and scored with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees flattened into arrays: a node's feature (-1 for a leaf), threshold, children and value."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of the positive class for each row; all rows go down a tree together."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                goes_left = x[rows, self.feature[node]] <= self.threshold[node]  # a leaf is its own child
                node = np.where(goes_left, self.left[node], self.right[node])
            total += self.value[node]
        return total


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3,
                      rate: float = 0.2, bins: int = 32, min_weight: float = 2.0) -> BoostedTrees:
    """Fit trees to labels 0 and 1 by Newton steps over binned features.

    ``monotone`` holds 1, -1 or 0 per feature: the score may only rise, only
    fall, or do either as the feature grows. A split that goes against it is not
    taken, and the middle of its two values bounds everything below.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)], 1)
    rate_of_ones = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    score = np.full(len(y), base)
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots = []

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[rows], weight[rows]
        value = float(np.clip(g.sum() / (h.sum() + 1), low, high))
        at = len(nodes)
        nodes.append([0, 0.0, at, at, rate * value])
        best = (1e-6, None)
        if level < depth:
            for f in range(x.shape[1]):
                gs = np.bincount(binned[rows, f], g, len(cuts[f]) + 1).cumsum()
                hs = np.bincount(binned[rows, f], h, len(cuts[f]) + 1).cumsum()
                gl, hl, gr, hr = gs[:-1], hs[:-1], gs[-1] - gs[:-1], hs[-1] - hs[:-1]
                vl, vr = np.clip(gl / (hl + 1), low, high), np.clip(gr / (hr + 1), low, high)
                gain = (gl * vl - (hl + 1) * vl**2 / 2 + gr * vr - (hr + 1) * vr**2 / 2
                        - g.sum() * value + (h.sum() + 1) * value**2 / 2)
                gain[(hl < min_weight) | (hr < min_weight) | (monotone[f] * (vr - vl) < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (vl[k] + vr[k]) / 2))
        if best[1]:
            f, k, middle = best[1]
            goes_left = binned[rows, f] <= k
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
                int(monotone[f]), ((low, high), (low, high)))
            left = grow(rows[goes_left], level + 1, *bounds[0])
            right = grow(rows[~goes_left], level + 1, *bounds[1])
            nodes[at][:4] = [f, cuts[f][k], left, right]
        else:
            score[rows] += rate * value
        return at

    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0, -4.0, 4.0))
    feature, threshold, left, right, value = (np.array(c) for c in zip(*nodes, strict=True))
    return BoostedTrees(np.array(roots), feature.astype(int), threshold, left.astype(int), right.astype(int), value,
                        base, depth)
