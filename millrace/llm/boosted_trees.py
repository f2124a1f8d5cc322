"""Gradient-boosted trees with monotonic constraints, kept as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """All trees' nodes in one set of arrays. A row goes left where its feature
    is at most the threshold; leaves lead to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of every row of features."""
        total = np.full(len(rows), self.base)
        line = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                goes_left = rows[line, self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
            total += self.value[node]
        return total


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, signs: list[int], trees: int = 60, depth: int = 4,
    rate: float = 0.2, bins: int = 64, least: float = 5.0, ridge: float = 1.0,
) -> Trees:
    """Fit log-odds of label 1 by Newton boosting on binned features.

    ``signs`` holds 1 for features that may only raise the score, -1 for those
    that may only lower it and 0 for free ones. A constrained split keeps its two
    sides in order and passes the middle on as a bound to all nodes below.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)], axis=1)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(rows), base)
    nodes: list[list[float]] = []
    roots = []

    def leaf(gradient: float, weight: float, low: float, high: float) -> float:
        return float(np.clip(-gradient / (weight + ridge), low, high))

    def gain(gradient: np.ndarray, weight: np.ndarray, value: np.ndarray) -> np.ndarray:
        return -(gradient * value + 0.5 * (weight + ridge) * value**2)

    def grow(own: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradients[own], weights[own]
        total_g, total_h = g.sum(), h.sum()
        value, place = leaf(total_g, total_h, low, high), len(nodes)
        nodes.append([0, np.inf, place, place, rate * value])
        margin[own] += rate * value
        best = (1e-6, None)
        if level < depth and len(own):
            parent = gain(total_g, total_h, np.float64(value))
            for f, sign in enumerate(signs):
                if not len(cuts[f]):
                    continue
                left_g = np.cumsum(np.bincount(binned[own, f], g, bins + 1))[: len(cuts[f])]
                left_h = np.cumsum(np.bincount(binned[own, f], h, bins + 1))[: len(cuts[f])]
                right_g, right_h = total_g - left_g, total_h - left_h
                left_v = np.clip(-left_g / (left_h + ridge), low, high)
                right_v = np.clip(-right_g / (right_h + ridge), low, high)
                better = gain(left_g, left_h, left_v) + gain(right_g, right_h, right_v) - parent
                allowed = (left_h >= least) & (right_h >= least) & (sign * (right_v - left_v) >= 0)
                better = np.where(allowed, better, -np.inf)
                cut = int(better.argmax())
                if better[cut] > best[0]:
                    best = (float(better[cut]), (f, cut, float(left_v[cut]), float(right_v[cut])))
        if best[1]:
            f, cut, left_v, right_v = best[1]
            middle, goes_left = (left_v + right_v) / 2, binned[own, f] <= cut
            bounds = {0: (low, high, low, high), 1: (low, middle, middle, high), -1: (middle, high, low, middle)}[signs[f]]
            margin[own] -= rate * value
            left = grow(own[goes_left], level + 1, *bounds[:2])
            right = grow(own[~goes_left], level + 1, *bounds[2:])
            nodes[place] = [f, cuts[f][cut], left, right, 0.0]
        return place

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        gradients, weights = chance - labels, chance * (1 - chance)
        roots.append(grow(np.arange(len(rows)), 0, -5.0, 5.0))
    flat = np.array(nodes).T if nodes else np.zeros((5, 0))
    return Trees(np.array(roots), flat[0].astype(int), flat[1], flat[2].astype(int), flat[3].astype(int), flat[4], depth, base)
