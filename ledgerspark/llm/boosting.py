"""Gradient-boosted regression trees for two classes, on features cut into a few bins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth: a feature and a cut for each inner node, a value for each leaf."""

    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves, strict=True):
            at = np.zeros(len(rows), np.int64)
            while at.size and at[0] < len(feature):
                at = 2 * at + 1 + (rows[every, feature[at]] > cut[at])
            total += leaf[at - len(feature)]
        return total


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32, ridge: float = 1.0) -> BoostedTrees:
    """Trees that each lower the logistic loss by a Newton step in their leaves."""
    shares = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(rows[:, k], shares)) for k in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(e, rows[:, k], side="left") for k, e in enumerate(edges)], axis=1)
    mean = labels.mean().clip(1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    score, inner = np.full(len(rows), start), 2**depth - 1
    found = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        feature, cut, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for k, edge in enumerate(edges):
                cell = (at - first) * bins + binned[:, k]
                g, h = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (slope, bend))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
                gain = gain[:, : len(edge)]
                if gain.size:
                    top = gain.argmax(axis=1)
                    better = np.flatnonzero(gain[np.arange(width), top] > best + 1e-9)
                    best[better] = gain[better, top[better]]
                    feature[first + better], cut[first + better] = k, edge[top[better]]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), feature[at]] > cut[at])
        leaf = at - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        score += value[leaf]
        found.append((feature, cut, value))
    return BoostedTrees(start, *(np.stack(part) for part in zip(*found, strict=True)))
