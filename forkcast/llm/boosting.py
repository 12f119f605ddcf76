"""Gradient-boosted trees for small tables of labelled rows."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

_BINS = 32


@dataclass
class BoostedTrees:
    """Trees of equal depth, stored level by level: a row goes to the right of a
    node if its feature is above the node's threshold."""

    depth: int
    start: float = 0.0
    features: list[np.ndarray] = field(default_factory=list)
    thresholds: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total, index = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[index, feature[node]] > threshold[node])
            total += leaf[node - (2 ** self.depth - 1)]
        return total


def fit_boosted_trees(rows: np.ndarray, label: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
                      smoothing: float = 5.0) -> BoostedTrees:
    """Fit logistic loss by Newton steps on binned features."""
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(depth, float(np.log(share / (1 - share))))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, _BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)], 1)
    margin = np.full(len(rows), model.start)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = label - p, p * (1 - p)
        inner = 2 ** depth - 1
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            base, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            for j, cut in enumerate(edges):
                if not len(cut):
                    continue
                cell = (node - base) * _BINS + binned[:, j]
                g, h = (np.cumsum(np.bincount(cell, x, width * _BINS).reshape(width, _BINS), 1) for x in (slope, curve))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + smoothing) + (all_g - g) ** 2 / (all_h - h + smoothing)
                        - all_g ** 2 / (all_h + smoothing))[:, :len(cut)]
                at = gain.argmax(1)
                top = gain[np.arange(width), at]
                better = np.flatnonzero(top > best)
                best[better] = top[better]
                feature[base + better], threshold[base + better] = j, cut[at[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        g, h = (np.bincount(leaf, x, 2 ** depth) for x in (slope, curve))
        value = rate * g / (h + smoothing)
        margin += value[leaf]
        model.features.append(feature)
        model.thresholds.append(threshold)
        model.leaves.append(value)
    return model
