"""Gradient-boosted trees, trained on the driver and scored as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Forest:
    """All trees' nodes in flat arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray  # (nodes, 2): where to go if the value is at most the threshold, and if above
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class for each row of features."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = self.child[node, (rows[every, self.feature[node]] > self.threshold[node]).astype(np.int64)]
            total += self.value[node]
        return total


def train_forest(rows: np.ndarray, positive: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3,
                 rate: float = 0.2, ridge: float = 1.0) -> Forest:
    """Boost logistic loss over binned features.

    ``monotone`` holds -1, 0 or 1 per feature: the score never rises, may do
    anything, or never falls with it. A split that breaks this is not taken,
    and subtrees stay on their side of the split's midpoint.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)], axis=1)
    share = np.clip(positive.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(rows), base)
    feature, threshold, child, value, roots = [], [], [], [], []

    def grow(at: np.ndarray, gradient: np.ndarray, weight: np.ndarray, level: int, low: float, high: float) -> int:
        node = len(feature)
        g, h = gradient[at].sum(), weight[at].sum()
        feature.append(0), threshold.append(np.inf), child.append([node, node])
        value.append(rate * float(np.clip(g / (h + ridge), low, high)))
        best = (1e-6, None)
        for f, cuts in enumerate(edges if level else ()):
            left_g = np.cumsum(np.bincount(binned[at, f], gradient[at], len(cuts) + 1))[:-1]
            left_h = np.cumsum(np.bincount(binned[at, f], weight[at], len(cuts) + 1))[:-1]
            left = np.clip(left_g / (left_h + ridge), low, high)
            right = np.clip((g - left_g) / (h - left_h + ridge), low, high)
            gain = left_g ** 2 / (left_h + ridge) + (g - left_g) ** 2 / (h - left_h + ridge) - g ** 2 / (h + ridge)
            gain[monotone[f] * (right - left) < 0] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, (left[k] + right[k]) / 2))
        if best[1]:
            f, k, middle = best[1]
            below = binned[at, f] <= k
            ends = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
                int(monotone[f]), ((low, high), (low, high)))
            feature[node], threshold[node] = f, edges[f][k]
            child[node] = [grow(at[below], gradient, weight, level - 1, *ends[0]),
                           grow(at[~below], gradient, weight, level - 1, *ends[1])]
        else:
            score[at] += value[node]
        return node

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        roots.append(grow(np.arange(len(rows)), positive - chance, chance * (1 - chance), depth, -4.0, 4.0))
    return Forest(np.array(feature), np.array(threshold), np.array(child), np.array(value), np.array(roots), depth, base)
