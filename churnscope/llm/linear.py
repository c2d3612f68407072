"""Linear support vector machines small enough to train on the driver."""

from __future__ import annotations

import numpy as np


def train_svm(features: np.ndarray, positive: np.ndarray, strength: float = 100.0, steps: int = 150) -> np.ndarray:
    """Weights (the last one is the bias) of a squared-hinge SVM, by accelerated gradient descent.

    Both classes weigh the same, however many rows they have.
    """
    sign = np.where(positive, 1.0, -1.0)
    cost = strength / np.where(positive, positive.sum(), (~positive).sum())
    rate = 1 / (1 + 2 * 2 * strength * 2)  # rows have length 1, so this bounds the curvature
    weights = ahead = np.zeros(features.shape[1] + 1)
    for step in range(steps):
        push = 2 * cost * sign * np.maximum(0, 1 - sign * (features @ ahead[:-1] + ahead[-1]))
        moved = ahead - rate * (ahead - np.append(features.T @ push, push.sum()))
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights
