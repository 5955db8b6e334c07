"""Logistic regression on small training matrices, for the classifiers of this package."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, safe for large arguments."""
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1e-4, steps: int = 300, rate: float = 0.05
) -> np.ndarray:
    """Weights of one binary classifier per column of ``y``, the intercepts in the last row.

    Minimises the weighted log loss with a quadratic penalty by gradient steps of adaptive size.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float32)
    y = y.reshape(len(x), -1).astype(np.float32)
    weight = np.ones(len(x)) if weight is None else weight
    share = (weight / weight.sum()).astype(np.float32)[:, None]
    w = np.zeros((x.shape[1], y.shape[1]), np.float32)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        slope = x.T @ (share * (sigmoid(x @ w) - y)) + penalty * w
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w
