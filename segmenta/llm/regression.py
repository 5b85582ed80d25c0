"""Logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``x`` by Newton's method with a small ridge.

    Each row counts in proportion to ``counts``; the ridge weighs as much as if all counted 1.
    """
    w, n = np.zeros(x.shape[1]), counts / counts.mean()
    for _ in range(30):
        p = sigmoid(x @ w)
        hessian = (x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (n * (y - p)) - 0.1 * w)
    return w
