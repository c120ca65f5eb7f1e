"""Logistic regression on hashed sparse features, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(z: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def train(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    size: int,
    epochs: int = 4,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.0,
    l2: float = 1e-3,
    seed: int = 7,
) -> np.ndarray:
    """Weights of ``size`` features, the last being the constant.

    A row is (feature numbers without repeats, values); a target is a
    probability from 0 to 1. Every update touches only the row's features.
    """
    z, n = np.zeros(size), np.zeros(size)
    order = np.random.default_rng(seed)

    def weights(i: np.ndarray) -> np.ndarray:
        zi = z[i]
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            i, x = rows[k]
            w = weights(i)
            g = (sigmoid(w @ x) - targets[k]) * x
            root = np.sqrt(n[i])
            n[i] += g * g
            z[i] += g - (np.sqrt(n[i]) - root) / alpha * w
    return weights(np.arange(size))
