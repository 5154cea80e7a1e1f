"""Linear models for two classes, fitted on small dense samples."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_linear(x: np.ndarray, y: np.ndarray, loss: str, l2: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights of a linear model of ``y`` (booleans), the last one for a constant input.

    ``loss`` is ``hinge`` (squared hinge, a support vector machine) or ``logistic``. Both classes
    weigh the same. Accelerated gradient descent, with a step that the inputs' scale allows.
    """
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float32)
    sign = np.where(y, 1, -1).astype(np.float32)
    share = np.where(y, 0.5 / max(y.sum(), 1), 0.5 / max((~y).sum(), 1)).astype(np.float32)
    direction = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # power iteration: the largest curvature
        direction = x.T @ (share * (x @ direction))
        curve = float(np.linalg.norm(direction))
        direction /= max(curve, 1e-12)
    step = 1 / ((2 if loss == "hinge" else 0.25) * curve * 1.05 + l2)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        margin = sign * (x @ ahead)
        pull = 2 * np.maximum(0, 1 - margin) if loss == "hinge" else sigmoid(-margin)
        gradient = l2 * ahead - x.T @ (share * sign * pull.astype(np.float32))
        new = ahead - step * gradient
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights


def margins(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]
