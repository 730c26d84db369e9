"""Small logistic regression, fitted in memory on bounded samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0,
        counts: np.ndarray | None = None, steps: int = 50) -> np.ndarray:
    """Weights by damped Newton steps, the intercept last and hardly penalised.

    ``counts`` says how often each row stands. Without rows of both labels the
    weights are 0 and the intercept is the smoothed log-odds.
    """
    x = np.column_stack([features, np.ones(len(features))])
    counts = np.ones(len(labels)) if counts is None else counts
    positive, total = float(labels @ counts), float(counts.sum())
    weights = np.zeros(x.shape[1])
    weights[-1] = np.log((positive + 0.5) / (total - positive + 0.5))
    if not 0 < positive < total:
        return weights
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(counts @ (np.logaddexp(0, z) - labels * z) + penalty @ w ** 2 / 2)

    now = loss(weights)
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (counts * (labels - p)) - penalty * weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        while (then := loss(weights + step)) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        weights, gain, now = weights + step, now - then, then
        if gain < 1e-7 * abs(now):
            break
    return weights


def predict(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(features @ weights[:-1] + weights[-1])
