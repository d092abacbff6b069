"""Turning a classifier's raw values into probabilities."""

from __future__ import annotations

import numpy as np


def logistic_fit(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept by which ``1 / (1 + exp(-(slope * value + intercept)))`` fits labels of 0 and 1.

    Labels are drawn in slightly, so that perfectly separated values keep a finite
    slope.  Without values or with one label only, the fit is flat at that share.
    """
    positive = float(labels.sum())
    negative = len(labels) - positive
    if not positive or not negative:
        return 0.0, float(np.log((positive + 1) / (negative + 1)))
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    middle, spread = values.mean(), max(values.std(), 1e-12)
    x = np.stack([(values - middle) / spread, np.ones(len(values))])
    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(weights @ x, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)) @ x.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x @ (target - p))
        weights = weights + step * min(1.0, 5 / np.abs(step).max())
    return float(weights[0] / spread), float(weights[1] - weights[0] * middle / spread)


def probability(values: np.ndarray, slope: float, intercept: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * values + intercept, -500, 500)))
