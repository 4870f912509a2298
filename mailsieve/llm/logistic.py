"""A small logistic regression, for turning a few raw features into a probability."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Logistic:
    """Standardised features times weights, through the logistic function."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        z = self.weights[0] + ((features - self.mean) / self.scale) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 50) -> Logistic:
    """Fit by Newton steps.  With one class or no rows, every score is the smoothed share of label 1."""
    count, width = features.shape
    if len(np.unique(labels)) < 2:
        share = (labels.sum() + 1) / (count + 2)
        return Logistic(np.zeros(width), np.ones(width), np.r_[np.log(share / (1 - share)), np.zeros(width)])
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    rows = np.c_[np.ones(count), (features - mean) / scale]
    weights, penalty = np.zeros(width + 1), np.full(width + 1, ridge)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -35, 35)))
        gradient = rows.T @ (p - labels) + penalty * weights
        weights = weights - np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.diag(penalty), gradient)
    return Logistic(mean, scale, weights)
