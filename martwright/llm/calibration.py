"""Probability calibration for raw scores."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: logistic regression on one or a few features (Platt, 1999)."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit to a feature matrix with one row per boolean label.

        Targets are Laplace-smoothed, so small samples give conservative probabilities and an empty sample gives 0.5.
        """
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 1e-6)
        design_matrix = np.column_stack([(features - mean) / std, np.ones(len(labels))])
        weights = np.zeros(design_matrix.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design_matrix @ weights)
            hessian = (
                design_matrix.T * probs * (1 - probs)
            ) @ design_matrix + _L2_PENALTY * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design_matrix.T @ (targets - probs) - _L2_PENALTY * weights
            )
            weights += step / max(1.0, np.abs(step).max())
        return cls(weights[:-1] / std, float(weights[-1] - weights[:-1] @ (mean / std)))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
