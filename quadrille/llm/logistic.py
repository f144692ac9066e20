"""Logistic regression and score calibration on a bounded sample."""

from dataclasses import dataclass

import numpy as np

_MAX_NEWTON_STEPS = 50
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> LinearModel:
    """Minimise log loss plus an L2 penalty by Newton's method. With no training rows, the model always predicts 0.5."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design_matrix.shape[1])

    def loss(candidate: np.ndarray) -> float:
        log_odds = design_matrix @ candidate
        return (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + penalty * (candidate @ candidate) / 2
        )

    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probabilities - targets) + penalty * weights
        weighted_design = (
            design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + penalty * np.eye(len(weights)),
            gradient,
        )
        if gradient @ step < _TOLERANCE:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return LinearModel(weights[:-1], float(weights[-1]))


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit a mapping from score columns to log-odds, smoothing the targets by class count to avoid overconfidence.

    This is Platt scaling (Platt, 1999). The rows must be held out from the scoring model's training data.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    return fit_logistic(scores, targets, penalty=0.01)
