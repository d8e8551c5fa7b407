"""Logistic regression for small models fitted on a bounded sample."""

import numpy as np

_MAX_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(logits)))


def fit_logistic_weights(features: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Find weights that minimise ``sum(log(1 + exp(-features @ w))) + l2_penalty * |w|^2 / 2``.

    Every row is treated as a positive example. Uses Newton's method with a backtracking line
    search that halves the step until the loss decreases.
    """

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -features @ weights).sum()
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        residuals = sigmoid(-features @ weights)
        hessian = (
            features.T * residuals * (1 - residuals)
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, features.T @ residuals - l2_penalty * weights)
        current_loss = compute_loss(weights)
        while (
            np.abs(step).max() > _CONVERGENCE_TOLERANCE
            and compute_loss(weights + step) > current_loss
        ):
            step /= 2
        if np.abs(step).max() <= _CONVERGENCE_TOLERANCE:
            break
        weights += step
    return weights
