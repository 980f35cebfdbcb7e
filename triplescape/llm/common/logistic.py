"""In-memory logistic regression on a bounded number of sparse rows, with hard or soft labels."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_GRADIENT_TOLERANCE = 1e-5
_MIN_STEP_SIZE = 1e-9


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float = 1.0

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        return sigmoid(features.times(self.weights) + self.bias)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    l2_penalty: float,
    sample_weights: np.ndarray | float = 1.0,
    prior: np.ndarray | float = 0.0,
) -> LinearModel:
    """Minimize L2-regularized cross-entropy against `targets` in [0, 1] using the truncated Newton method.

    `sample_weights` is the number of examples each row represents. `l2_penalty` shrinks the weights towards `prior`.
    The bias is also regularized, so single-class input gives a finite model and empty input gives probability 0.5.
    """
    prior_params = np.append(np.broadcast_to(prior, features.shape[1]), 0.0)

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return features.times(params[:-1]) + params[-1]

    def backpropagate(
        logit_gradients: np.ndarray, penalized_params: np.ndarray
    ) -> np.ndarray:
        weighted = sample_weights * logit_gradients
        return (
            np.append(features.transposed_times(weighted), weighted.sum())
            + l2_penalty * penalized_params
        )

    def compute_loss(params: np.ndarray) -> float:
        logits = compute_logits(params)
        deviation = params - prior_params
        return (
            np.sum(sample_weights * (np.logaddexp(0, logits) - targets * logits))
            + l2_penalty * np.sum(deviation * deviation) / 2
        )

    params = prior_params.copy()
    while True:
        probabilities = sigmoid(compute_logits(params))
        gradient = backpropagate(probabilities - targets, params - prior_params)
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            break
        curvature = probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda vector: backpropagate(curvature * compute_logits(vector), vector),
            -gradient,
        )
        current_loss = compute_loss(params)
        while (
            compute_loss(params + step) >= current_loss
            and np.abs(step).max() > _MIN_STEP_SIZE
        ):
            step /= 2
        if np.abs(step).max() <= _MIN_STEP_SIZE:
            break
        params += step
    return LinearModel(params[:-1], float(params[-1]))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system, stopping when the residual norm falls to 10% of its initial value."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    squared_norm = np.sum(residual * residual)
    tolerance = squared_norm / 100
    while squared_norm > tolerance:
        product = matvec(direction)
        step_size = squared_norm / np.sum(direction * product)
        solution += step_size * direction
        residual -= step_size * product
        squared_norm, prev_squared_norm = np.sum(residual * residual), squared_norm
        direction = residual + squared_norm / prev_squared_norm * direction
    return solution
