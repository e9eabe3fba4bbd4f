"""Binary logistic regression for the small classifiers that are fitted on a bounded sample."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 100
TOLERANCE = 1e-7


class Examples(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> "Examples":
        rows, columns = np.nonzero(matrix)
        return cls(matrix.shape, rows, columns, matrix[rows, columns])

    def extended(self, matrix: np.ndarray) -> "Examples":
        """Return a copy with the columns of a dense matrix appended."""
        extra = Examples.from_dense(matrix)
        return Examples(
            (self.shape[0], self.shape[1] + extra.shape[1]),
            np.concatenate([self.rows, extra.rows]),
            np.concatenate([self.columns, extra.columns + self.shape[1]]),
            np.concatenate([self.values, extra.values]),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    examples: Examples,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit weights with Newton-CG, minimising the log loss plus ``penalty / 2`` times their squared
    L2 distance from ``prior``. ``counts[i]`` is the sample weight of row ``i``."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = examples.dot(weights)
        delta = weights - prior
        log_losses = np.logaddexp(0, log_odds) - labels * log_odds
        return counts @ log_losses + penalty / 2 * delta @ delta

    weights = prior.astype(float)
    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(examples.dot(weights))
        gradient = examples.column_sums(counts * (probs - labels)) + penalty * (
            weights - prior
        )
        curvature = counts * probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda v: examples.column_sums(curvature * examples.dot(v)) + penalty * v,
            gradient,
        )
        if gradient @ step <= TOLERANCE * counts.sum():
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system with the conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(MAX_ITERATIONS):
        if (residual_norm_sq := residual @ residual) <= 1e-2 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
