"""Logistic regression on a sparse matrix of bounded size."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GRADIENT_TOLERANCE = 1e-3
MIN_STEP_SIZE = 1e-6


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        """Return the transpose."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def within(self, columns: np.ndarray) -> SparseMatrix:
        """Return a copy with all entries outside ``columns`` set to zero."""
        mask = np.isin(self.columns, columns)
        return SparseMatrix(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        """Return a copy with the columns of ``dense`` appended on the right."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseMatrix(
            np.append(self.rows, rows),
            np.append(self.columns, columns + self.shape[1]),
            np.append(self.values, dense),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    matrix: SparseMatrix, labels: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimise L2-regularised log loss on the ``train_mask`` rows, by Newton's method."""

    def compute_loss(weights: np.ndarray) -> float:
        margins = matrix.times(weights)
        return (
            train_mask @ (np.logaddexp(0, margins) - labels * margins)
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(matrix.shape[1])
    while True:
        probs = sigmoid(matrix.times(weights))
        gradient = (
            matrix.transposed().times(train_mask * (probs - labels)) + penalty * weights
        )
        if np.abs(gradient).max() < GRADIENT_TOLERANCE:
            return weights
        step = _newton_step(matrix, train_mask * probs * (1 - probs), penalty, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) >= current_loss:
            step /= 2
            if np.abs(step).max() < MIN_STEP_SIZE:
                return weights
        weights += step


def _newton_step(
    matrix: SparseMatrix, curvature: np.ndarray, penalty: float, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, to a relative residual norm of 0.1."""
    step = np.zeros_like(gradient)
    residual = -gradient
    direction = -gradient
    while (residual_norm_sq := residual @ residual) > 0.01 * (gradient @ gradient):
        hessian_product = (
            matrix.transposed().times(curvature * matrix.times(direction))
            + penalty * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
