"""Sparse logistic regression with quadratic regularization, fitted with L-BFGS."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 500
_LBFGS_HISTORY_SIZE = 12
_TOLERANCE = 1e-9
_ENTRIES_PER_BATCH = 2**18


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray, n_rows: int) -> np.ndarray:
        product = np.zeros(n_rows)
        for start in range(0, len(self.values), _ENTRIES_PER_BATCH):
            rows, columns, values = (
                array[start : start + _ENTRIES_PER_BATCH] for array in self
            )
            product += np.bincount(rows, values * vector[columns], n_rows)
        return product

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    scales: np.ndarray,
    penalty: SparseMatrix,
) -> tuple[np.ndarray, float]:
    """Return the weights ``w`` and bias that minimize log loss plus ``(|w / scales|^2 + w @ penalty @ w) / 2``.

    A pseudo-example with label 0.5 and no features keeps the bias finite if a class is missing.
    """
    targets = np.append(labels, 0.5)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        standardized = params[1:]
        weights = params[1:] * scales
        logits = features.times(weights, len(targets)) + params[0]
        errors = sigmoid(logits) - targets
        penalty_grad = penalty.times(weights, len(weights))
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + np.sum(standardized**2 + weights * penalty_grad) / 2
        )
        weight_grad = (
            features.transposed().times(errors, len(weights)) + penalty_grad
        ) * scales + standardized
        return loss, np.append(errors.sum(), weight_grad)

    best_params = _minimize(compute_loss_and_gradient, np.zeros(len(scales) + 1))
    return best_params[1:] * scales, float(best_params[0])


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Find the minimizer of a strictly convex function with L-BFGS. ``loss_fn`` returns the loss and its gradient."""
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while -gradient @ step > _TOLERANCE * loss:
            next_loss, next_gradient = loss_fn(params + step)
            if next_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
