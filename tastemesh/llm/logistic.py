"""Logistic regression for fitting classifiers on bounded, in-memory samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-7
# Keeps the intercept finite when all labels are identical.
_INTERCEPT_PENALTY = 0.01


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        """Return a new matrix with the columns of `dense` appended."""
        rows, columns = np.nonzero(dense)
        return SparseMatrix(
            np.append(self.rows, rows),
            np.append(self.columns, self.shape[1] + columns),
            np.append(self.values, dense[rows, columns]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


Features = np.ndarray | SparseMatrix


@dataclass(frozen=True)
class LinearModel:
    """Predicts log odds as a weighted sum of features plus an intercept."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: Features) -> np.ndarray:
        return features @ self.weights + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without numerical overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: Features,
    targets: np.ndarray,
    l2_penalty: float,
    sample_weights: np.ndarray | float = 1.0,
) -> LinearModel:
    """Minimize the weighted log loss plus `l2_penalty` times half the squared norm of the weights.

    Targets must be in [0, 1]. With no training rows, the model predicts a probability of 0.5.
    """
    penalties = np.append(np.full(features.shape[1], l2_penalty), _INTERCEPT_PENALTY)
    transposed = features.transpose()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ params[:-1] + params[-1]
        losses = sample_weights * (np.logaddexp(0, log_odds) - targets * log_odds)
        errors = sample_weights * (sigmoid(log_odds) - targets)
        gradient = np.append(transposed @ errors, errors.sum()) + penalties * params
        return losses.sum() + penalties @ params**2 / 2, gradient

    solution = _minimize_lbfgs(objective, np.zeros(len(penalties)))
    return LinearModel(solution[:-1], float(solution[-1]))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
