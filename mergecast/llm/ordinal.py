"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector scores each row, and ordered thresholds divide the scores into grades:
P(grade > k) = sigmoid(score - threshold k). With two grades this is logistic regression.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 300
_LBFGS_HISTORY_SIZE = 12
_TOLERANCE = 1e-9
# Weak L2 regularization keeps the thresholds finite when a grade has no examples.
_THRESHOLD_PENALTY = 1e-3


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )


class OrdinalModel(NamedTuple):
    """Weights shared by all grades, and increasing thresholds that separate adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseMatrix) -> np.ndarray:
        """Return P(grade > k) for each row and threshold. Each row sums to its expected grade."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (np.ones(1), np.full(1, 1 + np.linalg.norm(grad)))
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        for _ in range(40):
            new_loss, new_grad = objective(params + direction)
            if new_loss <= loss + 1e-4 * grad @ direction:
                break
            direction = direction / 2
        if not loss - new_loss > _TOLERANCE * (1 + abs(loss)):
            break
        if direction @ (new_grad - grad) > 0:
            history.append((direction, new_grad - grad))
        params = params + direction
        loss = new_loss
        grad = new_grad
    return params


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, n_grades: int, penalty: float
) -> OrdinalModel:
    """Fit grades 0 to ``n_grades`` - 1 by maximum likelihood, with an L2 term of ``penalty`` / 2 * ||weights||^2."""
    n_weights = features.shape[1]

    def build_model(params: np.ndarray) -> OrdinalModel:
        # Thresholds are parameterized as the first threshold followed by gaps, which softplus keeps positive.
        first_threshold = params[n_weights]
        gaps = np.logaddexp(0, params[n_weights + 1 :]) + 1e-9
        return OrdinalModel(params[:n_weights], np.cumsum([first_threshold, *gaps]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        cutpoints = np.array([-np.inf, *model.thresholds, np.inf])
        scores = features.times(model.weights)
        lower = cutpoints[grades] - scores
        upper = cutpoints[grades + 1] - scores
        gap_factor = -np.expm1(-np.diff(cutpoints))[grades]
        loss = (
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
        ).sum()
        grad_lower = sigmoid(lower) + (1 / gap_factor - 1)
        grad_upper = -sigmoid(-upper) - (1 / gap_factor - 1)
        grad_weights = np.bincount(
            features.columns,
            -features.values * (grad_lower + grad_upper)[features.rows],
            n_weights,
        )
        grad_cutpoints = np.bincount(grades, grad_lower, n_grades + 1) + np.bincount(
            grades + 1, grad_upper, n_grades + 1
        )
        grad_threshold_params = grad_cutpoints[-2:0:-1].cumsum()[::-1] * np.array(
            [1, *sigmoid(params[n_weights + 1 :])]
        )
        return (
            loss + penalties @ params**2 / 2,
            np.concatenate([grad_weights, grad_threshold_params]) + penalties * params,
        )

    penalties = np.repeat([penalty, _THRESHOLD_PENALTY], [n_weights, n_grades - 1])
    return build_model(_minimize(objective, np.zeros(len(penalties))))
