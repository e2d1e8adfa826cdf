"""Cumulative-link regression (McCullagh, "Regression models for ordinal data", 1980) on sparse features.

All ordinal levels share one linear score: the probability of a level above ``j`` is ``sigmoid(score - thresholds[j])``.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``height`` rows."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.height
        ).astype(float)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(level >= j)`` for each score and level ``j``, followed by a column of zeros."""
    return _sigmoid(scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]]))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective``, which returns the loss and its gradient, using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= np.dot(*history[-1]) / np.sum(history[-1][1] ** 2)
        for step, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            ) * step
        direction /= max(1.0, np.abs(direction).max())
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        has_converged = loss - trial[0] <= 1e-7 * (1 + loss)
        params, (loss, gradient) = params + direction, trial
        if has_converged:
            break
    return params


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return MAP estimates of the weights and ascending thresholds under a standard normal prior on the weights.

    ``levels`` must be 0-based, with every level present. The thresholds are parameterized as the first threshold and
    the logs of the gaps between them, which keeps them ordered.
    """
    n_thresholds = int(levels.max(initial=0))
    if n_thresholds == 0:
        return np.zeros(n_features), np.zeros(0)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features], np.cumsum(
            [params[n_features], *np.exp(params[n_features + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = features.times(weights)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = bounds[levels] - scores
        upper = bounds[levels + 1] - scores
        # Compute sigmoid(upper) - sigmoid(lower) as a product of three factors for numerical stability in the tails.
        gap_factor = -np.expm1(lower - upper)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_lower = _sigmoid(lower) + 1 / gap_factor - 1
        grad_upper = 1 - 1 / gap_factor - _sigmoid(-upper)
        grad_scores = -grad_lower - grad_upper
        grad_weights = weights + np.bincount(
            features.columns, features.values * grad_scores[features.rows], n_features
        )
        grad_bounds = np.bincount(levels, grad_lower, n_thresholds + 2) + np.bincount(
            levels + 1, grad_upper, n_thresholds + 2
        )
        grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        return loss + weights @ weights / 2, np.concatenate([grad_weights, grad_gaps])

    return unpack_params(_minimize(objective, np.zeros(n_features + n_thresholds)))
