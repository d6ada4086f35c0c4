"""Cumulative-link ordinal regression on sparse binary features.

With one score ``s = x . w`` per row and increasing thresholds ``t``, ``P(grade > k) = sigmoid(s - t[k])``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 2_000
_LBFGS_HISTORY_SIZE = 20


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -x))


def fit_cumulative_logit(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    ranks: np.ndarray,
    counts: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with the L2 penalty ``penalty / 2 * ||w||^2``.

    Row ``row_indices[i]`` has feature ``feature_indices[i]``. ``counts`` holds each row's frequency
    weight and ``ranks`` the zero-based rank of its grade. Every rank up to the highest must occur.
    """
    n_grades = int(ranks.max()) + 1
    grade_counts = np.bincount(ranks, counts)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Store the gaps between thresholds in log space so the thresholds stay ordered after any step.
        gaps = np.exp(params[n_features + 1 :])
        return params[:n_features], params[n_features] + np.r_[0.0, gaps.cumsum()], gaps

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack(params)
        scores = np.bincount(row_indices, weights[feature_indices], len(ranks))
        bounds = np.r_[-np.inf, thresholds, np.inf]
        logit_below = bounds[ranks] - scores
        logit_above = scores - bounds[ranks + 1]
        # A grade's probability factors into sigmoid(-logit_below) * sigmoid(-logit_above) * (1 - exp(-gap)).
        gap_factors = -np.expm1(-gaps)
        loss = counts @ (
            np.logaddexp(0.0, logit_below) + np.logaddexp(0.0, logit_above)
        ) - grade_counts[1:-1] @ np.log(gap_factors)
        grad_below = counts * sigmoid(logit_below)
        grad_above = counts * sigmoid(logit_above)
        grad_thresholds = (
            np.bincount(ranks, grad_below, n_grades)[1:]
            - np.bincount(ranks, grad_above, n_grades)[:-1]
        )
        grad_suffix_sums = grad_thresholds[::-1].cumsum()[::-1]
        grad_log_gaps = gaps * (
            grad_suffix_sums[1:] - grade_counts[1:-1] * np.exp(-gaps) / gap_factors
        )
        grad_weights = (
            np.bincount(
                feature_indices, (grad_above - grad_below)[row_indices], n_features
            )
            + penalty * weights
        )
        return (
            loss + penalty / 2 * weights @ weights,
            np.r_[grad_weights, grad_suffix_sums[0], grad_log_gaps],
        )

    cumulative_probs = grade_counts.cumsum()[:-1] / grade_counts.sum()
    log_odds = np.log(cumulative_probs / (1 - cumulative_probs))
    return unpack(
        _minimise(
            objective,
            np.r_[np.zeros(n_features), log_odds[0], np.log(np.diff(log_odds))],
        )
    )[:2]


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() <= 1e-6 * max(loss, 1.0):
            return params
        direction = _search_direction(gradient, history)
        step = direction / max(1.0, np.abs(direction).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    raise RuntimeError(
        f"The ordinal model did not converge in {_MAX_ITERATIONS} steps."
    )


def _search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
