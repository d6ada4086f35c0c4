"""Exact lasso solutions from a covariance matrix, using an active-set method (Osborne et al., 2000).

Coordinate descent converges slowly on nearly collinear features, such as national accounts levels.
This method solves the active set's equations directly and supports more features than rows.
"""

from __future__ import annotations

import numpy as np

from fitloom.models.errors import ConvergenceError

# Just above the rounding error of a correlation matrix. Adding it to the diagonal keeps every
# active-set submatrix nonsingular, however collinear the features are.
_ROUNDING_TOLERANCE = 1e-13
_OPTIMALITY_TOLERANCE = 1e-9
_STEPS_PER_FEATURE = 50


def lasso_path(covariance: np.ndarray, alphas: np.ndarray) -> np.ndarray:
    """Return the coefficients that minimise ``MSE / 2 + alpha * sum(abs(w))``, one row per alpha.

    ``covariance`` is the population covariance matrix of the features and the target, with the target last.
    """
    path = np.zeros((len(alphas), len(covariance) - 1))
    std = np.sqrt(np.diagonal(covariance)[:-1])
    varying = np.flatnonzero(std > 0)
    if not len(varying):
        return path
    inv_std = 1 / std[varying]
    gram = covariance[np.ix_(varying, varying)] * np.outer(
        inv_std, inv_std
    ) + _ROUNDING_TOLERANCE * np.eye(len(varying))
    target_cov = covariance[varying, -1] * inv_std
    atol = _ROUNDING_TOLERANCE * np.sqrt(covariance[-1, -1])
    alpha_max = np.abs(covariance[varying, -1]).max()

    weights = np.zeros(len(varying))
    for index in np.argsort(-alphas):
        if alphas[index] < alpha_max:
            _descend(gram, target_cov, alphas[index] * inv_std, atol, weights)
            path[index, varying] = weights * inv_std
    return path


def _descend(
    gram: np.ndarray,
    target_cov: np.ndarray,
    penalty: np.ndarray,
    atol: float,
    weights: np.ndarray,
) -> None:
    """Optimise ``weights`` in place. Every step decreases the objective."""
    kkt_bound = penalty * (1 + _OPTIMALITY_TOLERANCE) + atol
    for _ in range(_STEPS_PER_FEATURE * len(weights)):
        active = weights.nonzero()[0]
        active_gram = gram[active[:, None], active]
        solution = np.linalg.solve(
            active_gram,
            target_cov[active] - np.copysign(penalty[active], weights[active]),
        )
        if _step_active_weights(weights, active, solution - weights[active], 1.0) < 1.0:
            continue

        residual_cov = target_cov - gram @ weights
        kkt_violation = np.abs(residual_cov) - kkt_bound
        kkt_violation[active] = 0.0
        entering = kkt_violation.argmax()
        if kkt_violation[entering] <= 0:
            return
        # Move the entering weight away from zero and adjust the active weights to compensate. If the
        # feature is collinear with the active set, it replaces the first one whose weight reaches zero.
        projection = np.linalg.solve(active_gram, gram[active, entering])
        unexplained_var = max(
            gram[entering, entering] - gram[entering, active] @ projection,
            _ROUNDING_TOLERANCE,
        )
        sign = np.sign(residual_cov[entering])
        weights[entering] = sign * _step_active_weights(
            weights,
            active,
            -sign * projection,
            (abs(residual_cov[entering]) - penalty[entering]) / unexplained_var,
        )
    raise ConvergenceError(
        f"The lasso did not converge in {_STEPS_PER_FEATURE} steps per feature."
    )


def _step_active_weights(
    weights: np.ndarray, active: np.ndarray, direction: np.ndarray, max_step: float
) -> float:
    """Step along ``direction`` until an active weight reaches zero, up to ``max_step``, and return the step size."""
    current = weights[active]
    shrink_rates = -direction / current
    max_rate = shrink_rates.max(initial=0.0)
    if max_rate * max_step > 1:
        weights[active] = np.where(
            shrink_rates == max_rate, 0.0, current + direction / max_rate
        )
        return 1 / max_rate
    weights[active] = current + max_step * direction
    return max_step
