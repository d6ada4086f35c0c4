"""Slow, in-memory reference implementations used to validate the distributed models."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from fitloom.models.trees.nodes import TreeSettings


def apply_robust_scaling(x_train: np.ndarray, x: np.ndarray) -> np.ndarray:
    q1, median, q3 = np.quantile(x_train, [0.25, 0.5, 0.75], axis=0)
    return (x - median) / np.where(q3 > q1, q3 - q1, 1.0)


def compute_lasso_kkt_violation(
    x: np.ndarray, residuals: np.ndarray, coefs: np.ndarray, alpha: float
) -> float:
    """Return the largest violation of the lasso KKT conditions, relative to the penalty ``alpha``."""
    neg_gradient = (x - x.mean(axis=0)).T @ residuals / len(x)
    violations = np.where(
        coefs != 0,
        np.abs(neg_gradient - alpha * np.sign(coefs)),
        np.abs(neg_gradient) - alpha,
    )
    return max(violations.max(), 0.0) / alpha


def fit_lasso_coordinate_descent(
    x: np.ndarray, y: np.ndarray, alpha: float
) -> tuple[float, np.ndarray]:
    x_centred = x - x.mean(axis=0)
    coefs = np.zeros(x.shape[1])
    residuals = y - y.mean()
    for _ in range(10_000):
        prev_coefs = coefs.copy()
        for j, column in enumerate(x_centred.T):
            rho = column @ residuals / len(x) + column.var() * coefs[j]
            new_coef = np.sign(rho) * max(abs(rho) - alpha, 0) / (column.var() or 1.0)
            residuals, coefs[j] = residuals - column * (new_coef - coefs[j]), new_coef
        if np.abs(coefs - prev_coefs).max() < 1e-13:
            break
    return y.mean() - x.mean(axis=0) @ coefs, coefs


def fit_balanced_logistic(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit class-balanced, L2-regularised multinomial logistic regression using Newton's method.

    Return one row of intercept and coefficients per class, in sorted class order.
    """
    classes, class_idx, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    design = np.column_stack([np.ones(len(x)), x])
    weights = (len(x) / (len(classes) * counts))[class_idx]
    l2_mask = np.tile(np.arange(design.shape[1]) > 0, len(classes))
    beta = np.zeros((len(classes), design.shape[1]))
    for _ in range(15):
        p = softmax(design @ beta.T)
        gradient = (
            ((p - np.eye(len(classes))[class_idx]) * weights[:, None]).T @ design
        ).ravel() + l2_mask * beta.ravel()
        hessian_blocks = [
            [
                (design.T * weights * p[:, a] * ((a == b) - p[:, b])) @ design
                for b in range(len(classes))
            ]
            for a in range(len(classes))
        ]
        beta -= (
            np.linalg.pinv(np.block(hessian_blocks) + np.diag(l2_mask), 1e-12)
            @ gradient
        ).reshape(beta.shape)
    return beta


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def compute_t_test_p_value(t: float, dof: int) -> float:
    """Compute the two-sided p-value by numerical integration, substituting t = sqrt(dof) tan(angle)."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 20_001)
    norm_constant = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(math.pi)
    return 2 * norm_constant * np.trapezoid(np.cos(angles) ** (dof - 1), angles)


def fit_reference_ols(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit OLS and return the coefficient summary and residuals.

    The summary holds each term's estimate, standard error, t-statistic and p-value, with NaN where undefined.
    """
    design = np.column_stack([np.ones(len(x)), x])
    active_terms = []
    for term in range(design.shape[1]):
        if np.linalg.matrix_rank(design[:, [*active_terms, term]], tol=1e-7) > len(
            active_terms
        ):
            active_terms.append(term)
    summary = np.full((design.shape[1], 4), np.nan)
    pseudoinverse = np.linalg.pinv(design[:, active_terms])
    summary[active_terms, 0] = pseudoinverse @ y
    residuals = y - design[:, active_terms] @ summary[active_terms, 0]
    dof = len(y) - len(active_terms)
    if residuals @ residuals >= 1e-9:
        summary[active_terms, 1] = np.sqrt(
            residuals @ residuals / dof * (pseudoinverse**2).sum(axis=1)
        )
        summary[active_terms, 2] = summary[active_terms, 0] / summary[active_terms, 1]
        summary[active_terms, 3] = [
            compute_t_test_p_value(t, dof) for t in summary[active_terms, 2]
        ]
    return summary, residuals


@dataclass
class ReferenceForest:
    predicted: np.ndarray
    oob_predicted: np.ndarray
    importances: np.ndarray


def fit_reference_forest(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, settings: TreeSettings
) -> ReferenceForest:
    """Fit a random forest and predict on ``x_test``. ``y`` has one column per output.

    Trees are grown recursively with exact split thresholds and, if enabled, exact bootstrap sampling.
    """
    rng = np.random.default_rng(7)
    x_all = np.vstack([x, x_test])
    pred_sums = np.zeros((len(x_all), y.shape[1]))
    oob_sums = np.zeros(y.shape)
    oob_counts = np.zeros(len(y))
    importances = []

    def grow_tree(train_idx: np.ndarray, predict_idx: np.ndarray, depth: int) -> None:
        tree_preds[predict_idx] = np.average(
            y[train_idx], axis=0, weights=weights[train_idx]
        )
        if (
            depth == settings.max_depth
            or len(train_idx) < 2 * settings.min_leaf
            or not np.ptp(y[train_idx], axis=0).any()
        ):
            return
        features = rng.permutation(x.shape[1])[: settings.candidates]
        order = train_idx[np.argsort(x[np.ix_(train_idx, features)], axis=0)]
        x_sorted = x[order, features]
        cum_weights = weights[order].cumsum(axis=0)
        cum_y = (y * weights[:, None])[order].cumsum(axis=0)
        n_left = cum_weights[:-1]
        n_right = cum_weights[-1] - cum_weights[:-1]
        mean_diffs = (
            cum_y[:-1] / n_left[..., None]
            - (cum_y[-1] - cum_y[:-1]) / n_right[..., None]
        )
        gain = np.where(
            x_sorted[1:] > x_sorted[:-1],
            n_left * n_right / cum_weights[-1] * (mean_diffs**2).sum(axis=2),
            -1.0,
        )
        gain[: settings.min_leaf - 1] = gain[len(train_idx) - settings.min_leaf :] = (
            -1.0
        )
        split_idx, column = np.unravel_index(gain.argmax(), gain.shape)
        if gain[split_idx, column] >= 0:
            feature_gains[features[column]] += gain[split_idx, column]
            left_mask = (
                x_all[predict_idx, features[column]]
                <= x_sorted[split_idx : split_idx + 2, column].mean()
            )
            grow_tree(order[: split_idx + 1, column], predict_idx[left_mask], depth + 1)
            grow_tree(
                order[split_idx + 1 :, column], predict_idx[~left_mask], depth + 1
            )

    for _ in range(settings.trees):
        sample_idx = (
            rng.integers(len(x), size=len(x))
            if settings.bootstrap
            else np.arange(len(x))
        )
        weights, tree_preds, feature_gains = (
            np.bincount(sample_idx, minlength=len(x)),
            np.zeros(pred_sums.shape),
            np.zeros(x.shape[1]),
        )
        grow_tree(weights.nonzero()[0], np.arange(len(x_all)), 0)
        pred_sums += tree_preds
        oob_sums += tree_preds[: len(x)] * (weights == 0)[:, None]
        oob_counts += weights == 0
        if feature_gains.any():
            importances.append(feature_gains / feature_gains.sum())
    mean_importances = (
        np.mean(importances, axis=0) if importances else np.zeros(x.shape[1])
    )
    return ReferenceForest(
        pred_sums[len(x) :] / settings.trees,
        oob_sums / np.maximum(oob_counts, 1)[:, None],
        mean_importances,
    )


def rmse(actual, predicted) -> float:
    return math.sqrt(np.mean((np.ravel(actual) - np.ravel(predicted)) ** 2))


def r2(actual, predicted) -> float:
    return 1 - rmse(actual, predicted) ** 2 / np.var(np.ravel(actual))
