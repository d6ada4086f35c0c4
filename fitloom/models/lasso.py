"""Robust-scaled lasso tuned with expanding-window cross-validation, pooled or per series.

A linear fit and its error depend on the data only through its moments. These are computed for each
time block in one pass and reused to fit and score every fold and penalty, so hundreds of fits need
only a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.sql import literal, quote
from fitloom.models.lasso_path import lasso_path
from fitloom.models.linear import LinearModel, Term
from fitloom.models.per_group import GroupModels, fit_per_group
from fitloom.operators.columns import with_columns, drop_incomplete
from fitloom.operators.moments import Moments, moment_table
from fitloom.operators.scaling import fit_robust_scaler
from fitloom.operators.series import SeriesSpec
from fitloom.operators.splits import period_folds, count_rows_by_period
from fitloom.runtime import CHUNK_ROWS, run_concurrently, create_parameter_table


def penalty_grid(
    min_exp: float = -4, max_exp: float = 1, count: int = 80
) -> np.ndarray:
    """Return ``count`` log-spaced penalties, ascending from 10**min_exp to 10**max_exp."""
    return 10.0 ** np.linspace(min_exp, max_exp, count)


@dataclass(frozen=True)
class TuningResult:
    """Validation ``errors`` per fold and penalty, and the best model refitted on all rows."""

    alphas: np.ndarray
    errors: np.ndarray
    block_rows: np.ndarray
    alpha: float
    intercept: float
    coefficients: np.ndarray
    center: np.ndarray
    spread: np.ndarray

    def model(self, features: Sequence[str]) -> LinearModel:
        """Return the refitted best model, which includes the feature scaling."""
        terms = map(
            Term,
            features,
            self.coefficients.tolist(),
            self.center.tolist(),
            self.spread.tolist(),
        )
        return LinearModel(self.intercept, tuple(terms), self.alpha)


def _tune(
    blocks: Moments, center: np.ndarray, spread: np.ndarray, alphas: np.ndarray
) -> TuningResult:
    """Validate on each time block after the first, training on all earlier ones, then refit with the best alpha."""
    scales = np.append(spread, 1.0)
    # A feature whose variance overflows cannot be fitted, so its coefficient is 0.
    is_finite = np.isfinite(np.diagonal(blocks.pooled()[2]) / scales**2)

    def get_scaled_moments(block_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        _, mean, covariance = blocks.take(block_slice).pooled()
        mean = (mean - np.append(center, 0.0)) / scales
        covariance = covariance / np.outer(scales, scales)
        return np.where(is_finite, mean, 0.0), np.where(
            np.outer(is_finite, is_finite), covariance, 0.0
        )

    errors = []
    for test_block in range(1, len(blocks.rows)):
        mean, covariance = get_scaled_moments(slice(test_block))
        test_mean, test_covariance = get_scaled_moments(
            slice(test_block, test_block + 1)
        )
        residual_weights = np.column_stack(
            [-lasso_path(covariance, alphas), np.ones(len(alphas))]
        )
        residual_variance = np.maximum(
            ((residual_weights @ test_covariance) * residual_weights).sum(axis=1), 0.0
        )
        errors.append(residual_variance + (residual_weights @ (test_mean - mean)) ** 2)

    mean_error = np.mean(errors, axis=0)
    alpha = alphas[mean_error == mean_error.min()].max()
    mean, covariance = get_scaled_moments(slice(None))
    coefficients = lasso_path(covariance, np.array([alpha]))[0]
    intercept = float(mean[-1] - mean[:-1] @ coefficients)
    block_rows = blocks.rows.ravel().astype(int)
    return TuningResult(
        alphas,
        np.array(errors),
        block_rows,
        float(alpha),
        intercept,
        coefficients,
        center,
        spread,
    )


def tune_lasso(
    train_df: DataFrame,
    features: Sequence[str],
    target: str,
    period: str,
    alphas: np.ndarray | None = None,
    folds: int = 5,
) -> TuningResult | None:
    """Tune a pooled lasso on the complete rows of a materialized table.

    Features are scaled once, before splitting into folds. Returns None if there are too few calendar periods.
    """
    spark = train_df.sparkSession
    train_df = drop_incomplete(train_df, [period, target, *features])
    period_counts = count_rows_by_period(train_df, period)
    test_folds = period_folds(period_counts, folds)
    if not test_folds:
        return None
    blocks_df = with_columns(
        train_df,
        _block=" + ".join(
            f"int({quote(period)} >= {fold.first})" for fold in test_folds
        ),
    )
    is_short = sum(period_counts.values()) <= CHUNK_ROWS.of(spark)
    scaler_params, blocks = run_concurrently(
        spark,
        lambda: {
            row.feature: row[1:]
            for row in fit_robust_scaler(train_df, features, short=is_short).collect()
        },
        lambda: moment_table(blocks_df, [*features, target], ["_block"])
        .toArrow()
        .sort_by("_block"),
    )
    center, spread = np.array([scaler_params[feature] for feature in features]).T
    alphas = penalty_grid() if alphas is None else alphas
    return _tune(Moments.from_arrow(blocks, len(features) + 1), center, spread, alphas)


def search_table(spark: SparkSession, tuning: TuningResult | None) -> DataFrame:
    """Return one row per fold and penalty, with its ``mse`` and the penalty's ``mean_mse`` across folds."""
    rows = []
    if tuning:
        train_rows = tuning.block_rows.cumsum()
        mean_error = tuning.errors.mean(axis=0)
        rows = [
            (
                fold,
                j,
                tuning.alphas[j],
                train_rows[fold],
                tuning.block_rows[fold + 1],
                error,
                mean_error[j],
            )
            for (fold, j), error in np.ndenumerate(tuning.errors)
        ]
    schema = "fold int, alpha_index int, alpha double, train_rows long, test_rows long, mse double, mean_mse double"
    return create_parameter_table(spark, rows, schema)


def _tune_series(
    features: np.ndarray,
    target: np.ndarray,
    is_train: np.ndarray,
    alphas: np.ndarray,
    folds: int,
) -> dict[str, Any] | None:
    train_data = np.column_stack([features, target])[is_train]
    train_data = train_data[np.isfinite(train_data).all(axis=1)]
    test_folds = period_folds(range(len(train_data)), folds)
    if not test_folds:
        return None
    q1, center, q3 = np.quantile(train_data[:, :-1], [0.25, 0.5, 0.75], axis=0)
    spread = np.where(q3 == q1, 1.0, q3 - q1)
    tuning = _tune(
        Moments.of_complete(train_data, [0, *(fold.first for fold in test_folds)]),
        center,
        spread,
        alphas,
    )
    return {
        "predicted": tuning.intercept
        + ((features - center) / spread) @ tuning.coefficients,
        "alpha": tuning.alpha,
        "coefficient": np.append(tuning.intercept, tuning.coefficients),
        "center": np.append(0.0, center),
        "spread": np.append(1.0, spread),
    }


def tune_lasso_per_series(
    df: DataFrame,
    series: SeriesSpec,
    features: Sequence[str],
    target: str,
    alphas: np.ndarray | None = None,
    folds: int = 5,
) -> GroupModels:
    """Tune a separate lasso, with its own ``alpha``, for each series with more training rows than folds."""
    fit_fn = partial(
        _tune_series, alphas=penalty_grid() if alphas is None else alphas, folds=folds
    )
    model_ddl = "alpha double, coefficient array<double>, center array<double>, spread array<double>"
    return fit_per_group(df, series, features, target, fit_fn, model_ddl)


def series_terms(models: GroupModels, features: Sequence[str]) -> DataFrame:
    """Explode the ``tune_lasso_per_series`` models into one row per series and term, including the intercept."""
    models_df = with_columns(models.table, term=literal(["intercept", *features]))
    terms_expr = "inline(arrays_zip(term, coefficient, center, spread))"
    return models_df.selectExpr(*map(quote, models.series.keys), terms_expr, "alpha")
