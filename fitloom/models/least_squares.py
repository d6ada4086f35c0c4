"""Ordinary least squares with significance tests, for a whole table or per group.

A single aggregation computes every group's covariances, so a fit shuffles only a few values per
group, regardless of group size. The normal equations are then solved in batches with the sweep
operator (Goodnight, 1979), which processes terms in order and can therefore skip collinear ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fitloom.functions.distributions import (
    f_upper_tail,
    zero_small_p_value,
    student_two_sided,
)
from fitloom.functions.numbers import finite
from fitloom.functions.sql import literal, quote
from fitloom.models.linear import LinearModel, Term
from fitloom.operators.arrays import to_matrix, to_vectors
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.runtime import materialize

# A predictor is collinear if earlier terms leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10
# A fit with a residual sum of squares below this is treated as perfect and has no significance tests.
_PERFECT_FIT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LeastSquares:
    """Lazily evaluated fits, with one row in ``table`` for each group that has complete rows."""

    table: DataFrame
    keys: tuple[str, ...]
    predictors: tuple[str, ...]

    def computed(self) -> LeastSquares:
        """Return a materialized copy, so that multiple reports scan the input only once."""
        return replace(self, table=materialize(self.table))

    def coefficients(self) -> DataFrame:
        """Return ``n``, ``estimate``, ``std_error``, ``t_value`` and ``p_value`` per ``term``, intercept first.

        A term that is collinear with earlier ones is not fitted and has null statistics.
        """
        terms_df = with_columns(
            self.table, term=literal(["intercept", *self.predictors])
        ).selectExpr(
            *map(quote, self.keys),
            "n",
            "rss",
            "df_residual",
            "inline(arrays_zip(term, estimate, factor))",
        )
        terms_df = with_columns(
            terms_df,
            estimate="if(factor > 0, estimate, NULL)",
            std_error=f"if(factor > 0 AND rss >= {_PERFECT_FIT_TOLERANCE}D, sqrt(try_divide(rss, df_residual) * factor), NULL)",
        )
        terms_df = with_columns(terms_df, t_value="try_divide(estimate, std_error)")
        terms_df = with_columns(
            terms_df, tail=student_two_sided("t_value", "df_residual")
        )
        return project(
            terms_df,
            *self.keys,
            "term",
            "n",
            "estimate",
            "std_error",
            "t_value",
            p_value=zero_small_p_value("tail"),
        )

    def summary(self) -> DataFrame:
        """Return each fit's degrees of freedom, ``residual_se``, ``r2``, ``adj_r2`` and overall F-test."""
        fits_df = with_columns(
            self.table,
            residual_se="sqrt(try_divide(rss, df_residual))",
            r2="1 - try_divide(rss, tss)",
            adj_r2="1 - try_divide(try_divide(rss, tss) * (n - 1), df_residual)",
            f_value="try_divide(try_divide(tss - rss, df_model), try_divide(rss, df_residual))",
        )
        fits_df = with_columns(
            fits_df, tail=f_upper_tail("f_value", "df_model", "df_residual")
        )
        output_columns = [
            "n",
            "df_model",
            "df_residual",
            "residual_se",
            "r2",
            "adj_r2",
            "f_value",
        ]
        return project(
            fits_df, *self.keys, *output_columns, p_value=zero_small_p_value("tail")
        )

    def model(self) -> LinearModel | None:
        """Return the model of an ungrouped fit, with a coefficient of 0 for terms that were not fitted."""
        if self.keys:
            raise ValueError("A fit per group has no single model; use coefficients().")
        fit = self.table.select("estimate").first()
        if fit is None:
            return None
        intercept, *slopes = fit.estimate
        return LinearModel(intercept, tuple(map(Term, self.predictors, slopes)))


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str], keys: Sequence[str] = ()
) -> LeastSquares:
    """Regress ``target`` on an intercept and the predictors, using the rows where all values are finite."""
    moments_df = aggregate(df, keys, _moments=moments_aggregate(target, predictors))
    return solve_least_squares(moments_df, "_moments", predictors, keys)


def moments_aggregate(target: str, predictors: Sequence[str]) -> str:
    """Return the SQL aggregate for a fit's moments, so that multiple fits and other aggregates can share a scan."""
    columns = [quote(name) for name in [*predictors, target]]
    finite_filter = f"FILTER (WHERE {' AND '.join(f'{finite(name)} IS NOT NULL' for name in columns)})"
    means = ", ".join(f"avg(double({name})) {finite_filter}" for name in columns)
    covariances = ", ".join(
        f"covar_pop({a}, {b}) {finite_filter}"
        for a, b in combinations_with_replacement(columns, 2)
    )
    return f"struct(count(*) {finite_filter} AS n, array({means}) AS _means, array({covariances}) AS _covariances)"


def solve_least_squares(
    df: DataFrame,
    moments_column: str,
    predictors: Sequence[str],
    keys: Sequence[str] = (),
) -> LeastSquares:
    """Solve the fits from a column of ``moments_aggregate`` results."""
    moments_df = df.selectExpr(*map(quote, keys), f"{quote(moments_column)}.*").filter(
        "n > 0"
    )
    num_variables = len(predictors) + 1

    @arrow_udf(
        "df_model int, tss double, rss double, estimate array<double>, factor array<double>"
    )
    def solve(n: pa.Array, means: pa.Array, covariances: pa.Array) -> pa.Array:
        fits = _solve(
            n.to_numpy(), to_matrix(means, num_variables), to_matrix(covariances, -1)
        )
        return pa.StructArray.from_arrays(list(fits.values()), list(fits))

    solved_df = moments_df.select(
        *map(quote, keys), "n", solve("n", "_means", "_covariances").alias("_fit")
    )
    df = solved_df.selectExpr(
        *map(quote, keys), "n", "_fit.*", "n - _fit.df_model - 1 AS df_residual"
    )
    return LeastSquares(df, tuple(keys), tuple(predictors))


def _solve(
    n: np.ndarray, means: np.ndarray, covariances: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Fit a batch of groups from their means and upper-triangle covariances, with the target last.

    An estimate's variance is its ``factor`` times the residual variance. A term that is not fitted
    has 0 for both its estimate and its factor.
    """
    num_groups, num_variables = means.shape
    matrix, (row_idx, col_idx) = np.empty(
        (num_groups, num_variables, num_variables)
    ), np.triu_indices(num_variables)
    matrix[:, row_idx, col_idx] = matrix[:, col_idx, row_idx] = covariances * n[:, None]
    # Treat a variable as constant if its standard deviation is within the rounding error of its mean.
    has_variance = (
        np.diagonal(matrix, axis1=1, axis2=2) > n[:, None] * (1e-12 * means) ** 2
    )
    matrix *= has_variance[:, :, None] & has_variance[:, None, :]
    sum_squares = np.diagonal(matrix, axis1=1, axis2=2).copy()

    df_model = np.zeros(num_groups, np.int32)
    for k in range(num_variables - 1):
        pivot_column = matrix[:, k].copy()
        is_fitted = (
            pivot_column[:, k] > _COLLINEARITY_TOLERANCE * sum_squares[:, k]
        ) & (df_model + 1 < n)
        inverse = np.divide(
            1.0, pivot_column[:, k], out=np.zeros(num_groups), where=is_fitted
        )
        slopes = pivot_column * inverse[:, None]
        matrix -= pivot_column[:, :, None] * slopes[:, None, :]
        matrix[:, k, :] = matrix[:, :, k] = slopes
        matrix[:, k, k] = -inverse
        df_model += is_fitted

    # After the sweep, the last row holds the slopes and RSS, and the predictor block the negated inverse of X'X.
    x_means = means[:, :-1]
    slopes = matrix[:, -1, :-1]
    inverse = -matrix[:, :-1, :-1]
    rss = matrix[:, -1, -1]
    intercept_factor = 1 / n + np.einsum("gi,gij,gj->g", x_means, inverse, x_means)
    return {
        "df_model": df_model,
        "tss": sum_squares[:, -1],
        "rss": np.where(
            (df_model + 1 < n) & (rss > 1e-14 * sum_squares[:, -1]), rss, 0.0
        ),
        "estimate": to_vectors(
            np.column_stack([means[:, -1] - (slopes * x_means).sum(axis=1), slopes])
        ),
        "factor": to_vectors(
            np.column_stack([intercept_factor, np.diagonal(inverse, axis1=1, axis2=2)])
        ),
    }
