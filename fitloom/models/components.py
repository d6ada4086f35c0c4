"""Principal component analysis (PCA) of standardised features, computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.distributions import chi_square_upper_tail, zero_small_p_value
from fitloom.functions.sql import literal, quote, weighted_sum
from fitloom.operators.columns import with_columns, project
from fitloom.operators.moments import Moments, moment_table
from fitloom.runtime import create_parameter_table


@dataclass(frozen=True)
class PrincipalComponents:
    """All components by descending eigenvalue. The first ``kept`` are retained to meet the variance threshold.

    If no feature has any variance, there are no components and all derived tables are empty.
    """

    features: tuple[str, ...]
    mean: np.ndarray
    deviation: np.ndarray
    eigenvalues: np.ndarray
    vectors: np.ndarray
    kept: int

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return the eigenvalue, individual and cumulative variance ratios and ``kept`` per 1-based ``component``."""
        ratios = self.eigenvalues / self.eigenvalues.sum()
        rows = [
            (component, *values, component <= self.kept)
            for component, values in enumerate(
                zip(self.eigenvalues, ratios, ratios.cumsum()), start=1
            )
        ]
        schema = "component int, eigenvalue double, variance_share double, cumulative_share double, kept boolean"
        return create_parameter_table(spark, rows, schema)

    def loading_table(self, spark: SparkSession) -> DataFrame:
        """Return the retained unit eigenvectors as rows of ``component``, ``feature`` and ``loading``."""
        rows = [
            (k + 1, self.features[j], loading)
            for (k, j), loading in np.ndenumerate(self.vectors[: self.kept])
        ]
        return create_parameter_table(
            spark, rows, "component int, feature string, loading double"
        )

    def model_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single row that ``load_components`` can read."""
        arrays = (
            values.tolist()
            for values in (self.mean, self.deviation, self.eigenvalues, self.vectors)
        )
        schema = """features array<string>, mean array<double>, deviation array<double>,
            eigenvalues array<double>, vectors array<array<double>>, kept int"""
        return create_parameter_table(
            spark, [(self.features, *arrays, self.kept)], schema
        )

    def add_scores(self, df: DataFrame) -> DataFrame:
        """Add a score column (``pc1``, ``pc2``, ...) for each retained component."""
        if not self.kept:
            return df.limit(0)
        z_scores = {
            f"_z{j}": f"({quote(feature)} - {literal(mean)}) * {literal(1 / stddev)}"
            for j, (feature, mean, stddev) in enumerate(
                zip(self.features, self.mean, self.deviation)
            )
        }
        scores = {
            f"pc{k + 1}": weighted_sum(z_scores, self.vectors[k])
            for k in range(self.kept)
        }
        return project(with_columns(df, **z_scores), *df.columns, **scores)

    def flag_outliers(self, df: DataFrame, alpha: float = 0.05) -> DataFrame:
        """Add Hotelling's ``t2`` over the retained components, its chi-square ``p_value`` and ``is_outlier``."""
        squares = [f"pc{k} * pc{k}" for k in range(1, self.kept + 1)]
        scored = project(
            self.add_scores(df),
            *df.columns,
            t2=weighted_sum(squares, 1 / self.eigenvalues[: self.kept]),
        )
        scored = with_columns(
            scored, p_value=chi_square_upper_tail("t2", str(self.kept))
        )
        return with_columns(
            scored,
            p_value=zero_small_p_value("p_value"),
            is_outlier=f"p_value < {literal(alpha)}",
        )


def fit_components(
    df: DataFrame, features: Sequence[str], variance_ratio: float = 0.85
) -> PrincipalComponents:
    """Fit PCA on complete rows, retaining the fewest components that explain more than ``variance_ratio``."""
    moments = moment_table(df, features).toArrow()
    empty_model = PrincipalComponents(
        tuple(features), np.empty(0), np.empty(0), np.empty(0), np.empty((0, 0)), 0
    )
    if not len(moments):
        return empty_model
    _, mean, covariance = Moments.from_arrow(moments, len(features)).pooled()
    if not covariance.any():
        return empty_model

    stddev = np.sqrt(np.diagonal(covariance))
    stddev = np.where(stddev > 0, stddev, 1.0)
    eigenvalues_asc, vectors_asc = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    eigenvalues = np.maximum(eigenvalues_asc[::-1], 0.0)
    vectors = vectors_asc.T[::-1]
    # An eigenvector's sign is arbitrary; for determinism, make its first largest-magnitude entry positive.
    max_abs_indices = (
        np.abs(vectors) >= np.abs(vectors).max(axis=1, keepdims=True) - 1e-12
    ).argmax(axis=1)
    vectors = (
        vectors * np.sign(vectors[np.arange(len(vectors)), max_abs_indices])[:, None]
    )
    n_components = (
        int(
            np.searchsorted(
                eigenvalues.cumsum(), variance_ratio * eigenvalues.sum(), side="right"
            )
        )
        + 1
    )
    return PrincipalComponents(
        tuple(features),
        mean,
        stddev,
        eigenvalues,
        vectors,
        min(n_components, len(features)),
    )


def load_components(table: DataFrame) -> PrincipalComponents:
    """Load a PCA model serialized by ``model_table``."""
    features, *arrays, n_components = table.first()
    return PrincipalComponents(tuple(features), *map(np.array, arrays), n_components)
