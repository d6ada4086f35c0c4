"""A fitted linear model that is stored as a table and scores rows with a plain SQL expression."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.sql import quote, weighted_sum
from fitloom.operators.columns import with_columns
from fitloom.operators.scaling import scale_sql
from fitloom.runtime import create_parameter_table

MODEL_SCHEMA = "position int, term string, coefficient double, center double, spread double, alpha double"


class Term(NamedTuple):
    """A feature and its coefficient, which applies to the scaled value ``(x - center) / spread``."""

    feature: str
    coefficient: float
    center: float = 0.0
    spread: float = 1.0


@dataclass(frozen=True)
class LinearModel:
    """A linear model's intercept and terms, and the penalty ``alpha`` used to fit them."""

    intercept: float
    terms: tuple[Term, ...]
    alpha: float = 0.0

    @property
    def prediction(self) -> str:
        """SQL expression for the prediction, which is null if any feature is null."""
        scaled_features = [
            scale_sql(quote(term.feature), term.center, term.spread)
            for term in self.terms
        ]
        return weighted_sum(
            scaled_features, [term.coefficient for term in self.terms], self.intercept
        )


def predict(df: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add a ``predicted`` column, which is all null if ``model`` is None."""
    return with_columns(df, predicted=model.prediction if model else "double(NULL)")


def model_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Serialize a model to one row per term, intercept first. The table is empty if ``model`` is None."""
    terms = [Term("intercept", model.intercept), *model.terms] if model else []
    return create_parameter_table(
        spark, [(i, *term, model.alpha) for i, term in enumerate(terms)], MODEL_SCHEMA
    )


def load_model(model_df: DataFrame) -> LinearModel | None:
    """Load a model from ``model_table`` output, or return None if it is empty."""
    rows = sorted(model_df.collect(), key=lambda row: row.position)
    if not rows:
        return None
    terms = tuple(
        Term(row.term, row.coefficient, row.center, row.spread) for row in rows[1:]
    )
    return LinearModel(rows[0].coefficient, terms, rows[0].alpha)
