"""Multinomial logistic regression with an L2 penalty and balanced class weights, fitted with MLlib."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.sql import literal, quote, weighted_sum
from fitloom.models.errors import ConvergenceError
from fitloom.models.labels import Classes, find_classes
from fitloom.operators.arrays import vector_sql
from fitloom.operators.columns import aggregate, with_columns, drop_incomplete, project
from fitloom.runtime import materialize, create_parameter_table


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic model with a class weight and a coefficient row (intercept first) per class."""

    features: tuple[str, ...]
    classes: Classes
    class_weights: np.ndarray
    coefficients: np.ndarray

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` (in class order), ``predicted`` (the most likely class) and ``top_probability``."""
        columns = [quote(feature) for feature in self.features]
        margins = {
            f"_class{k}": weighted_sum(columns, row[1:], row[0])
            for k, row in enumerate(self.coefficients)
        }
        scored_df = with_columns(
            with_columns(df, **margins),
            _top=f"greatest(double('-inf'), {', '.join(margins)})",
        )
        # Subtract the largest margin so that the softmax cannot overflow.
        scored_df = with_columns(
            scored_df, **{name: f"exp({name} - _top)" for name in margins}
        )
        argmax_cases = " ".join(
            f"WHEN {name} = 1 THEN {k}" for k, name in enumerate(margins)
        )
        return project(
            with_columns(scored_df, _total=" + ".join(margins)),
            *df.columns,
            probabilities=f"array({', '.join(f'{name} / _total' for name in margins)})",
            predicted=self.classes.at(f"CASE {argmax_cases} END"),
            top_probability="1 / _total",
        )

    def probability_of(self, column: str) -> str:
        """Return SQL for the predicted probability of the class in ``column``, or 0 for an unknown class."""
        return f"coalesce(get(probabilities, {self.classes.index_of(column)}), 0D)"


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    c: float = 1.0,
    balanced: bool = True,
    steps: int = 1000,
) -> LogisticModel | None:
    """Fit a model that minimises ``c`` times the weighted log loss plus half the sum of squared slopes.

    Duplicate rows are first aggregated into one weighted row. Questionnaire answers have few distinct
    combinations, so each optimiser iteration scans a small table instead of every respondent.

    The model is multinomial even for two classes, where it equals the binomial model with ``2 * c``.
    Returns None if there are no complete rows. Raises ``ConvergenceError`` if it reaches ``steps`` iterations.
    """
    columns = [label, *features]
    counts_df = materialize(
        aggregate(drop_incomplete(train_df, columns), columns, _rows="count(*)")
    )
    classes = find_classes(counts_df, label, "_rows")
    if not classes:
        return None

    total_rows = int(classes.rows.sum())
    uniform_weights = np.ones(len(classes))
    weights = (
        total_rows / (len(classes) * classes.rows) if balanced else uniform_weights
    )
    coefficients = np.zeros((len(classes), 1 + len(features)))
    coefficients[:, 0] = np.log(uniform_weights if balanced else classes.rows)
    if features and len(classes) > 1:
        index = classes.index_of(label)
        examples_df = project(
            counts_df,
            features=vector_sql(features),
            target=index,
            weight=f"_rows * {literal(weights)}[{index}]",
        )
        mllib_model = LogisticRegression(
            family="multinomial",
            labelCol="target",
            weightCol="weight",
            regParam=1 / (c * total_rows),
            standardization=False,
            tol=1e-10,
            maxIter=steps,
        ).fit(examples_df.withColumn("features", array_to_vector("features")))
        if mllib_model.summary.totalIterations >= steps:
            raise ConvergenceError(
                f"The logistic model did not converge in {steps} steps."
            )
        coefficients = np.column_stack(
            [
                mllib_model.interceptVector.toArray(),
                mllib_model.coefficientMatrix.toArray(),
            ]
        )
    return LogisticModel(
        tuple(features), classes, weights, coefficients - coefficients.mean(axis=0)
    )


def coefficient_table(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Serialize a model to one row per ``label`` and ``term``. Each term's coefficients sum to 0 across classes."""
    columns_ddl = (
        "term string, class_rows long, class_weight double, coefficient double"
    )
    if model is None:
        return create_parameter_table(spark, [], f"label int, {columns_ddl}")
    classes = model.classes
    terms = ["intercept", *model.features]
    rows = [
        (
            classes.values[k],
            terms[j],
            classes.rows[k],
            model.class_weights[k],
            coefficient,
        )
        for (k, j), coefficient in np.ndenumerate(model.coefficients)
    ]
    return create_parameter_table(
        spark, rows, f"label {classes.data_type}, {columns_ddl}"
    )


def load_logistic(model_df: DataFrame) -> LogisticModel | None:
    """Load a model from ``coefficient_table`` output, or return None if it is empty."""
    rows = {(row.label, row.term): row for row in model_df.collect()}
    if not rows:
        return None
    labels = sorted({label for label, _ in rows})
    features = sorted({term for _, term in rows} - {"intercept"})
    class_counts, weights = np.array(
        [rows[label, "intercept"][2:4] for label in labels]
    ).T
    classes = Classes(
        tuple(labels),
        class_counts.astype(int),
        model_df.schema["label"].dataType.simpleString(),
    )
    coefficients = [
        [rows[label, term].coefficient for term in ("intercept", *features)]
        for label in labels
    ]
    return LogisticModel(tuple(features), classes, weights, np.array(coefficients))
