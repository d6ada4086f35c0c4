"""Model evaluation metrics, computed overall or grouped by ``keys``.

Regression inputs have the columns ``actual`` and ``predicted``; classification inputs have
``label`` and ``predicted``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fitloom.functions.numbers import round_half_even, signed_label
from fitloom.functions.sql import literal, quote
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.operators.splits import IS_TEST, IS_TRAIN

ACCURACY = "avg(double(label = predicted))"
# Clip probabilities to at least 1e-15 so that a zero-probability label cannot make the loss infinite.
LOG_LOSS = "avg(-ln(greatest(label_probability, 1e-15D)))"

_CLASS_SCORES = ("precision_score", "recall_score", "f_score")


def add_residuals(df: DataFrame) -> DataFrame:
    """Add ``residual``: actual minus predicted."""
    return with_columns(df, residual="actual - predicted")


def label_residuals(df: DataFrame) -> DataFrame:
    """Add the ``direction`` and signed ``residual_label`` columns used in residual charts."""
    direction = "CASE WHEN residual >= 0 THEN 'Under-prediction' WHEN residual < 0 THEN 'Over-prediction' END"
    return with_columns(
        df, direction=direction, residual_label=signed_label("residual")
    )


def variance(expr: str) -> str:
    """Return SQL for the population variance, exactly 0 for constant input regardless of merge order."""
    return f"if(min({expr}) = max({expr}), 0D, var_pop({expr}))"


def regression_metrics(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute regression metrics, skipping rows where ``actual`` or ``predicted`` is null.

    Returns ``n``, ``actual_std``, ``mean_residual``, ``mse``, ``rmse``, ``mae``, ``r2`` and
    ``explained_variance``. If ``actual`` is constant, the last two are 1 when their error term
    (MSE and residual variance, respectively) is zero, and 0 otherwise.
    """
    stats_df = aggregate(
        with_columns(add_residuals(df), actual="if(residual IS NULL, NULL, actual)"),
        keys,
        n="count(residual)",
        mean_residual="avg(residual)",
        mse="avg(residual * residual)",
        mae="avg(abs(residual))",
        actual_variance=variance("actual"),
        residual_variance=variance("residual"),
    ).filter("n > 0")

    def explained_ratio_sql(error_col: str) -> str:
        return f"if(actual_variance = 0, double({error_col} = 0), 1 - try_divide({error_col}, actual_variance))"

    return project(
        stats_df,
        *keys,
        "n",
        actual_std="sqrt(actual_variance)",
        mean_residual="mean_residual",
        mse="mse",
        rmse="sqrt(mse)",
        mae="mae",
        r2=explained_ratio_sql("mse"),
        explained_variance=explained_ratio_sql("residual_variance"),
    )


def add_generalization_gap(df: DataFrame) -> DataFrame:
    """Add ``gap``: ``r2_train`` minus ``r2_test``, each first rounded to four decimals to match the reports."""
    return with_columns(
        df, gap=f"{round_half_even('r2_train', 4)} - {round_half_even('r2_test', 4)}"
    )


def holdout_metrics(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute train and test R-squared, their gap and other test metrics from predictions with a ``role`` column."""
    test_aggs = {
        name: f"max({name}) FILTER (WHERE {IS_TEST})"
        for name in ("mse", "rmse", "mae", "explained_variance")
    }
    metrics_df = aggregate(
        regression_metrics(df, [*keys, "role"]),
        keys,
        r2_train=f"max(r2) FILTER (WHERE {IS_TRAIN})",
        r2_test=f"max(r2) FILTER (WHERE {IS_TEST})",
        **test_aggs,
    )
    return add_generalization_gap(metrics_df)


def round_metrics(df: DataFrame, metric_names: Sequence[str], digits: int) -> DataFrame:
    """Compute the selected ``holdout_metrics``, rounded for reporting."""
    return project(
        holdout_metrics(df),
        **{name: round_half_even(name, digits) for name in metric_names},
    )


def add_out_of_bag_r2(
    df: DataFrame, train_df: DataFrame, digits: int | None = None
) -> DataFrame:
    """Add ``oob_r2``, the R-squared of ``oob_predicted`` on a forest's training rows (null unless the target varies)."""
    oob_metrics = regression_metrics(
        project(train_df, "actual", predicted="oob_predicted")
    ).first()
    r2 = f"double({literal(oob_metrics.r2 if oob_metrics and oob_metrics.actual_std else None)})"
    return with_columns(
        df, oob_r2=r2 if digits is None else round_half_even(r2, digits)
    )


def accuracy(df: DataFrame, keys: Sequence[str] = (), weight: str = "1") -> DataFrame:
    """Compute the row count ``n`` and the fraction of correct predictions.

    Here and in the functions below, each row counts ``weight`` times, so all reports can reuse a single
    ``confusion_counts`` result.
    """
    accuracy_sql = f"sum(int(label = predicted) * {weight}) / sum(if((label = predicted) IS NULL, NULL, {weight}))"
    return aggregate(df, keys, n=f"coalesce(sum({weight}), 0)", accuracy=accuracy_sql)


def confusion_counts(
    df: DataFrame, keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute the count ``n`` of each observed (``label``, ``predicted``) pair."""
    return aggregate(df, [*keys, "label", "predicted"], n=f"sum({weight})")


def class_scores(
    df: DataFrame, keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute precision, recall, F-score and support for each true or predicted ``class``, treating 0/0 as 0."""
    stacked_df = confusion_counts(df, keys, weight).selectExpr(
        *map(quote, keys),
        "stack(2, label, n, 0L, if(label = predicted, n, 0L), predicted, 0L, n, 0L)"
        " AS (class, labelled, chosen, correct)",
    )
    counts_df = aggregate(
        stacked_df,
        [*keys, "class"],
        support="sum(labelled)",
        chosen="sum(chosen)",
        correct="sum(correct)",
    )
    return with_columns(
        counts_df,
        precision_score="correct / greatest(chosen, 1)",
        recall_score="correct / greatest(support, 1)",
        f_score="2 * correct / (support + chosen)",
    )


def classification_summary(
    df: DataFrame, keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute ``n``, ``accuracy``, the ``macro_`` and ``weighted_`` averages, and per-class scores in ``classes``."""
    return aggregate(
        class_scores(df, keys, weight),
        keys,
        n="sum(support)",
        accuracy="sum(correct) / sum(support)",
        **{f"macro_{score}": f"avg({score})" for score in _CLASS_SCORES},
        **{
            f"weighted_{score}": f"sum({score} * support) / sum(support)"
            for score in _CLASS_SCORES
        },
        classes=f"collect_list(struct(string(class) AS row_name, {', '.join(_CLASS_SCORES)}, support))",
    ).filter("n > 0")


def classification_report(
    df: DataFrame, keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return per-class scores labelled by ``row_name``, then 'accuracy', 'macro avg' and 'weighted avg' rows."""

    def summary_row_sql(name: str, values: Sequence[str]) -> str:
        scores = ", ".join(
            f"double({value}) AS {score}" for value, score in zip(values, _CLASS_SCORES)
        )
        return f"struct('{name}' AS row_name, {scores}, n AS support)"

    average_rows = [
        summary_row_sql(
            f"{average} avg", [f"{average}_{score}" for score in _CLASS_SCORES]
        )
        for average in ("macro", "weighted")
    ]
    summary_rows = ", ".join(
        [summary_row_sql("accuracy", ["NULL", "NULL", "accuracy"]), *average_rows]
    )
    summary_df = classification_summary(df, keys, weight)
    return summary_df.selectExpr(
        *map(quote, keys), f"inline(concat(classes, array({summary_rows})))"
    )
