"""Track daily fits and errors of the height models. Streaming state is a few aggregates per calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.models.linear import load_model
from fitloom.models.lines import line_moments, fit_lines_from_moments, running_moments
from fitloom.operators.columns import with_columns, project
from fitloom.operators.metrics import regression_metrics
from fitloom.plans.heights.study import (
    HEIGHT,
    prepare_children,
    score_children,
    train_and_save_height_model,
)
from fitloom.runtime import materialize
from fitloom.sources.output import Output
from fitloom.sources.schemas import CHILD_HEIGHTS
from fitloom.sources.stored_table import Batch, StoredTable
from fitloom.streaming.runner import process_available_batches, read_stream

_DATE_COLUMN = "measured_on"


def _read_children_stream(spark: SparkSession, folder: str) -> DataFrame:
    return with_columns(
        prepare_children(read_stream(spark, folder, CHILD_HEIGHTS)),
        **{_DATE_COLUMN: "date(measured_at)"},
    )


def stream_height_regression(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the regression of height on age as of each day to ``fits``. A late row updates all fits from its date onward."""
    writer = Output(spark, output)
    schema = f"{_DATE_COLUMN} date, n long, slope double, intercept double, r2 double"
    fits = StoredTable(spark, writer.path("fits"), schema, _DATE_COLUMN)

    def write_batch(batch: Batch, state: DataFrame) -> None:
        daily_moments = materialize(state)
        fits.replace_entities(
            batch,
            daily_moments,
            fit_lines_from_moments(
                running_moments(daily_moments, _DATE_COLUMN), [_DATE_COLUMN]
            ),
        )

    process_available_batches(
        line_moments(
            _read_children_stream(spark, folder), "age_months", HEIGHT, [_DATE_COLUMN]
        ),
        writer,
        write_batch,
        mode="complete",
    )
    return fits.read()


def stream_daily_model_error(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score incoming measurements with the saved ``model`` and upsert daily error metrics into ``errors``.

    The first run trains and saves the model; later runs reuse it.
    """
    writer = Output(spark, output)
    model = load_model(
        writer.read("model")
        if writer.has("model")
        else train_and_save_height_model(spark, folder, writer)
    )
    daily_metrics = regression_metrics(
        score_children(_read_children_stream(spark, folder), model), [_DATE_COLUMN]
    )
    daily_metrics = project(
        daily_metrics, _DATE_COLUMN, "n", "mean_residual", "rmse", "mae"
    )
    errors = StoredTable(
        spark, writer.path("errors"), daily_metrics.schema, _DATE_COLUMN
    )

    def write_batch(batch: Batch, updates: DataFrame) -> None:
        errors.upsert(batch, materialize(updates), [_DATE_COLUMN], version=["n"])

    process_available_batches(daily_metrics, writer, write_batch, mode="update")
    return errors.read()
