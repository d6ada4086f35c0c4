"""Backtest the GDP forecast on point-in-time data as of each year end, excluding later revisions."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fitloom.models.linear import model_table
from fitloom.operators.columns import with_columns, fill_missing, project
from fitloom.operators.metrics import add_residuals, regression_metrics
from fitloom.operators.series import SeriesSpec
from fitloom.plans.accounts.features import (
    GROWTH_INPUTS,
    LASSO_FEATURES,
    LAST_TRAINING_YEAR,
    TARGET,
    build_growth_features,
)
from fitloom.plans.accounts.growth import predict_lasso, fit_lasso
from fitloom.plans.accounts.releases import ECONOMY_YEAR, accounts_by_vintage
from fitloom.runtime import run_concurrently, materialize
from fitloom.sources.output import Output
from fitloom.sources.schemas import YEARLY_ACCOUNTS
from fitloom.sources.tables import read_table

_VINTAGE_SERIES = SeriesSpec(
    keys=("vintage", "economy_id"), order=("acct_year",), short=True
)


def growth_realtime_backtest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """For each release year after 2014, tune the lasso on the data available then and forecast from the latest years.

    Forecasts are evaluated against the latest vintage. The ``features`` for all vintages are computed in
    one pass and partitioned by vintage, so each fit reads only its own partition. Also writes the returned
    ``forecasts`` and each vintage's ``models`` and ``scores``.
    """
    writer = Output(spark, output)
    releases = read_table(spark, folder, YEARLY_ACCOUNTS)
    release_years = (
        project(releases, year="year(released_at)")
        .filter(f"year > {LAST_TRAINING_YEAR}")
        .distinct()
    )
    vintages = sorted(row.year for row in release_years.collect())
    features_df = writer.table(
        "features",
        _build_point_in_time_features(releases, vintages),
        partition_by="vintage",
    )
    labelled = with_columns(features_df.filter(f"{TARGET} IS NOT NULL"), role="'train'")
    train_counts = dict(labelled.groupBy("vintage").count().collect())

    def backtest_vintage(vintage: int) -> tuple[DataFrame, DataFrame]:
        model = fit_lasso(labelled.filter(f"vintage = {vintage}"))
        predictions = predict_lasso(
            features_df.filter(f"vintage = {vintage} AND is_latest"), model
        )
        forecasts = with_columns(
            predictions, train_rows=f"{train_counts.get(vintage, 0)}L"
        )
        output_df = project(
            forecasts, "vintage", *ECONOMY_YEAR, "train_rows", "alpha", "predicted"
        )
        return materialize(output_df), with_columns(
            model_table(spark, model), vintage=str(vintage)
        )

    # If there are no vintages, use an empty placeholder so the outputs still have a schema.
    vintages = vintages or [LAST_TRAINING_YEAR]
    results = run_concurrently(
        spark, *(partial(backtest_vintage, vintage) for vintage in vintages)
    )
    forecasts, models = (reduce(DataFrame.union, dfs) for dfs in zip(*results))
    actuals = project(
        labelled.filter(f"vintage = {vintages[-1]}"), *ECONOMY_YEAR, actual=TARGET
    )
    evaluation_df = add_residuals(
        project(
            forecasts.join(actuals, [*ECONOMY_YEAR], "left"),
            *forecasts.columns,
            "actual",
        )
    )
    evaluation_df = writer.tables(forecasts=evaluation_df, models=models)["forecasts"]
    writer.table(
        "scores",
        project(
            regression_metrics(evaluation_df, ["vintage"]),
            "vintage",
            "n",
            "rmse",
            "mae",
            "r2",
        ),
    )
    return evaluation_df


def _build_point_in_time_features(
    releases: DataFrame, vintages: list[int]
) -> DataFrame:
    """Build each vintage's features and labels using only releases from that year or earlier."""
    snapshots = accounts_by_vintage(releases, vintages, GROWTH_INPUTS)
    features_df = fill_missing(
        build_growth_features(snapshots, _VINTAGE_SERIES), LASSO_FEATURES
    )
    return project(
        features_df, *ECONOMY_YEAR, *LASSO_FEATURES, TARGET, "is_latest", "vintage"
    )
