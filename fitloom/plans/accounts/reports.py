"""Ratio, recession, ranking and scaling reports on the current accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.numbers import (
    below_flag,
    percent_to_fraction,
    round_half_even,
    surplus_rate,
)
from fitloom.operators.columns import with_columns, project, stack
from fitloom.operators.metrics import add_residuals, label_residuals
from fitloom.operators.profile import approx_describe
from fitloom.operators.ranking import rank_by, top_k
from fitloom.operators.scaling import fit_robust_scaler, scale_values
from fitloom.operators.series import (
    add_features,
    lag,
    lagged_flag,
    next_log_growth,
    pct_change,
)
from fitloom.operators.splits import IS_TEST, IS_TRAIN
from fitloom.plans.accounts.features import GROWTH_INPUTS, RATIO_FEATURES, split_by_year
from fitloom.plans.accounts.releases import (
    ECONOMY_YEAR,
    ECONOMY_SERIES,
    read_current_accounts,
)
from fitloom.runtime import materialize
from fitloom.sources.output import Output
from fitloom.sources.schemas import LEVELS, MEASURES


def _gdp_growth(spark: SparkSession, folder: str) -> DataFrame:
    accounts = read_current_accounts(spark, folder, ["gdp"])
    growth = add_features(
        accounts, ECONOMY_SERIES, {"gdp_yoy": pct_change("gdp_filled")}, fill=["gdp"]
    )
    return project(growth, *ECONOMY_YEAR, "gdp_yoy")


def account_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the wage, transfer, tax and consumption ratios, and both definitions of the savings rate."""
    ratios = {
        name: RATIO_FEATURES[name]
        for name in (
            "wage_ratio",
            "transfer_dependency",
            "tax_ratio",
            "consumption_share",
        )
    }
    ratios["wage_surplus_rate"] = surplus_rate("wages", "consumption")
    return project(
        read_current_accounts(spark, folder, GROWTH_INPUTS),
        *ECONOMY_YEAR,
        **{name: round_half_even(sql, 3) for name, sql in ratios.items()},
        savings_rate=percent_to_fraction("saving_pct"),
    )


def recession_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each economy's years of negative GDP growth, and the year after each."""
    recession_flag = {"is_recession": below_flag("gdp_yoy")}
    lagged_recession_flag = {"is_recession_lag1": lagged_flag("is_recession")}
    return add_features(
        _gdp_growth(spark, folder),
        ECONOMY_SERIES,
        recession_flag,
        lagged_recession_flag,
    )


def growth_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all economy-year rows globally by GDP growth."""
    return rank_by(materialize(_gdp_growth(spark, folder)), "gdp_yoy", ECONOMY_YEAR)


def top_growth_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 fastest-growing economies for each year."""
    growth = _gdp_growth(spark, folder).filter("gdp_yoy IS NOT NULL")
    top_economies = top_k(
        growth, 15, ["gdp_yoy"], ["acct_year"], tie_break=["economy_id"]
    )
    return project(top_economies, "acct_year", "position", "economy_id", "gdp_yoy")


def growth_residual_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build test-set residual plot data for a naive baseline that predicts the previous year's GDP growth."""
    accounts = read_current_accounts(spark, folder, ["gdp"])
    forecasts = add_features(
        accounts,
        ECONOMY_SERIES,
        {"actual": next_log_growth("gdp")},
        {"predicted": lag("actual")},
    )
    test_df = project(
        split_by_year(forecasts).filter(IS_TEST), *ECONOMY_YEAR, "actual", "predicted"
    )
    residuals = add_residuals(test_df).filter("residual IS NOT NULL")
    # Zero out tiny residuals: constant growth leaves only floating-point error from the logs, whose sign is meaningless.
    return label_residuals(
        with_columns(residuals, residual="if(abs(residual) < 1e-12D, 0D, residual)")
    )


def accounts_robust_scale(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Scale each level by its per-economy training median and spread, making economies of any size comparable.

    Writes the fitted centers and spreads to ``scaling`` so they can be applied to later years.
    """
    accounts = split_by_year(materialize(read_current_accounts(spark, folder, LEVELS)))
    scaler_params = fit_robust_scaler(
        accounts.filter(IS_TRAIN),
        LEVELS,
        ECONOMY_SERIES.keys,
        short=ECONOMY_SERIES.short,
    )
    scaling = Output(spark, output).table("scaling", scaler_params)
    long_df = stack(accounts, [*ECONOMY_YEAR, "role"], LEVELS, "feature", "value")
    scaled = scale_values(long_df, scaling, ECONOMY_SERIES.keys).withColumnRenamed(
        "feature", "measure"
    )
    return project(
        scaled, *ECONOMY_YEAR, "measure", "role", "center", "spread", "scaled"
    )


def approx_account_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all measures using approximate quartiles with a rank error of at most 0.1%."""
    return approx_describe(
        read_current_accounts(spark, folder), MEASURES
    ).withColumnRenamed("column_name", "measure")
