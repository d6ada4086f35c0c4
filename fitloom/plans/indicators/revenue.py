"""Forecasting features for time series aggregated from transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.numbers import below_flag
from fitloom.operators.columns import (
    aggregate,
    with_columns,
    drop_incomplete,
    nullify_non_finite,
)
from fitloom.operators.series import (
    SeriesSpec,
    add_features,
    growth_trend_steps,
    next_log_growth,
)
from fitloom.sources.schemas import ORDERS
from fitloom.sources.tables import read_table

_MONTHLY_SERIES = SeriesSpec(
    keys=("o_orderpriority",), order=("year_month",), short=True
)


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue growth and trend features per order priority, labelled with next month's log growth."""
    orders = drop_incomplete(
        nullify_non_finite(read_table(spark, folder, ORDERS)), list(ORDERS.columns)
    )
    orders_with_month = with_columns(
        orders, year_month="100 * year(o_orderdate) + month(o_orderdate)"
    )
    monthly_revenue = aggregate(
        orders_with_month,
        [*_MONTHLY_SERIES.keys, *_MONTHLY_SERIES.order],
        revenue="sum(o_totalprice)",
    )
    label_exprs = {
        "is_decline": below_flag("growth"),
        "prediction_target": next_log_growth("revenue"),
    }
    features = add_features(
        monthly_revenue, _MONTHLY_SERIES, *growth_trend_steps("revenue"), label_exprs
    )
    return drop_incomplete(features, ["prediction_target"])
