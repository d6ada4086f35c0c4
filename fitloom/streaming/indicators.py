"""Monitor the latest growth of every series."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.numbers import below_flag
from fitloom.functions.sql import quote_all
from fitloom.operators.columns import (
    aggregate,
    nullify_non_finite,
    columns_except,
    project,
)
from fitloom.operators.ranking import top_k
from fitloom.operators.series import add_features, growth_trend_steps
from fitloom.plans.indicators.features import READING_SERIES
from fitloom.runtime import materialize
from fitloom.sources.output import Output
from fitloom.sources.schemas import INDICATOR_POINTS
from fitloom.sources.stored_table import Batch, StoredTable
from fitloom.streaming.runner import process_available_batches, read_stream

# The latest growth rate and the previous three require five readings. A late reading older than
# these only affects the count, so the state retains just five readings per series.
_MAX_RECENT_READINGS = 5
_READING_SCHEMA = "observed_at timestamp_ntz, point_id long, amount double"
_TREND_SCHEMA = "growth double, prior_mean double, prior_std double, trend_dev double, is_decline int"
_STATE_SCHEMA = f"series_id long, n long, {_READING_SCHEMA}, {_TREND_SCHEMA}, recent array<struct<{_READING_SCHEMA}>>"


def _update_state(
    state: DataFrame, readings: DataFrame, batch_counts: DataFrame
) -> DataFrame:
    """Merge new readings and ``batch_counts`` into the per-series state, pruning readings before the shuffle."""
    stored_readings = state.selectExpr("series_id", "inline(recent)")
    recent = top_k(
        stored_readings.unionByName(readings),
        _MAX_RECENT_READINGS,
        READING_SERIES.order,
        READING_SERIES.keys,
    ).drop("position")
    decline_flag = {"is_decline": below_flag("growth")}
    trends = add_features(
        recent,
        replace(READING_SERIES, short=True),
        *growth_trend_steps("amount"),
        decline_flag,
    )
    latest = aggregate(
        trends,
        READING_SERIES.keys,
        latest=f"max(struct({quote_all(columns_except(trends, READING_SERIES.keys))}))",
        recent="collect_list(struct(observed_at, point_id, amount))",
    )
    total_counts = aggregate(
        project(state, "series_id", "n").union(batch_counts),
        READING_SERIES.keys,
        n="sum(n)",
    )
    return total_counts.join(latest, "series_id").selectExpr(
        "series_id", "n", "latest.*", "recent"
    )


def stream_series_trend(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update ``trends`` with each series' latest growth relative to its recent trend, including late readings."""
    writer = Output(spark, output)
    trends = StoredTable(spark, writer.path("trends"), _STATE_SCHEMA, "series_id")

    def write_batch(batch: Batch, readings: DataFrame) -> None:
        batch_counts = materialize(
            aggregate(readings, READING_SERIES.keys, n="count(*)")
        )
        trends.replace_entities(
            batch,
            batch_counts,
            _update_state(trends.read_entities(batch_counts), readings, batch_counts),
        )

    process_available_batches(
        nullify_non_finite(read_stream(spark, folder, INDICATOR_POINTS)).filter(
            "amount IS NOT NULL"
        ),
        writer,
        write_batch,
    )
    latest_columns = [
        "point_id",
        "observed_at",
        "amount",
        "growth",
        "prior_mean",
        "prior_std",
        "trend_dev",
        "is_decline",
    ]
    return project(trends.read(), "series_id", "n", *latest_columns)
