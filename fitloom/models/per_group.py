"""Fit a separate model to each of many short series, distributing the series across the cluster."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.functions.sql import quote, quote_all
from fitloom.operators.arrays import to_matrix, vector_sql
from fitloom.operators.columns import aggregate, project
from fitloom.operators.series import SeriesSpec
from fitloom.runtime import materialize, get_shuffle_partitions

# Takes a series' features, targets and training mask in time order. Returns None if no model can be fitted.
Fit = Callable[[np.ndarray, np.ndarray, np.ndarray], dict[str, Any] | None]


@dataclass(frozen=True)
class GroupModels:
    """Materialized models, one row per fitted series: keys, ``rows``, ``predicted`` values and model columns."""

    table: DataFrame
    series: SeriesSpec

    def predictions(self, *model_columns: str) -> DataFrame:
        """Return one row per input row, with ``role``, ``actual``, ``predicted`` and the given model columns."""
        group_columns = [*self.series.keys, *model_columns]
        exploded_df = self.table.selectExpr(
            *map(quote, group_columns), "inline(arrays_zip(rows, predicted))"
        )
        return exploded_df.selectExpr(*map(quote, group_columns), "rows.*", "predicted")


def fit_per_group(
    df: DataFrame,
    series: SeriesSpec,
    features: Sequence[str],
    target: str,
    fit_fn: Fit,
    model_ddl: str,
) -> GroupModels:
    """Apply ``fit_fn`` to each series in ``df``, which must have a ``role`` column.

    ``fit_fn`` returns ``predicted`` for all rows, plus the fields declared in ``model_ddl``.
    """
    if not series.short:
        raise ValueError(
            "A model per series holds each series in memory; fit long series pooled instead."
        )
    row_expr = (
        f"struct({quote_all(series.order)}, role, double({quote(target)}) AS actual)"
    )
    series_df = aggregate(
        df,
        series.keys,
        _all=f"sort_array(collect_list(struct({row_expr}, {vector_sql(features)})))",
    )
    series_df = project(series_df, *series.keys, rows="_all.col1", features="_all.col2")
    # Fitting is expensive relative to the data size, so repartition explicitly instead of relying on AQE.
    series_df = series_df.repartition(get_shuffle_partitions(df.sparkSession))

    model_schema = StructType.fromDDL(f"predicted array<double>, {model_ddl}")
    arrow_schema = to_arrow_schema(model_schema)
    num_features = len(features)

    def fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        models = [
            fit_fn(
                to_matrix(vectors.values, num_features),
                rows.values.field("actual").to_numpy(zero_copy_only=False),
                rows.values.field("role").to_numpy(zero_copy_only=False) == "train",
            )
            for rows, vectors in zip(batch["rows"], batch["features"])
        ]
        series_batch = batch.drop_columns("features").filter(
            pa.array(map(bool, models), pa.bool_())
        )
        model_batch = pa.RecordBatch.from_pylist(
            list(filter(None, models)), arrow_schema
        )
        return pa.record_batch(
            series_batch.columns + model_batch.columns,
            series_batch.schema.names + model_batch.schema.names,
        )

    schema = StructType(series_df.schema.fields[:-1] + model_schema.fields)
    return GroupModels(
        materialize(
            series_df.mapInArrow(lambda batches: map(fit_batch, batches), schema)
        ),
        series,
    )
