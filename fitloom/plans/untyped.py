"""Load schemaless CSV files into typed tables using schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import run_concurrently, create_parameter_table
from fitloom.sources.csv_files import infer_types, profile_columns, read_csv_as_strings
from fitloom.sources.output import Output
from fitloom.sources.storage import Location

_REPORT_SCHEMA = """table_name string, position int, column_name string, inferred_type string,
    total_rows long, null_rows long, min_value double, max_value double, mean_value double"""


def csv_inferred_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load each ``<table>.csv`` file or directory into a table with inferred types and return the column profiles."""
    input_dir = Location(spark, folder)
    paths = {
        name.removesuffix(".csv"): (input_dir / name).uri
        for name in input_dir.names()
        if name.endswith(".csv")
    }
    return load_untyped(
        {name: read_csv_as_strings(spark, path) for name, path in paths.items()},
        Output(spark, output),
    )


def load_untyped(tables: Mapping[str, DataFrame], out: Output) -> DataFrame:
    """Infer types for each all-string table and write it under its name.

    Return one row per column with its inferred type, row and null counts, min, max and mean.
    """
    reports = run_concurrently(
        out.spark,
        *(partial(_load_table, name, raw_df, out) for name, raw_df in tables.items()),
    )
    return create_parameter_table(
        out.spark, chain.from_iterable(reports), _REPORT_SCHEMA
    )


def _load_table(table: str, cells: DataFrame, out: Output) -> list[tuple]:
    profiles = profile_columns(cells)
    typed_df, inferred_types = infer_types(cells, profiles)
    if not inferred_types:
        return []
    out.table(table, typed_df)
    return [
        (
            table,
            position,
            name,
            inferred_types[name],
            profile.total_rows,
            profile.null_rows,
            *profile.min_max_mean,
        )
        for position, (name, profile) in enumerate(profiles.items())
    ]
