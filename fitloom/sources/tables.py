"""Read the declared tables of an input folder from ``<name>.parquet``, falling back to ``<name>.csv``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.sql import literal, quote
from fitloom.functions.text import is_missing
from fitloom.operators.columns import aggregate, drop_incomplete, project
from fitloom.runtime import get_shuffle_partitions
from fitloom.sources.csv_files import read_csv_as_strings
from fitloom.sources.schemas import SchemaError, Table
from fitloom.sources.storage import Location


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. For Parquet this triggers no Spark job, but missing columns read as null."""
    parquet = Location(spark, folder) / f"{table.name}.parquet"
    return (
        spark.read.schema(table.ddl).parquet(parquet.uri)
        if parquet.exists()
        else read_checked(spark, folder, table)
    )


def read_checked(
    spark: SparkSession, folder: str, table: Table, needed: Sequence[str] | None = None
) -> DataFrame:
    """Read a table with its actual columns and validate the ``needed`` ones (default: all declared columns)."""
    parquet, csv = (
        Location(spark, folder) / f"{table.name}.{suffix}"
        for suffix in ("parquet", "csv")
    )
    if parquet.exists():
        df = spark.read.parquet(parquet.uri)
    elif csv.exists():
        df = _read_csv_with_schema(spark, csv.uri, table)
    else:
        raise FileNotFoundError(f"Neither {parquet.uri} nor {csv.uri} exists.")
    validate_columns(df, table, needed)
    return df


def validate_columns(
    df: DataFrame, table: Table, needed: Sequence[str] | None = None
) -> None:
    """Raise a ``SchemaError`` listing every required column that is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, not {table.columns[name]}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name in needed or table.columns
        if actual_types.get(name) != table.columns[name]
    ]
    if errors:
        raise SchemaError(
            f"Table {table.name} is not as declared: {'; '.join(errors)}."
        )


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``name`` and binary ``content`` of each matching file. Empty files have null content."""
    scan = spark.read.format("binaryFile").load(folder, pathGlobFilter=pattern)
    files = project(scan, name="substring_index(path, '/', -1)", content="content")
    if not len(scan._jdf.inputFiles()):
        return files
    # Spark's file source skips empty files, but they must be reported too.
    file_names = project(
        _list_file_paths(spark, folder, pattern), name="substring_index(value, '/', -1)"
    )
    return files.unionByName(
        file_names.join(files.select("name"), "name", "anti"), allowMissingColumns=True
    )


def _list_file_paths(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return each matching file's path as ``value``. Tasks get paths from their input splits without opening files."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder).replace(",", r"{\,}")
    paths = spark.sparkContext._jsc.binaryFiles(
        f"{escaped_folder}/{pattern}", get_shuffle_partitions(spark)
    ).keys()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths.rdd(), string_encoder).toDF(), spark
    )


def _read_csv_with_schema(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV and cast to the declared types, matching columns by name or published header in any order or case."""
    raw_df = read_csv_as_strings(spark, path)
    name_by_header = {name: name for name in table.columns} | {
        header.lower(): name for name, header in table.headers.items()
    }
    header_by_name = {
        name_by_header.get(header.lower(), header): header for header in raw_df.columns
    }
    cast_exprs = {
        name: _build_cast_expr(quote(header), name, table.columns.get(name, "string"))
        for name, header in header_by_name.items()
    }
    default_exprs = {
        name: default
        for name, default in table.defaults.items()
        if name not in cast_exprs
    }
    df = project(
        raw_df,
        **cast_exprs,
        **{
            name: f"cast({sql} AS {table.columns[name]})"
            for name, sql in default_exprs.items()
        },
    )

    defaulted_ids = [
        name for name, default in default_exprs.items() if default != "NULL"
    ]
    if defaulted_ids and table.key and set(table.key) <= set(df.columns):
        duplicate_keys = aggregate(
            drop_incomplete(df, table.key), table.key, _rows="count(*)"
        ).filter("_rows > 1")
        if not duplicate_keys.isEmpty():
            raise SchemaError(
                f"{path} needs {' and '.join(defaulted_ids)} to tell its rows of equal {table.key[-1]} apart."
            )
    return df


def _build_cast_expr(value_expr: str, column_name: str, data_type: str) -> str:
    if data_type == "string":
        return value_expr
    # Integer columns with nulls are often exported as floats, such as "2.0".
    cleaned_expr = (
        f"regexp_replace({value_expr}, '[.]0*$', '')"
        if data_type in ("int", "bigint")
        else value_expr
    )
    error_expr = f"raise_error(concat({literal(f'Column {column_name} holds no {data_type}: ')}, {value_expr}))"
    return f"coalesce(try_cast({cleaned_expr} AS {data_type}), if({is_missing(value_expr)}, NULL, {error_expr}))"
