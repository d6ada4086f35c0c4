"""Validate, catalog and map the columns of sheets parsed from CSV files or workbooks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fitloom.functions.sql import literal, quote
from fitloom.functions.text import CELL_TYPES, cell_type
from fitloom.operators.columns import with_columns, project


def deduplicate_headers(sheets_df: DataFrame) -> DataFrame:
    """Deduplicate the column names in each header by adding numeric suffixes: X, X.1, X.2, and so on."""
    prior_count_sql = "size(filter(slice(header, 1, i), other -> other = name))"
    unique_name_sql = f"if(array_position(header, name) <= i, concat(name, '.', {prior_count_sql}), name)"
    return with_columns(
        sheets_df, header=f"transform(header, (name, i) -> {unique_name_sql})"
    )


def extract_sheet_records(
    sheets_df: DataFrame, id_cols: Sequence[str], headers: Mapping[str, str]
) -> DataFrame:
    """Explode sheets into one row per record, with its ``number`` and a string column per entry in ``headers``.

    ``is_long`` flags records with more fields than the header. ``places`` holds each column's index into
    ``fields``, or -1 if the column is missing. Missing columns and fields are null. A sheet with no
    records produces one row with a null ``number``.
    """
    indexes_sql = ", ".join(
        f"int(array_position(header, {literal(header)})) - 1"
        for header in headers.values()
    )
    indexed_df = with_columns(
        deduplicate_headers(sheets_df),
        places=f"array({indexes_sql})",
        width="size(header)",
    )
    records_df = indexed_df.selectExpr(
        *map(quote, id_cols), "problem", "places", "width", "inline_outer(records)"
    )
    field_exprs = {name: f"get(fields, places[{i}])" for i, name in enumerate(headers)}
    return project(
        records_df,
        *id_cols,
        "problem",
        "number",
        "fields",
        "places",
        is_long="size(fields) > width",
        **field_exprs,
    )


def validate_sheets(
    sheets_df: DataFrame, id_cols: Sequence[str], expected_headers: Sequence[str]
) -> DataFrame:
    """Report each sheet's ``status``, missing and unknown columns, and records with too few or too many fields."""
    expected_sql = literal(sorted(expected_headers))
    metric_exprs = {
        "missing_columns": "size(missing)",
        "first_missing": "get(missing, 0)",
        "unknown_columns": f"size(filter(header, name -> NOT array_contains({expected_sql}, name)))",
        "records": "bigint(size(widths))",
        "short_records": "bigint(size(filter(widths, width -> width < size(header))))",
        "long_records": "bigint(size(filter(widths, width -> width > size(header))))",
    }
    compared_df = with_columns(
        deduplicate_headers(sheets_df),
        missing=f"array_except({expected_sql}, header)",
        widths="transform(records, record -> size(record.fields))",
    )
    return project(
        compared_df,
        *id_cols,
        status="coalesce(problem, if(size(missing) > 0, 'missing_columns', 'ok'))",
        **{
            name: f"if(problem IS NULL, {sql}, NULL)"
            for name, sql in metric_exprs.items()
        },
    )


def build_column_catalog(sheets_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return ``position``, ``column_name``, ``inferred_type`` and ``missing_cells`` for each column of each sheet.

    Records with more fields than the header are ignored. Each sheet is aggregated within its own row
    to avoid a shuffle.
    """
    cell_type_sql = cell_type("get(record.fields, i)")
    type_array_sql = f"transform(filter(records, record -> size(record.fields) <= size(header)), record -> {cell_type_sql})"
    columns_df = deduplicate_headers(sheets_df).selectExpr(
        *map(quote, id_cols),
        f"posexplode(transform(header, (name, i) -> struct(name AS name, {type_array_sql} AS kinds))) AS (position, found)",
    )
    return project(
        columns_df,
        *id_cols,
        "position",
        column_name="found.name",
        inferred_type=f"{literal(CELL_TYPES)}[coalesce(array_max(found.kinds), 0)]",
        missing_cells="bigint(size(found.kinds) - size(array_remove(found.kinds, 0)))",
    )
