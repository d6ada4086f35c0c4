"""Read directories of CSV files that share a header, as strings or with types inferred from a full scan."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fitloom.functions.sql import literal, quote
from fitloom.functions.text import (
    CELL_TYPES,
    cell_type,
    parse_decimal,
    is_missing,
    parse_integer,
)
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.sources.schemas import SchemaError

# Spreadsheet-style CSV dialect: quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_INTEGER_TYPES = ("bigint", "decimal(38, 0)")
_EMPTY, _INTEGER, _DOUBLE = map(CELL_TYPES.index, ("empty", "integer", "double"))
# Matches numbers that are safe to cast directly: unpadded and too short to overflow a bigint or a double.
_PLAIN_NUMBER_PATTERN = (
    r"\A[+-]?+[0-9]{1,18}+(?:\.[0-9]*+(?:[eE][+-]?+[0-9]{1,2}+)?+)?+\z"
)


def dedupe_names(names: Iterable[str]) -> list[str]:
    """Deduplicate column names by adding numeric suffixes: X, X.1, X.2, and so on."""
    name_counts, unique_names = Counter(), []
    for name in names:
        unique_names.append(
            f"{name}.{name_counts[name]}" if name_counts[name] else name
        )
        name_counts[name] += 1
    return unique_names


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read CSV files with empty fields as null. A header or value that does not match ``schema`` fails the job."""
    return spark.read.options(**CSV_OPTIONS | options).csv(
        path, schema, enforceSchema=False, mode="FAILFAST"
    )


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, taking names from the header and suffixing duplicates.

    One extra scan validates that all files share the header and detects quoted line breaks.
    ``multiLine`` is enabled only if any are found, because it makes files non-splittable.
    """
    header = list(
        spark.read.options(**CSV_OPTIONS | {"header": "false"}, multiLine=True)
        .csv(path)
        .first()
        or ()
    )
    if not header:
        return spark.range(0).select()
    column_names = dedupe_names(
        name or f"Unnamed: {position}" for position, name in enumerate(header)
    )
    reader = spark.read.options(
        **CSV_OPTIONS,
        multiLine=_check_headers_and_detect_multiline(spark, path, header),
    )
    return reader.csv(
        path,
        StructType([StructField(name, StringType()) for name in column_names]),
        mode="FAILFAST",
    )


def _check_headers_and_detect_multiline(
    spark: SparkSession, path: str, header: list[str | None]
) -> bool:
    """Validate that every file has the header, ignoring quoting, and return whether any line ends inside quotes."""
    unquoted_sql = """replace(value, '"')"""
    expected_header = (
        ",".join(name or "" for name in header)
        .replace('"', "")
        .replace("\r", "\n")
        .partition("\n")[0]
    )
    file_checks_df = aggregate(
        project(
            spark.read.text(path).filter("value != ''"),
            "value",
            file="_metadata.file_path",
        ),
        ["file"],
        has_header=f"bool_or({unquoted_sql} = {literal(expected_header)})",
        has_breaks=f"bool_or((octet_length(value) - octet_length({unquoted_sql})) % 2 = 1)",
    )
    mismatched_file, is_multiline = aggregate(
        file_checks_df,
        other="min(if(has_header, NULL, file))",
        breaks="bool_or(has_breaks)",
    ).first()
    if mismatched_file:
        raise SchemaError(
            f"{mismatched_file} does not have the same header as the other files in {path}."
        )
    return bool(is_multiline)


class ColumnProfile(NamedTuple):
    """Inferred type and summary statistics for a string column. The defaults describe a column with no rows."""

    inferred_type: str = "empty"
    stored_type: str = "string"
    total_rows: int = 0
    null_rows: int = 0
    min_max_mean: Sequence[float | None] = (None, None, None)
    # Whether all non-missing values are directly castable numbers, and whether any non-null missing-value markers occur.
    all_plain: bool = True
    has_marks: bool = False


def profile_columns(df: DataFrame) -> dict[str, ColumnProfile]:
    """Compute each column's statistics and the narrowest of ``CELL_TYPES`` that fits all its values, in one scan.

    The storage type is chosen to avoid data loss: integers beyond 64 bits become decimals, and a column
    with a number that still overflows remains a string. String columns have no min, max or mean.
    """
    if not df.columns:
        return {}
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(map(quote, df.columns))})) AS (position, cell)"
    )
    flagged_df = with_columns(
        unpivoted_df, plain=f"cell RLIKE {literal(_PLAIN_NUMBER_PATTERN)}"
    )
    classified_df = with_columns(
        flagged_df,
        kind=f"if(plain, if(contains(cell, '.'), {_DOUBLE}, {_INTEGER}), {cell_type('cell')})",
    )
    fallback_sql = f"if(kind IN ({_INTEGER}, {_DOUBLE}), {parse_decimal('cell')}, NULL)"
    parsed_df = with_columns(
        classified_df, number=f"if(plain, double(cell), {fallback_sql})"
    )
    when_clauses = " ".join(
        f"WHEN {parse_integer('cell', dtype)} IS NOT NULL THEN {i}"
        for i, dtype in enumerate(_INTEGER_TYPES)
    )
    type_index_sql = f"CASE WHEN plain OR kind != {_INTEGER} THEN 0 {when_clauses} ELSE {len(_INTEGER_TYPES)} END"
    profiles_df = aggregate(
        parsed_df,
        ["position"],
        inferred_type=f"{literal(CELL_TYPES)}[max(kind)]",
        stored_type=f"""CASE max(kind)
            WHEN {_INTEGER} THEN {literal([*_INTEGER_TYPES, "string"])}[max({type_index_sql})]
            WHEN {_DOUBLE} THEN if(bool_and(kind = {_EMPTY} OR number IS NOT NULL), 'double', 'string')
            ELSE 'string' END""",
        total_rows="count(*)",
        null_rows=f"count_if(kind = {_EMPTY})",
        min_max_mean="array(min(number), max(number), avg(number))",
        all_plain=f"bool_and(kind = {_EMPTY} OR plain)",
        has_marks=f"bool_or(kind = {_EMPTY} AND cell IS NOT NULL)",
    )
    # Adding 0 converts -0.0 to 0.0, since integer types have no negative zero.
    statistic_sql = "CASE stored_type WHEN 'string' THEN NULL WHEN 'double' THEN figure ELSE figure + 0 END"
    profiles_df = with_columns(
        profiles_df, min_max_mean=f"transform(min_max_mean, figure -> {statistic_sql})"
    )
    profiles_by_position = {
        position: ColumnProfile(*profile)
        for position, *profile in profiles_df.collect()
    }
    return {
        name: profiles_by_position.get(position, ColumnProfile())
        for position, name in enumerate(df.columns)
    }


def infer_types(
    df: DataFrame, profiles: Mapping[str, ColumnProfile] | None = None
) -> tuple[DataFrame, dict[str, str]]:
    """Cast string columns to the types inferred by ``profile_columns``.

    Return the typed DataFrame and each column's ``CELL_TYPES`` entry. Missing values become null and
    all others are preserved. Pass precomputed ``profiles`` to avoid a scan.
    """
    if not df.columns:
        return df, {}
    profiles = profiles or profile_columns(df)
    typed_df = project(
        df,
        **{
            name: _cast_cell_sql(quote(name), profile)
            for name, profile in profiles.items()
        },
    )
    return typed_df, {name: profile.inferred_type for name, profile in profiles.items()}


def _cast_cell_sql(cell_sql: str, profile: ColumnProfile) -> str:
    if profile.all_plain or profile.stored_type == "string":
        cleaned_sql = (
            f"if({is_missing(cell_sql)}, NULL, {cell_sql})"
            if profile.has_marks
            else cell_sql
        )
        return f"cast({cleaned_sql} AS {profile.stored_type})"
    return (
        parse_decimal(cell_sql)
        if profile.stored_type == "double"
        else parse_integer(cell_sql, profile.stored_type)
    )
