"""Projection, aggregation and cleaning helpers. Columns are passed by name and expressions as SQL strings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.functions.numbers import finite
from fitloom.functions.sql import literal, quote
from fitloom.runtime import create_parameter_table

_FLOAT_TYPES = ("double", "float")


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {quote(name)}" for name, sql in expressions.items()]


def project(df: DataFrame, /, *names: str, **expressions: str) -> DataFrame:
    """Select the named columns, followed by the computed columns."""
    return df.selectExpr(*map(quote, names), *_alias_expressions(expressions))


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add computed columns. An existing column with the same name is replaced and keeps its position."""
    if expressions.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *_alias_expressions(expressions))
    return project(df, **{name: quote(name) for name in df.columns} | expressions)


def transform_columns(
    df: DataFrame,
    columns: Iterable[str],
    transform: Callable[[str], str],
    suffix: str = "",
) -> DataFrame:
    """Apply ``transform`` to each column, replacing it or, if ``suffix`` is given, adding a new column."""
    return with_columns(
        df, **{name + suffix: transform(quote(name)) for name in columns}
    )


def aggregate(
    df: DataFrame, keys: Sequence[str] = (), /, **expressions: str
) -> DataFrame:
    """Group by ``keys`` and compute the aggregate expressions."""
    return df.groupBy(*map(quote, keys)).agg(
        *map(expr, _alias_expressions(expressions))
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any of the columns that are missing from ``df``."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"Missing columns: {', '.join(missing_cols)}")


def columns_except(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the column names not in ``excluded``, e.g. to select features by excluding IDs and the label."""
    require_columns(df, excluded)
    return [name for name in df.columns if name not in excluded]


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    return project(df, *columns_except(df, columns))


def list_columns(df: DataFrame) -> DataFrame:
    """Return the zero-based ``position``, ``column_name`` and ``data_type`` of every column."""
    rows = [(position, *column) for position, column in enumerate(df.dtypes)]
    return create_parameter_table(
        df.sparkSession, rows, "position int, column_name string, data_type string"
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return transform_columns(
        df, [name for name, dtype in df.dtypes if dtype in _FLOAT_TYPES], finite
    )


def fill_missing(df: DataFrame, columns: Iterable[str], value: float = 0) -> DataFrame:
    """Replace nulls in the given columns with ``value``."""
    return transform_columns(
        df, columns, lambda column: f"coalesce({column}, {literal(value)})"
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns (all columns by default)."""
    # ``DataFrame.dropna`` builds one predicate over all columns, from which the optimiser derives a
    # constraint for every subset of the computed ones. Separate predicates keep the constraint count linear.
    dtypes = dict(df.dtypes)
    require_columns(df, columns or ())
    predicates = [
        (
            f"nanvl({quote(name)}, NULL) IS NOT NULL"
            if dtypes[name] in _FLOAT_TYPES
            else f"{quote(name)} IS NOT NULL"
        )
        for name in (dtypes if columns is None else columns)
    ]
    return df.filter(" AND ".join(predicates) or "true")


def stack(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    variable_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot from wide to long format, with one row per input row and column. Nulls are kept."""
    return df.unpivot(
        [quote(column) for column in id_cols],
        [quote(column) for column in columns],
        variable_col,
        value_col,
    )
