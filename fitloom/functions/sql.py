"""Build Spark SQL strings for identifiers, literals and window specifications."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from numbers import Integral, Real
from typing import Any


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and quotes."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Return column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, names))


def literal(value: Any) -> str:
    """Convert None, a boolean, number, string or sequence of these to a SQL literal. Doubles keep full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, Integral):
        return f"({value})"
    if isinstance(value, Real):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return f"array({', '.join(map(literal, value))})"


def struct_of(names: Sequence[str]) -> str:
    """Combine columns into a struct that compares field by field; nulls compare equal and sort first."""
    return (
        "named_struct("
        + ", ".join(f"'c{i}', {quote(name)}" for i, name in enumerate(names))
        + ")"
    )


def window_spec(partition_cols: Sequence[str], order_cols: Sequence[str] = ()) -> str:
    """Build the body of an ``OVER (...)`` clause with ascending sort order."""
    partition_clause = (
        f"PARTITION BY {quote_all(partition_cols)}" if partition_cols else ""
    )
    return (
        f"{partition_clause} ORDER BY {quote_all(order_cols)}"
        if order_cols
        else partition_clause
    )


def weighted_sum(
    values: Iterable[str], weights: Iterable[float], intercept: float = 0.0
) -> str:
    """Return ``intercept`` plus the weighted sum of the values, or null if any value is null."""
    terms = [
        f"({value}) * {literal(float(weight))}"
        for value, weight in zip(values, weights, strict=True)
    ]
    return "(" + " + ".join([literal(float(intercept)), *terms]) + ")"
