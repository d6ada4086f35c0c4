"""DuckDB SQL fragments shared by the reference queries of all domains."""

from __future__ import annotations

from collections.abc import Iterable

# Patterns for Unicode whitespace and decimal numbers, in DuckDB's regex syntax.
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``$`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("$", name) for name in names)


def finite(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def trimmed(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z', '', 'g')"


def number(text: str) -> str:
    """Return SQL that parses already trimmed text as a finite decimal number, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '{DECIMAL_PATTERN}') THEN {finite(f'try_cast({text} AS double)')} END"


def log(value: str) -> str:
    """Return SQL for the natural logarithm, which is null for non-positive values."""
    return f"ln(CASE WHEN {value} > 0 THEN {value} END)"


def rounded(value: str, digits: int) -> str:
    """Return SQL that rounds to ``digits`` decimal places by scaling, rounding half to even and scaling back."""
    return f"round_even(({value}) * {10**digits}, 0) / {10**digits}"


def rolling(function: str, column: str, start: int, end: int) -> str:
    """Return SQL aggregating from ``start`` to ``end`` rows preceding in window ``w``; requires two non-null values."""
    frame = f"OVER (w ROWS BETWEEN {start} PRECEDING AND {end} PRECEDING)"
    return (
        f"CASE WHEN count({column}) {frame} >= 2 THEN {function}({column}) {frame} END"
    )


def robust_scale(value: str) -> str:
    """Return SQL aggregates for ``center`` (median) and ``spread`` (interquartile range, or 1 if that is zero)."""
    iqr = f"quantile_cont({value}, 0.75) - quantile_cont({value}, 0.25)"
    return f"quantile_cont({value}, 0.5) AS center, CASE WHEN {iqr} = 0 THEN 1 ELSE {iqr} END AS spread"


def correlations(source: str, columns: tuple[str, ...], keys: str = "") -> str:
    """Return a query for pairwise correlations in long format; ``keys``, if given, must end with a comma."""
    column_structs = expand_template("{'name': '$', 'x': $::double}", columns)
    return f"""
    SELECT {keys} a.name AS col_a, b.name AS col_b, count(*) AS n, corr(a.x, b.x) AS correlation
    FROM (
        SELECT {keys} a, unnest(cells) AS b
        FROM (SELECT {keys} cells, unnest(cells) AS a FROM (SELECT {keys} [{column_structs}] AS cells FROM ({source})))
    )
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
    GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)"""
