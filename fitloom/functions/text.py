"""Parse numbers and category codes from string columns."""

from __future__ import annotations

from collections.abc import Mapping

from fitloom.functions.numbers import finite
from fitloom.functions.sql import literal

# Strings treated as missing values, in addition to nulls and blanks.
MISSING_MARKERS = ("NA", "N/A", "NaN", "nan")
# Cell types from narrowest to widest; a column's inferred type is the widest among its cells.
CELL_TYPES = ("empty", "integer", "double", "string")

_MISSING = "|".join(MISSING_MARKERS) + "|"
_INTEGER = r"[+-]?[0-9]++"
# Spark's cast is too lenient for validation: it also accepts "12.5f", "inf" and "0x1p3".
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
# Fast path for the most common format: a match is a finite number, so no cast is needed to check it.
_SIMPLE_NUMBER = r"\A[0-9][0-9,]{0,30}+(?:\.[0-9]*+)?+\z"


def _padded_regex(pattern: str) -> str:
    return literal(rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z")


def _strip_commas(text: str) -> str:
    return f"replace({text}, ',', '')"


def is_missing(text: str) -> str:
    """Check whether a cell is null, blank or a missing-value marker."""
    return f"coalesce(({text}) RLIKE {_padded_regex(_MISSING)}, true)"


def is_integer(text: str) -> str:
    """Check whether a cell is ASCII digits with an optional sign and surrounding whitespace."""
    return f"(({text}) RLIKE {_padded_regex(_INTEGER)})"


def is_decimal(text: str) -> str:
    """Check whether a cell is ASCII digits with an optional sign, decimal point, exponent and surrounding whitespace."""
    return f"(({text}) RLIKE {_padded_regex(_DECIMAL)})"


def cell_type(text: str) -> str:
    """Infer a cell's type and return its index in ``CELL_TYPES``."""
    return f"CASE WHEN {is_missing(text)} THEN 0 WHEN {is_integer(text)} THEN 1 ELSE if({is_decimal(text)}, 2, 3) END"


def parse_integer(text: str, data_type: str = "bigint") -> str:
    """Parse an integer, ignoring surrounding whitespace. Return null if it is invalid or overflows ``data_type``."""
    return f"try_cast(nullif(regexp_extract({text}, {_padded_regex(_INTEGER)}, 1), '') AS {data_type})"


def parse_decimal(text: str) -> str:
    """Parse a decimal number as a double, ignoring surrounding whitespace. Return null if invalid or non-finite."""
    return finite(
        f"try_cast(regexp_extract({text}, {_padded_regex(_DECIMAL)}, 1) AS double)"
    )


def is_invalid_number(text: str) -> str:
    """Check whether a cell is neither numeric nor missing after removing thousands separators."""
    stripped = _strip_commas(text)
    return f"if(({text}) RLIKE {literal(_SIMPLE_NUMBER)}, false, {parse_decimal(stripped)} IS NULL AND NOT {is_missing(stripped)})"


def parse_number(text: str, strict: bool = False) -> str:
    """Parse a formatted number such as `` 1,234.5`` as a double.

    Invalid input returns null, or fails the job if ``strict`` is set. Missing values always return null.
    """
    number = parse_decimal(_strip_commas(text))
    if not strict:
        return number
    return f"if({is_invalid_number(text)}, raise_error(concat('Not a number: ', {text})), {number})"


def recode(text: str, codes: Mapping[str, float]) -> str:
    """Map a category to its numeric code. Unmapped values are parsed as numbers, or null if invalid."""
    cases = " ".join(
        f"WHEN {literal(category)} THEN {literal(float(code))}"
        for category, code in codes.items()
    )
    return f"CASE {text} {cases} ELSE {parse_decimal(text)} END"
