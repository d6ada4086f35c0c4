from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import PySparkException

from fitloom.functions import distributions, numbers, text
from fitloom.functions.sql import literal, quote
from fitloom.runtime import create_parameter_table


def evaluate_expr_on_values(spark, sql, values, dtype="double"):
    return [
        row[0]
        for row in create_parameter_table(spark, zip(values), f"x {dtype}")
        .selectExpr(sql)
        .collect()
    ]


def evaluate_scalar_expr(spark, sql):
    return spark.sql(f"SELECT {sql}").first()[0]


# Deliberately dirty input values for the parsing tests.
VALID_NUMBER_CASES = {
    " 1,234.5 ": 1234.5,
    "+7.": 7.0,
    ".5": 0.5,
    "1.2E+03": 1200.0,
    "\t-3\u00a0": -3.0,
    "\u30002,\n": 2.0,
}
MISSING_VALUES = [None, "", " ", ",", "NA", " N/A ", "NaN", "nan"]
INVALID_NUMBERS = [
    "inf",
    "Infinity",
    "12.5f",
    "12d",
    "(12.5)",
    "$1",
    "0x1p3",
    "1e999",
    "1 2",
    ".",
    "-",
    "1e",
    "na",
    "−3",
    "１",
]


def test_only_finite_decimal_numbers_are_parsed(spark):
    parsed = evaluate_expr_on_values(
        spark,
        text.parse_number("x"),
        [*VALID_NUMBER_CASES, *MISSING_VALUES, *INVALID_NUMBERS],
        "string",
    )
    assert parsed == [*VALID_NUMBER_CASES.values()] + [None] * len(
        MISSING_VALUES + INVALID_NUMBERS
    )


def test_is_invalid_number_excludes_valid_and_missing_values(spark):
    flags = evaluate_expr_on_values(
        spark,
        text.is_invalid_number("x"),
        [*VALID_NUMBER_CASES, *MISSING_VALUES, *INVALID_NUMBERS],
        "string",
    )
    assert flags == [False] * (len(VALID_NUMBER_CASES) + len(MISSING_VALUES)) + [
        True
    ] * len(INVALID_NUMBERS)


def test_strict_parsing_error_includes_invalid_value(spark):
    assert evaluate_expr_on_values(
        spark, text.parse_number("x", strict=True), ["1,000", "NA", None], "string"
    ) == [1000.0, None, None]
    with pytest.raises(PySparkException, match="Not a number: 12.5f"):
        evaluate_expr_on_values(
            spark, text.parse_number("x", strict=True), ["12.5f"], "string"
        )


def test_recode_falls_back_to_numeric_parsing(spark):
    codes = evaluate_expr_on_values(
        spark,
        text.recode("x", {"M": 0, "F": 1}),
        ["M", "F", "m", " M", " 1", "1,0", None],
        "string",
    )
    assert codes == [0.0, 1.0, None, None, 1.0, None, None]


def test_finite_preserves_only_finite_values(spark):
    finite_values = [0.1, -5e-324, 1.7976931348623157e308]
    assert (
        evaluate_expr_on_values(
            spark, numbers.finite("x"), [*finite_values, nan, inf, -inf, None]
        )
        == finite_values + [None] * 4
    )


def test_round_half_even_matches_numpy(spark):
    values = [0.0125, 0.5015, *np.arange(-200, 200) / 2000]
    assert (
        evaluate_expr_on_values(spark, numbers.round_half_even("x", 3), values)
        == np.round(values, 3).tolist()
    )


def test_undefined_arithmetic_returns_null(spark):
    assert evaluate_expr_on_values(
        spark, numbers.ratio("6", "x"), [4.0, 0.0, None]
    ) == [1.5, None, None]
    assert evaluate_expr_on_values(
        spark, numbers.surplus_rate("x", "1 + 4"), [4.0, 0.0]
    ) == [-0.25, None]
    assert evaluate_expr_on_values(
        spark, numbers.natural_log("x"), [1.0, 0.0, -1.0]
    ) == [0.0, None, None]
    assert evaluate_expr_on_values(
        spark, numbers.percent_to_fraction("x"), [7.5, None]
    ) == [0.075, None]


def test_flags_and_labels(spark):
    assert evaluate_expr_on_values(
        spark, numbers.below_flag("x"), [-1e-300, 0.0, 2.0, None]
    ) == [1, 0, 0, 0]
    labels = evaluate_expr_on_values(
        spark, numbers.signed_label("x"), [0.01234, 0.0, -1e-9, None]
    )
    assert labels == ["+0.0123", "+0.0000", "-0.0000", None]


@pytest.mark.parametrize(
    ("sql", "published"),
    [
        (distributions.student_two_sided("-2.228139", "10"), 0.05),
        (distributions.student_two_sided("1.959964", "100000000"), 0.05),
        (distributions.f_upper_tail("4.103", "2", "10"), 0.049995),
        (distributions.chi_square_upper_tail("16.918978", "9"), 0.05),
        (distributions.chi_square_upper_tail("0", "3"), 1.0),
        (distributions.f_upper_tail("NULL", "2", "10"), None),
    ],
)
def test_tail_probabilities_match_published_tables(spark, sql, published):
    assert evaluate_scalar_expr(spark, sql) == pytest.approx(published, abs=1e-6)


@pytest.mark.parametrize(
    "value",
    [None, True, -(2**63), 0.1, -1e-300, inf, "it's \\n ${spark.master}", ["a", "b"]],
)
def test_sql_literals_round_trip(spark, value):
    assert evaluate_scalar_expr(spark, literal(value)) == value


def test_quote_escapes_special_characters_in_identifiers(spark):
    name = "Proprietors' `income`.1"
    assert spark.sql(f"SELECT 1 AS {quote(name)}").columns == [name]


def test_integer_overflowing_double_is_invalid(spark):
    values = [f"1{'0' * 400}", f"1.{'0' * 400}", f"1{'0' * 40}"]
    flags_df = spark.range(1).selectExpr(
        *(text.is_invalid_number(literal(value)) for value in values)
    )
    assert flags_df.first() == (True, False, False)
