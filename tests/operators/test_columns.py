from math import inf, nan

import pytest

from fitloom.operators import columns
from fitloom.runtime import create_parameter_table


@pytest.fixture
def table(spark):
    rows = [(1, 2.0, nan), (2, None, inf), (3, 4.0, 5.0)]
    return create_parameter_table(
        spark, rows, "id int, `Personal saving` double, `saving.1` double"
    )


def test_columns_are_replaced_in_place_or_appended(table):
    derived_df = columns.with_columns(
        table, twice="2 * id", **{"Personal saving": "id + 10"}
    )
    assert derived_df.columns == [*table.columns, "twice"]
    assert (derived_df.first()[1], derived_df.first().twice) == (11, 2)
    assert (
        columns.transform_columns(
            table, ["saving.1"], lambda c: f"-{c}", "_negated"
        ).tail(1)[0][3]
        == -5.0
    )


def test_drop_columns_rejects_unknown_column(table):
    assert columns.drop_columns(table, ["saving.1"]).columns == [
        "id",
        "Personal saving",
    ]
    with pytest.raises(ValueError, match="savings"):
        columns.drop_columns(table, ["savings"])


def test_missing_values_are_nullified_filled_or_dropped(table):
    clean_df = columns.nullify_non_finite(table)
    assert clean_df.collect() == [(1, 2.0, None), (2, None, None), (3, 4.0, 5.0)]
    assert columns.fill_missing(clean_df, ["saving.1"]).collect() == [
        (1, 2.0, 0.0),
        (2, None, 0.0),
        (3, 4.0, 5.0),
    ]
    assert [row.id for row in columns.drop_incomplete(table).collect()] == [3]
    assert [
        row.id for row in columns.drop_incomplete(table, ["Personal saving"]).collect()
    ] == [1, 3]


def test_stack_preserves_column_names_and_nulls(table):
    stacked_df = columns.stack(
        table.filter("id = 2"), ["id"], table.columns[1:], "name", "value"
    )
    assert stacked_df.collect() == [(2, "Personal saving", None), (2, "saving.1", inf)]


def test_columns_are_listed_in_schema_order(table):
    actual = columns.list_columns(table).collect()
    assert actual == [
        (0, "id", "int"),
        (1, "Personal saving", "double"),
        (2, "saving.1", "double"),
    ]
