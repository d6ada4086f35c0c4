"""Data leakage tests: changing future data or test rows must not affect fitted models or earlier features."""

from hashlib import md5

import pytest

from fitloom.catalog import JOBS
from fitloom.sources.schemas import (
    ITEMS,
    MEASURES,
    PLAN_CAPACITY,
    STUDENTS,
    YEARLY_ACCOUNTS,
)
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import (
    generate_edge_case_rows,
    write_edge_case_tables,
    write_table,
)


def modify_matching_rows(table, predicate, updates):
    rows = [dict(zip(table.columns, row)) for row in generate_edge_case_rows(table)]
    return [tuple((row | updates if predicate(row) else row).values()) for row in rows]


@pytest.fixture(scope="module")
def other_future(tmp_path_factory) -> str:
    def is_in_test_split(student):
        return md5(f"42:{student['idstud']}".encode()).hexdigest()[0] in "0123"

    input_dir = tmp_path_factory.mktemp("other_future")
    write_edge_case_tables(input_dir)
    write_table(
        input_dir,
        STUDENTS,
        modify_matching_rows(
            STUDENTS, is_in_test_split, dict.fromkeys([PLAN_CAPACITY, *ITEMS], 55)
        ),
    )
    # Leave 2015 unchanged because the label for the last training year legitimately uses its GDP.
    modified_accounts = modify_matching_rows(
        YEARLY_ACCOUNTS,
        lambda row: (row["acct_year"] or 0) > 2015,
        dict.fromkeys(MEASURES, "77"),
    )
    write_table(input_dir, YEARLY_ACCOUNTS, modified_accounts)
    return str(input_dir)


@pytest.mark.parametrize(
    "name",
    [
        "growth_lasso",
        "growth_forest",
        "items_standard_scale",
        "selected_items_classifier",
    ],
)
def test_held_out_rows_do_not_leak_into_training(spark, odd_tables, other_future, name):
    baseline_df, modified_df = (
        JOBS[name](spark, input_dir).filter("role = 'train'")
        for input_dir in (odd_tables, other_future)
    )
    assert baseline_df.count() > 50
    assert_same_rows(modified_df, baseline_df, rtol=1e-6)


def test_features_do_not_depend_on_future_years(spark, odd_tables, other_future):
    baseline_df, modified_df = (
        JOBS["growth_features_lasso"](spark, input_dir)
        .filter("acct_year <= 2015")
        .drop("prediction_target")
        for input_dir in (odd_tables, other_future)
    )
    assert baseline_df.filter("acct_year = 2015").count() > 0
    assert baseline_df.exceptAll(modified_df).count() == 0
