"""Check that jobs without reference SQL return the same result on the small-table and large-table code paths."""

import pytest

from fitloom.catalog import JOBS
from fitloom.runtime import BROADCAST_ROWS, CHUNK_ROWS
from tests.support.compare import assert_same_rows
from tests.support.spark import settings


@pytest.mark.parametrize(
    "name",
    [
        "student_random_split",
        "pca_outliers",
        "tree_class_predictions",
        "lasso_penalty_search",
        "next_year_growth_forecast",
        "forest_out_of_bag",
        "stream_student_context",
    ],
)
def test_result_is_independent_of_size_thresholds(spark, odd_tables, name):
    expected = JOBS[name](spark, odd_tables).toArrow()
    with settings(spark, {CHUNK_ROWS.setting: 60, BROADCAST_ROWS.setting: 3}):
        assert_same_rows(JOBS[name](spark, odd_tables), expected)
