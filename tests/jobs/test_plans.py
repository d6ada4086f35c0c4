"""Tests for the query plan properties that determine job cost on large tables."""

import re

import pytest

from fitloom.catalog import JOBS
from tests.support.spark import get_query_plan

# Expected number of shuffles per job.
SHUFFLE_COUNTS = {
    "accounts_bad_cells": 0,
    "account_ratios": 1,
    "common_schools": 1,
    "teacher_school_means": 1,
    "student_answers_long": 1,
    "clinic_simple_ols": 1,
    "series_prior_trend": 1,
    "series_expanding_folds": 1,
    "series_scale_per_fold": 1,
    "series_forecast_metrics": 1,
    "series_generalization_gap": 1,
    "monthly_revenue_trend": 2,
    "accounts_year_check": 2,
    "recession_flags": 2,
    "top_growth_by_year": 3,
}


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_jobs_have_expected_shuffle_count_and_run_in_jvm(spark, odd_tables, name):
    plan = get_query_plan(JOBS[name](spark, odd_tables))
    assert plan.count("Exchange") == SHUFFLE_COUNTS[name]
    assert not re.search("Python|Arrow|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    [
        "series_prior_trend",
        "series_scale_per_fold",
        "growth_ranking",
        "school_benchmark_scores",
    ],
)
def test_large_table_plans_avoid_single_partition_and_cross_join(
    spark, odd_tables, as_if_large, name
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        get_query_plan(JOBS[name](spark, odd_tables)),
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, odd_tables):
    plan = get_query_plan(JOBS["recession_flags"](spark, odd_tables))
    assert "PushedFilters: [IsNotNull(acct_year)]" in plan
    assert (
        "ReadSchema: struct<record_id:bigint,economy_id:bigint,acct_year:int,gdp:string>"
        in plan
    )


def test_superseded_releases_are_dropped_before_shuffle(spark, odd_tables):
    pre_shuffle_plan = get_query_plan(JOBS["account_ratios"](spark, odd_tables)).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
