"""Compare jobs with their reference SQL on sample tables and, using the large-table code paths, on edge-case tables."""

import pytest

from fitloom.catalog import JOBS
from fitloom.plans.accounts import sql as accounts
from fitloom.plans.heights import sql as heights
from fitloom.plans.indicators import sql as indicators
from fitloom.plans.survey import sql as survey
from tests.support.compare import assert_same_rows, run_sql

SQL_BY_JOB = {
    "survey_table": survey.SURVEY_TABLE,
    "common_schools": survey.COMMON_SCHOOLS,
    "survey_join_losses": survey.JOIN_LOSSES,
    "teacher_school_means": survey.TEACHER_SCHOOL_MEANS,
    "student_answers_long": survey.STUDENT_ANSWERS_LONG,
    "students_csv_export": survey.NUMBERED_STUDENTS,
    "survey_correlations": survey.SURVEY_CORRELATIONS,
    "item_correlations": survey.ITEM_CORRELATIONS,
    "school_item_correlations": survey.SCHOOL_ITEM_CORRELATIONS,
    "survey_describe": survey.SURVEY_DESCRIBE,
    "survey_null_counts": survey.SURVEY_NULL_COUNTS,
    "weighted_training_table": survey.WEIGHTED_TRAINING_TABLE,
    "items_standard_scale": survey.STANDARDISED_ITEMS,
    "school_confusion_counts": survey.SCHOOL_CONFUSION_COUNTS,
    "school_benchmark_scores": survey.SCHOOL_BENCHMARK_SCORES,
    "accounts_bad_cells": accounts.BAD_CELLS,
    "accounts_year_check": accounts.YEAR_CHECK,
    "accounts_revision_upsert": accounts.CURRENT_ACCOUNTS,
    "account_ratios": accounts.ACCOUNT_RATIOS,
    "recession_flags": accounts.RECESSION_FLAGS,
    "growth_ranking": accounts.GROWTH_RANKING,
    "top_growth_by_year": accounts.TOP_GROWTH_BY_YEAR,
    "growth_residual_report": accounts.GROWTH_RESIDUAL_REPORT,
    "accounts_robust_scale": accounts.ROBUST_SCALED_LEVELS,
    "growth_features_lasso": accounts.GROWTH_FEATURES_LASSO,
    "growth_features_forest": accounts.GROWTH_FEATURES_FOREST,
    "growth_feature_correlations": accounts.GROWTH_FEATURE_CORRELATIONS,
    "series_repeated_times": indicators.REPEATED_TIMES,
    "series_after_warm_up": indicators.AFTER_WARM_UP,
    "series_growth_rates": indicators.GROWTH_RATES,
    "series_lags_and_lead": indicators.LAGS_AND_LEAD,
    "series_log_growth_target": indicators.LOG_GROWTH_TARGET,
    "series_rolling_stats": indicators.ROLLING_STATS,
    "series_prior_trend": indicators.PRIOR_TREND,
    "series_expanding_folds": indicators.EXPANDING_FOLDS,
    "series_scale_per_fold": indicators.SCALE_PER_FOLD,
    "series_forecast_metrics": indicators.FORECAST_METRICS,
    "series_generalization_gap": indicators.GENERALIZATION_GAP,
    "monthly_revenue_trend": indicators.MONTHLY_REVENUE_TREND,
    "height_scatter_bins": heights.SCATTER_BINS,
    "clinic_simple_ols": heights.CLINIC_LINES,
    "height_batch_scoring": heights.SCORED_CHILDREN,
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_sample_tables(spark, tables, name):
    assert_same_rows(JOBS[name](spark, tables), run_sql(tables, SQL_BY_JOB[name]))


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_edge_case_tables(spark, odd_tables, as_if_large, name):
    assert_same_rows(
        JOBS[name](spark, odd_tables), run_sql(odd_tables, SQL_BY_JOB[name])
    )
