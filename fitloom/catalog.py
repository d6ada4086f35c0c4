"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fitloom.plans import untyped
from fitloom.plans.accounts import (
    consumption,
    growth,
    loading,
    releases,
    reports,
    strict_loading,
    vintages,
)
from fitloom.plans.heights import study
from fitloom.plans.indicators import features, revenue, validation
from fitloom.plans.survey import (
    classifiers,
    components,
    profiles,
    questionnaires,
    training,
)
from fitloom.streaming import accounts as account_streams
from fitloom.streaming import heights as height_streams
from fitloom.streaming import indicators as indicator_streams
from fitloom.streaming import questionnaires as questionnaire_streams

_ALL_JOBS = (
    questionnaires.survey_table,
    questionnaires.common_schools,
    questionnaires.survey_join_losses,
    questionnaires.teacher_school_means,
    questionnaires.student_answers_long,
    questionnaires.students_csv_export,
    profiles.survey_correlations,
    profiles.item_correlations,
    profiles.school_item_correlations,
    profiles.survey_describe,
    profiles.survey_null_counts,
    profiles.approx_key_counts,
    training.student_random_split,
    training.weighted_training_table,
    training.items_standard_scale,
    components.pca_variance,
    components.pca_loadings,
    components.pca_scores,
    components.pca_outliers,
    classifiers.survey_classifier,
    classifiers.logistic_coefficients,
    classifiers.survey_class_probabilities,
    classifiers.survey_class_report,
    classifiers.survey_confusion_counts,
    classifiers.survey_accuracy_log_loss,
    classifiers.tree_feature_selection,
    classifiers.tree_class_predictions,
    classifiers.selected_items_classifier,
    classifiers.school_confusion_counts,
    classifiers.school_benchmark_scores,
    loading.accounts_csv_load,
    strict_loading.accounts_strict_load,
    untyped.csv_inferred_load,
    loading.workbook_load,
    loading.csv_column_catalog,
    loading.csv_delivery_check,
    loading.workbook_delivery_check,
    releases.accounts_bad_cells,
    releases.accounts_year_check,
    releases.accounts_revision_upsert,
    reports.account_ratios,
    reports.recession_flags,
    reports.growth_ranking,
    reports.top_growth_by_year,
    reports.growth_residual_report,
    reports.accounts_robust_scale,
    reports.approx_account_quartiles,
    growth.growth_features_lasso,
    growth.growth_features_forest,
    growth.growth_feature_correlations,
    growth.growth_lasso,
    growth.lasso_penalty_search,
    growth.lasso_coefficients,
    growth.next_year_growth_forecast,
    growth.lasso_by_economy,
    growth.growth_forest,
    growth.forest_importances,
    growth.forest_out_of_bag,
    growth.forest_by_economy,
    growth.growth_model_comparison,
    vintages.growth_realtime_backtest,
    consumption.consumption_features,
    consumption.consumption_forest,
    consumption.consumption_importances,
    consumption.consumption_out_of_bag,
    consumption.forest_tree_nodes,
    consumption.forest_walk_forward,
    consumption.stored_forest_forecast,
    features.series_repeated_times,
    features.series_after_warm_up,
    features.series_growth_rates,
    features.series_lags_and_lead,
    features.series_log_growth_target,
    features.series_rolling_stats,
    features.series_prior_trend,
    validation.series_expanding_folds,
    validation.series_scale_per_fold,
    validation.approx_series_robust_scale,
    validation.series_forecast_metrics,
    validation.series_generalization_gap,
    revenue.monthly_revenue_trend,
    study.regression_study,
    study.ols_fit_summary,
    study.height_scatter_bins,
    study.clinic_simple_ols,
    study.clinic_multiple_ols,
    study.height_batch_scoring,
    account_streams.stream_account_files,
    account_streams.stream_growth_features,
    indicator_streams.stream_series_trend,
    questionnaire_streams.stream_teacher_means,
    questionnaire_streams.stream_student_context,
    questionnaire_streams.stream_survey_scoring,
    height_streams.stream_height_regression,
    height_streams.stream_daily_model_error,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}
