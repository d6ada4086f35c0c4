"""Summary statistics and correlations for the questionnaire variables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.numbers import round_half_even
from fitloom.operators.columns import with_columns, fill_missing
from fitloom.operators.moments import correlations
from fitloom.operators.profile import describe, null_counts, approx_cumulative_distinct
from fitloom.plans.survey.questionnaires import SCHOOL_KEYS, VARIABLES, Questionnaires
from fitloom.sources.schemas import ITEMS, STUDENTS
from fitloom.sources.tables import read_table

_ITEM_PAIR_RENAMES = {"col_a": "item_a", "col_b": "item_b"}


def variable_correlations(combined: DataFrame) -> DataFrame:
    """Compute correlations between all variables in the combined table, rounded to two decimal places."""
    return with_columns(
        correlations(combined, VARIABLES), correlation=round_half_even("correlation", 2)
    )


def survey_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate all student, teacher and school variables to two decimal places, with pairwise deletion of nulls."""
    return variable_correlations(Questionnaires.read(spark, folder).combined())


def item_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of the difficulty items, filling missing answers with 0 to match the model inputs."""
    answers = fill_missing(Questionnaires.read(spark, folder).combined(), ITEMS)
    return correlations(answers, ITEMS, pairwise=False).withColumnsRenamed(
        _ITEM_PAIR_RENAMES
    )


def school_item_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the upper triangle of the item correlation matrix for each school, using all of its students."""
    answers = fill_missing(
        read_table(spark, folder, STUDENTS).filter("idschool IS NOT NULL"), ITEMS
    )
    return (
        correlations(answers, ITEMS, SCHOOL_KEYS, pairwise=False)
        .filter("col_a < col_b")
        .withColumnsRenamed(_ITEM_PAIR_RENAMES)
    )


def survey_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each variable in the combined table."""
    return describe(Questionnaires.read(spark, folder).combined(), VARIABLES)


def survey_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each column of the combined table."""
    return null_counts(Questionnaires.read(spark, folder).combined())


def approx_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Track fieldwork by day with cumulative row counts and approximate distinct counts of students and schools."""
    students = with_columns(
        read_table(spark, folder, STUDENTS), submitted_on="date(submitted_at)"
    )
    return approx_cumulative_distinct(
        students, "submitted_on", students_so_far="idstud", schools_so_far="idschool"
    )
