"""Build training data from the questionnaires: imputed items, labels, train/test split, weights and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.columns import fill_missing, project
from fitloom.operators.joins import common_keys, join_lookup
from fitloom.operators.scaling import fit_standard_scaler, scale_columns
from fitloom.operators.splits import (
    IS_TRAIN,
    add_balanced_weights,
    hash_split,
    random_split,
)
from fitloom.plans.survey.questionnaires import SCHOOL_KEYS, Questionnaires
from fitloom.runtime import materialize
from fitloom.sources.output import Output
from fitloom.sources.schemas import ITEMS, PLAN_CAPACITY, STUDENTS
from fitloom.sources.tables import read_table


def build_labelled_items(combined_df: DataFrame) -> DataFrame:
    """Return each student's items, ``label`` and train/test ``role``. Missing answers get their own category, 0."""
    answers_df = project(
        combined_df, "idstud", *SCHOOL_KEYS, *ITEMS, label=PLAN_CAPACITY
    )
    return hash_split(fill_missing(answers_df, [*ITEMS, "label"]), "idstud")


def read_labelled_items(spark: SparkSession, folder: str) -> DataFrame:
    """Build and checkpoint labelled items for students whose school has both teacher and principal responses."""
    students_df, teachers_df, schools_df = Questionnaires.read(spark, folder)
    answers_df = project(students_df, "idstud", *SCHOOL_KEYS, *ITEMS, PLAN_CAPACITY)
    matched_df = join_lookup(
        answers_df, common_keys([teachers_df, schools_df], SCHOOL_KEYS), SCHOOL_KEYS
    )
    return materialize(build_labelled_items(matched_df))


def student_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly assign distinct students to an exact 75/25 train/test split."""
    return random_split(
        project(read_table(spark, folder, STUDENTS), "idstud", *SCHOOL_KEYS).distinct(),
        ["idstud"],
    )


def weighted_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build classifier input: items, label, balanced class weights and a split that is stable as data is added."""
    weighted_df = add_balanced_weights(read_labelled_items(spark, folder), "label")
    return project(weighted_df, "idstud", "role", "label", "weight", *ITEMS)


def items_standard_scale(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Standardise all students' items with training-set means and standard deviations, saved to ``scaling``."""
    students_df = project(read_labelled_items(spark, folder), "idstud", "role", *ITEMS)
    scaling_df = Output(spark, output).table(
        "scaling", fit_standard_scaler(students_df.filter(IS_TRAIN), ITEMS)
    )
    return scale_columns(students_df, scaling_df)
