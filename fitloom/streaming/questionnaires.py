"""Incrementally ingest questionnaires while survey fieldwork is in progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.models.components import fit_components, load_components
from fitloom.models.logistic import coefficient_table, load_logistic
from fitloom.operators.columns import with_columns, fill_missing, project
from fitloom.operators.joins import group_means, join_lookup
from fitloom.plans.survey.classifiers import fit_classifier
from fitloom.plans.survey.questionnaires import SCHOOL_KEYS, build_school_context
from fitloom.plans.survey.training import read_labelled_items
from fitloom.runtime import run_concurrently, materialize
from fitloom.sources.output import Output
from fitloom.sources.schemas import (
    ITEMS,
    PLAN_CAPACITY,
    SCHOOLS,
    STUDENTS,
    TEACHER_MEASURES,
    TEACHERS,
)
from fitloom.sources.stored_table import Batch, StoredTable
from fitloom.sources.tables import read_table
from fitloom.streaming.runner import process_available_batches, read_stream

_SCORES_SCHEMA = """idstud long, idschool long, submitted_at timestamp_ntz,
    predicted int, top_probability double, t2 double, is_outlier boolean"""


def stream_teacher_means(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert each school's running means of the teacher measures into ``means``."""
    writer = Output(spark, output)
    running_means = group_means(
        read_stream(spark, folder, TEACHERS),
        SCHOOL_KEYS,
        TEACHER_MEASURES,
        teacher_rows="count(*)",
        last_submitted_at="max(submitted_at)",
    )
    running_means = project(
        running_means,
        *SCHOOL_KEYS,
        "teacher_rows",
        *TEACHER_MEASURES,
        "last_submitted_at",
    )
    means = StoredTable(spark, writer.path("means"), running_means.schema, "idschool")

    def write_batch(batch: Batch, updates: DataFrame) -> None:
        means.upsert(batch, materialize(updates), SCHOOL_KEYS, version=["teacher_rows"])

    process_available_batches(running_means, writer, write_batch, mode="update")
    return means.read()


def stream_student_context(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming students, enrich them with school context and append them to ``students``."""
    writer = Output(spark, output)
    school_context = materialize(
        build_school_context(
            read_table(spark, folder, TEACHERS), read_table(spark, folder, SCHOOLS)
        )
    )
    school_count = school_context.count()
    student_stream = project(
        read_stream(spark, folder, STUDENTS),
        "idstud",
        *SCHOOL_KEYS,
        "submitted_at",
        PLAN_CAPACITY,
    )
    schema = StructType(
        student_stream.schema.fields + school_context.drop(*SCHOOL_KEYS).schema.fields
    )
    students = StoredTable(spark, writer.path("students"), schema, "idstud")

    def write_batch(batch: Batch, new_students: DataFrame) -> None:
        students.append(
            batch,
            join_lookup(
                materialize(new_students),
                school_context,
                SCHOOL_KEYS,
                max_rows=school_count,
            ),
        )

    process_available_batches(
        _deduplicate_students(student_stream.filter("idschool IS NOT NULL")),
        writer,
        write_batch,
    )
    return students.read()


def stream_survey_scoring(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict each incoming student's planning capacity, flag outliers and append the results to ``scores``.

    The first run with training data trains and saves the ``classifier`` and ``components``;
    later runs reuse them. Until then, incoming files are left unprocessed.
    """
    writer = Output(spark, output)
    scores = StoredTable(spark, writer.path("scores"), _SCORES_SCHEMA, "idstud")
    if not writer.has("classifier") and not _train_and_save_survey_models(
        read_labelled_items(spark, folder), writer
    ):
        return scores.read()
    classifier = load_logistic(writer.read("classifier"))
    components = load_components(writer.read("components"))

    def write_batch(batch: Batch, new_students: DataFrame) -> None:
        scored = classifier.predict(fill_missing(materialize(new_students), ITEMS))
        unflagged = with_columns(scored, t2="double(NULL)", is_outlier="boolean(NULL)")
        scores.append(
            batch, components.flag_outliers(scored) if components.kept else unflagged
        )

    student_stream = project(
        read_stream(spark, folder, STUDENTS),
        "idstud",
        *SCHOOL_KEYS,
        "submitted_at",
        *ITEMS,
    )
    process_available_batches(
        _deduplicate_students(student_stream), writer, write_batch
    )
    return scores.read()


def _deduplicate_students(students: DataFrame) -> DataFrame:
    """Deduplicate by student ID without a watermark. Each batch looks up only its own IDs in the state store."""
    return students.dropDuplicates(["idstud"])


def _train_and_save_survey_models(students: DataFrame, writer: Output) -> bool:
    """Train and save both models, returning whether there was any training data.

    The classifier is saved last, so its presence guarantees that both models were saved.
    """
    classifier, components = run_concurrently(
        writer.spark,
        lambda: fit_classifier(students),
        lambda: fit_components(students, ITEMS),
    )
    if classifier:
        writer.table("components", components.model_table(writer.spark))
        writer.table("classifier", coefficient_table(writer.spark, classifier))
    return classifier is not None
