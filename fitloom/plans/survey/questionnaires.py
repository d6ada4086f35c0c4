"""Join, reshape and export the three questionnaires."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.numbers import finite
from fitloom.functions.sql import literal, quote_all
from fitloom.operators.columns import (
    aggregate,
    with_columns,
    list_columns,
    nullify_non_finite,
    project,
    stack,
)
from fitloom.operators.joins import common_keys, group_means, join_lookup
from fitloom.operators.ranking import add_row_index
from fitloom.runtime import run_concurrently
from fitloom.sources.output import Output
from fitloom.sources.schemas import (
    ITEMS,
    SCHOOL_ANSWERS,
    SCHOOLS,
    STUDENTS,
    TEACHER_MEASURES,
    TEACHERS,
)
from fitloom.sources.tables import read_checked, read_table

SCHOOL_KEYS = ["idschool"]
STUDENT_COLUMNS = tuple(name for name in STUDENTS.columns if name != "submitted_at")
VARIABLES = (*STUDENT_COLUMNS[2:], *TEACHER_MEASURES, *SCHOOL_ANSWERS)

_TABLES = (STUDENTS, TEACHERS, SCHOOLS)


class Questionnaires(NamedTuple):
    """Student, teacher and school head responses, with the school ID as their join key."""

    students: DataFrame
    teachers: DataFrame
    schools: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Questionnaires:
        """Read the three questionnaire tables from an input folder."""
        return cls(*(read_table(spark, folder, table) for table in _TABLES))

    @classmethod
    def read_checked(cls, spark: SparkSession, folder: str) -> Questionnaires:
        """Read the three tables and validate their schemas, raising a descriptive error on a mismatch."""
        return cls(
            *run_concurrently(
                spark,
                *(partial(read_checked, spark, folder, table) for table in _TABLES),
            )
        )

    def column_names(self) -> DataFrame:
        """List each questionnaire's columns in order."""
        column_lists = [
            with_columns(list_columns(df), questionnaire=literal(name))
            for name, df in self._asdict().items()
        ]
        return reduce(DataFrame.union, column_lists).coalesce(1)

    def combined(self) -> DataFrame:
        """Inner join student rows with their school's teacher means and school head answers."""
        students = nullify_non_finite(project(self.students, *STUDENT_COLUMNS))
        school_context = build_school_context(self.teachers, self.schools)
        joined = join_lookup(
            students, school_context, SCHOOL_KEYS, max_rows=self.schools.count()
        )
        return project(joined, "idstud", *SCHOOL_KEYS, *VARIABLES)


def build_school_context(teachers: DataFrame, schools: DataFrame) -> DataFrame:
    """Return one row of teacher means and school head answers for each school present in both tables."""
    return group_means(teachers, SCHOOL_KEYS, TEACHER_MEASURES).join(
        project(schools, *SCHOOL_KEYS, *SCHOOL_ANSWERS), SCHOOL_KEYS
    )


def write_survey_table(spark: SparkSession, folder: str, writer: Output) -> DataFrame:
    """Validate and join the questionnaires, then write ``survey_table`` and the list of their ``columns``."""
    questionnaires = Questionnaires.read_checked(spark, folder)
    return writer.tables(
        survey_table=questionnaires.combined, columns=questionnaires.column_names
    )["survey_table"]


def survey_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write an analysis table of students enriched with their school's teacher means and school head answers."""
    return write_survey_table(spark, folder, Output(spark, output))


def common_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Return the schools that appear in all three questionnaires."""
    return common_keys(Questionnaires.read(spark, folder), SCHOOL_KEYS)


def survey_join_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count schools, students and teachers by which questionnaires contain the school, to show what the join drops.

    Rows with a null school ID form the group in which all three flags are false.
    """
    students, teachers, schools = Questionnaires.read(spark, folder)
    student_counts = aggregate(students, [*SCHOOL_KEYS, "idstud"], copies="count(*)")
    respondents = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            project(student_counts, *SCHOOL_KEYS, "copies"),
            project(teachers, *SCHOOL_KEYS, teacher="true"),
            project(schools.filter("idschool IS NOT NULL"), *SCHOOL_KEYS, head="true"),
        ],
    )
    school_counts = aggregate(
        respondents,
        SCHOOL_KEYS,
        in_students="idschool IS NOT NULL AND count(copies) > 0",
        in_teachers="idschool IS NOT NULL AND count(teacher) > 0",
        in_schools="count(head) > 0",
        student_rows="coalesce(sum(copies), 0)",
        n_students="count(copies)",
        teacher_rows="count(teacher)",
    )
    sum_exprs = {
        name: f"sum({name})" for name in ("student_rows", "n_students", "teacher_rows")
    }
    return aggregate(
        school_counts,
        ["in_students", "in_teachers", "in_schools"],
        n_schools="count(idschool)",
        **sum_exprs,
    )


def teacher_school_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and valid response count of both teacher measures for each school."""
    return group_means(
        read_table(spark, folder, TEACHERS),
        SCHOOL_KEYS,
        TEACHER_MEASURES,
        teacher_rows="count(*)",
        n_indiv=f"count({finite('it05f_indiv')})",
        n_indep=f"count({finite('it06d_indep')})",
    )


def student_answers_long(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate submissions and unpivot them to one row per student and answered item."""
    students = project(
        read_table(spark, folder, STUDENTS), "idstud", *SCHOOL_KEYS, *ITEMS
    )
    id_columns = ["idstud", *SCHOOL_KEYS]
    item_schema = ", ".join(f"{name} {STUDENTS.columns[name]}" for name in ITEMS)
    # Serialize to CSV to reduce shuffle size: a rating takes eight bytes as a column but only two as text.
    serialized = project(
        students, *id_columns, answers=f"to_csv(struct({quote_all(ITEMS)}))"
    ).distinct()
    deduplicated = with_columns(
        serialized, answers=f"from_csv(answers, {literal(item_schema)})"
    ).select(*id_columns, "answers.*")
    return stack(deduplicated, id_columns, ITEMS, "item", "answer").filter(
        "answer IS NOT NULL"
    )


def students_csv_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export students to CSV with a leading ``row_index`` ordered by student ID, and return the data read back."""
    indexed = add_row_index(
        read_table(spark, folder, STUDENTS), ["idstud"], "row_index"
    )
    export_df = nullify_non_finite(project(indexed, "row_index", *STUDENTS.columns))
    return Output(spark, output).csv("students_csv", export_df)
