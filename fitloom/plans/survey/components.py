"""Reduce the difficulty items to the principal components that explain 85% of their variance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.models.components import fit_components
from fitloom.operators.columns import project
from fitloom.plans.survey.training import read_labelled_items
from fitloom.sources.schemas import ITEMS


def pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each component's explained variance and whether it is retained."""
    return fit_components(read_labelled_items(spark, folder), ITEMS).variance_table(
        spark
    )


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's loadings on the retained components."""
    components = fit_components(read_labelled_items(spark, folder), ITEMS)
    return components.loading_table(spark).withColumnRenamed("feature", "item")


def pca_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's scores on the retained components; columns for the other components are null."""
    students = read_labelled_items(spark, folder)
    components = fit_components(students, ITEMS)
    score_exprs = {
        f"pc{k}": f"pc{k}" if k <= components.kept else "double(NULL)"
        for k in range(1, len(ITEMS) + 1)
    }
    return project(components.add_scores(students), "idstud", **score_exprs)


def pca_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag outliers using Hotelling's T-squared on the ``k`` retained components, at the 5% significance level."""
    students = read_labelled_items(spark, folder)
    components = fit_components(students, ITEMS)
    flagged = components.flag_outliers(students)
    return flagged.selectExpr(
        "idstud", f"{components.kept} AS k", "t2", "p_value", "is_outlier"
    )
