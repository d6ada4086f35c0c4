"""Height regressions, fitted on all children and per clinic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from fitloom.functions.sql import literal
from fitloom.functions.text import recode
from fitloom.models.least_squares import (
    LeastSquares,
    fit_least_squares,
    moments_aggregate,
    solve_least_squares,
)
from fitloom.models.linear import LinearModel, load_model, model_table, predict
from fitloom.models.lines import fit_lines
from fitloom.operators.columns import (
    aggregate,
    with_columns,
    nullify_non_finite,
    project,
    stack,
)
from fitloom.operators.profile import extent_sql, scatter_bins
from fitloom.operators.quantiles import quantiles
from fitloom.runtime import CHUNK_ROWS, materialize
from fitloom.sources.output import Output
from fitloom.sources.schemas import CHILD_HEIGHTS
from fitloom.sources.tables import read_checked, read_table

HEIGHT = "height_feet"
# Numeric encoding of sex, and the predictors of the study's two models.
SEX_CODES = {"M": 0, "F": 1}
MODELS = {
    "simple": ("age_months",),
    "multiple": ("age_months", "height_birth_feet", "sex"),
}

_STUDY_COLUMNS = (HEIGHT, "age_months", "biological_sex", "height_birth_feet")
_RESIDUAL_QUANTILES = {
    "resid_min": 0.0,
    "resid_q1": 0.25,
    "resid_median": 0.5,
    "resid_q3": 0.75,
    "resid_max": 1.0,
}
_CLINIC_KEYS = ["clinic_id"]


def prepare_children(measurements: DataFrame) -> DataFrame:
    """Replace non-finite values with null and add a numerically encoded ``sex`` column."""
    return with_columns(
        nullify_non_finite(measurements), sex=recode("biological_sex", SEX_CODES)
    )


def _read_children(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_children(read_table(spark, folder, CHILD_HEIGHTS))


def _fit_models(children: DataFrame) -> tuple[dict[str, LeastSquares], int, Row]:
    """Fit both models in one scan and return the fits by name, the input row count and the scatter plot extent."""
    moments = {
        name: moments_aggregate(HEIGHT, predictors)
        for name, predictors in MODELS.items()
    }
    stats = materialize(
        aggregate(
            children,
            **moments,
            rows="count(*)",
            extent=extent_sql("age_months", HEIGHT),
        )
    )
    fits = {
        name: solve_least_squares(stats, name, predictors).computed()
        for name, predictors in MODELS.items()
    }
    return fits, *stats.select("rows", "extent").first()


def _union_by_model(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        [
            df.selectExpr(f"{literal(name)} AS model", "*")
            for name, df in tables.items()
        ],
    )


def _summarize_fits(
    children: DataFrame, fits: dict[str, LeastSquares], row_count: int
) -> DataFrame:
    models = {name: fit.model() for name, fit in fits.items()}
    residual_exprs = {
        name: f"{HEIGHT} - {model.prediction if model else 'NULL'}"
        for name, model in models.items()
    }
    residuals = stack(
        project(children, **residual_exprs),
        (),
        list(residual_exprs),
        "model",
        "residual",
    )
    is_single_chunk = row_count <= CHUNK_ROWS.of(children.sparkSession)
    residual_quantiles = quantiles(
        residuals,
        "residual",
        _RESIDUAL_QUANTILES,
        ["model"],
        short=is_single_chunk,
        few=True,
    )
    summaries = residual_quantiles.join(
        broadcast(_union_by_model({name: fit.summary() for name, fit in fits.items()})),
        "model",
    )
    metric_columns = ["residual_se", "r2", "adj_r2", "f_value", "p_value"]
    return project(
        summaries,
        "model",
        "n",
        "df_model",
        "df_residual",
        *_RESIDUAL_QUANTILES,
        *metric_columns,
    )


def _bin_age_and_height(children: DataFrame, extent: Row | None = None) -> DataFrame:
    grid = scatter_bins(children, "age_months", HEIGHT, bins=20, extent=extent)
    return grid.toDF("age_bin", "height_bin", "age_from", "height_from", "n")


def regression_study(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the height study: regress height on age, then on age, birth length and sex, and test each term.

    Writes ``coefficients``, the ``scatter`` grid and each model's ``fit_summary``. Returns ``coefficients``.
    """
    children = prepare_children(
        read_checked(spark, folder, CHILD_HEIGHTS, _STUDY_COLUMNS)
    )
    fits, row_count, extent = _fit_models(children)
    return Output(spark, output).tables(
        coefficients=lambda: _union_by_model(
            {name: fit.coefficients() for name, fit in fits.items()}
        ),
        scatter=lambda: _bin_age_and_height(children, extent),
        fit_summary=lambda: with_columns(
            _summarize_fits(children, fits, row_count), rows_left_out=f"{row_count} - n"
        ),
    )["coefficients"]


def ols_fit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's residual quartiles, residual standard error, R-squared and overall F-test."""
    children = _read_children(spark, folder)
    fits, row_count, _ = _fit_models(children)
    return _summarize_fits(children, fits, row_count)


def height_scatter_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 20 by 20 histogram of age and height, since there are too many points for a scatter plot."""
    return _bin_age_and_height(_read_children(spark, folder))


def clinic_simple_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a simple linear regression of height on age for each clinic."""
    return fit_lines(
        _read_children(spark, folder).filter("clinic_id IS NOT NULL"),
        "age_months",
        HEIGHT,
        _CLINIC_KEYS,
    )


def clinic_multiple_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full model's coefficients and significance tests per clinic, omitting each clinic's collinear terms."""
    children = _read_children(spark, folder).filter("clinic_id IS NOT NULL")
    return fit_least_squares(
        children, HEIGHT, MODELS["multiple"], _CLINIC_KEYS
    ).coefficients()


def train_and_save_height_model(
    spark: SparkSession, folder: str, writer: Output
) -> DataFrame:
    """Fit the full model on all children and write it to the ``model`` table."""
    model = fit_least_squares(
        _read_children(spark, folder), HEIGHT, MODELS["multiple"]
    ).model()
    return writer.table("model", model_table(spark, model))


def score_children(children: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add the ``predicted`` and ``actual`` height and their ``residual``."""
    return with_columns(
        predict(children, model), actual=HEIGHT, residual=f"{HEIGHT} - predicted"
    )


def height_batch_scoring(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload the full model, then score all children, including those with no measured height."""
    model = load_model(
        train_and_save_height_model(spark, folder, Output(spark, output))
    )
    return project(
        score_children(_read_children(spark, folder), model),
        "child_id",
        "sex",
        "predicted",
        "residual",
    )
