"""Predict a student's capacity to plan their schoolwork from the difficulties that they report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.numbers import round_half_even
from fitloom.functions.sql import literal
from fitloom.models.components import fit_components
from fitloom.models.logistic import LogisticModel, coefficient_table, fit_logistic
from fitloom.models.lookup import predict_by_lookup
from fitloom.models.trees.classifier import ClassificationTree, fit_tree
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.operators.metrics import (
    ACCURACY,
    LOG_LOSS,
    accuracy,
    classification_report,
    classification_summary,
    confusion_counts,
)
from fitloom.operators.splits import IS_TEST, IS_TRAIN
from fitloom.plans.survey.profiles import variable_correlations
from fitloom.plans.survey.questionnaires import SCHOOL_KEYS, write_survey_table
from fitloom.plans.survey.training import build_labelled_items, read_labelled_items
from fitloom.runtime import run_concurrently, materialize, create_parameter_table
from fitloom.sources.output import Output
from fitloom.sources.schemas import ITEMS

# The items used as classifier features, and the importance threshold for tree-based feature selection.
MODEL_ITEMS = ("is17a", "is17c", "is17e")
IMPORTANCE_THRESHOLD = 0.08


def fit_classifier(students: DataFrame) -> LogisticModel | None:
    """Fit the study's logistic regression on the training set, or return None if that set is empty."""
    return fit_logistic(students.filter(IS_TRAIN), MODEL_ITEMS, "label")


def _classify_students(students: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Add the prediction columns and ``label_probability``; the result is empty if ``model`` is None."""
    if model is None:
        placeholder_exprs = {
            "probabilities": "array(0D)",
            "predicted": "0",
            "top_probability": "0D",
            "label_probability": "0D",
        }
        return with_columns(students.limit(0), **placeholder_exprs)
    return with_columns(
        model.predict(students), label_probability=model.probability_of("label")
    )


def _fit_item_tree(students: DataFrame) -> ClassificationTree:
    return fit_tree(students.filter(IS_TRAIN), ITEMS, "label")


def _item_importances(tree: ClassificationTree) -> DataFrame:
    importances = tree.importances().withColumnRenamed("feature", "item")
    return with_columns(
        importances, selected=f"importance > {literal(IMPORTANCE_THRESHOLD)}"
    )


def survey_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the school study: join and profile the questionnaires, then predict planning capacity.

    Writes and returns ``predictions``. Also writes ``survey_table``, ``columns``, ``correlations``,
    ``component_variance``, ``important_items``, ``classes``, ``test_probabilities`` (in class
    order), ``accuracy`` and ``class_report``.
    """
    writer = Output(spark, output)
    combined = write_survey_table(spark, folder, writer)
    students = materialize(build_labelled_items(combined))

    def compute_component_variance() -> DataFrame:
        retained_components = (
            fit_components(students, ITEMS).variance_table(spark).filter("kept")
        )
        return project(
            retained_components,
            "component",
            variance_share=round_half_even("variance_share", 3),
        )

    def write_exploratory_tables() -> None:
        writer.tables(
            important_items=lambda: _item_importances(_fit_item_tree(students)).filter(
                "selected"
            ),
            correlations=lambda: variable_correlations(combined),
            component_variance=compute_component_variance,
        )

    def train_and_evaluate() -> DataFrame:
        model = fit_classifier(students)
        classes = model.classes.values if model else ()
        prediction_columns = [
            "role",
            "label",
            "predicted",
            "top_probability",
            "label_probability",
        ]
        scored = materialize(
            project(
                _classify_students(students, model),
                "idstud",
                *SCHOOL_KEYS,
                *prediction_columns,
                "probabilities",
            )
        )
        confusion_matrix = materialize(confusion_counts(scored, ["role"]))
        return writer.tables(
            predictions=project(scored, "idstud", *SCHOOL_KEYS, *prediction_columns),
            classes=create_parameter_table(
                spark, enumerate(classes), "position int, label int"
            ),
            test_probabilities=project(
                scored.filter(IS_TEST), "idstud", "probabilities"
            ),
            accuracy=lambda: accuracy(confusion_matrix, ["role"], weight="n"),
            class_report=lambda: classification_report(
                confusion_matrix.filter(IS_TEST), weight="n"
            ),
        )["predictions"]

    return run_concurrently(spark, train_and_evaluate, write_exploratory_tables)[0]


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classifier's coefficients and class weights for model interpretation."""
    return coefficient_table(spark, fit_classifier(read_labelled_items(spark, folder)))


def survey_class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted class probabilities for the test set, with one row per student and class."""
    students = read_labelled_items(spark, folder)
    model = fit_classifier(students)
    classes_expr = (
        f"cast({literal(model.classes.values if model else ())} AS array<int>)"
    )
    explode_expr = (
        f"inline(arrays_zip({classes_expr}, probabilities)) AS (class, probability)"
    )
    return _classify_students(students.filter(IS_TEST), model).selectExpr(
        "idstud", "label", explode_expr
    )


def survey_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the classifier's precision, recall, F-score and support per class on the test set."""
    students = read_labelled_items(spark, folder)
    return classification_report(
        _classify_students(students.filter(IS_TEST), fit_classifier(students))
    )


def survey_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the classifier's confusion matrix counts for the training and test sets."""
    students = read_labelled_items(spark, folder)
    return confusion_counts(
        _classify_students(students, fit_classifier(students)), ["role"]
    )


def survey_accuracy_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the classifier's accuracy and log loss per split, along with the majority-class baseline accuracy."""
    students = read_labelled_items(spark, folder)
    model = fit_classifier(students)
    return aggregate(
        _classify_students(students, model),
        ["role"],
        n="count(*)",
        accuracy=ACCURACY,
        log_loss=LOG_LOSS,
        majority_accuracy=f"avg(double(label = {literal(model and model.classes.commonest)}))",
    )


def tree_feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Rank items by feature importance in a fully grown decision tree, and flag those above the threshold."""
    return _item_importances(_fit_item_tree(read_labelled_items(spark, folder)))


def tree_class_predictions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict with a fully grown decision tree on all items. Writes ``predictions`` and ``accuracy`` per split."""
    writer = Output(spark, output)
    students = read_labelled_items(spark, folder)
    scored = project(
        _fit_item_tree(students).predict(students),
        "idstud",
        "role",
        "label",
        "predicted",
    )
    predictions = writer.table("predictions", scored)
    writer.table("accuracy", accuracy(predictions, ["role"]))
    return predictions


def selected_items_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train the classifier on items chosen by tree-based feature selection instead of a fixed list.

    Writes ``predictions``, the item ``importances`` and ``accuracy`` per split.
    """
    students = read_labelled_items(spark, folder)
    tree = _fit_item_tree(students)
    selected_items = sorted(tree.select(IMPORTANCE_THRESHOLD))
    scored = _classify_students(
        students, fit_logistic(students.filter(IS_TRAIN), selected_items, "label")
    )
    scored = with_columns(scored, selected_items=literal(",".join(selected_items)))
    return Output(spark, output).tables(
        predictions=project(
            scored,
            "idstud",
            "role",
            "label",
            "selected_items",
            "predicted",
            "top_probability",
        ),
        importances=lambda: _item_importances(tree),
        accuracy=lambda: accuracy(scored, ["role"]),
    )["predictions"]


def _predict_test_baseline(spark: SparkSession, folder: str) -> DataFrame:
    students = read_labelled_items(spark, folder)
    return predict_by_lookup(
        students.filter(IS_TRAIN),
        students.filter(IS_TEST),
        MODEL_ITEMS,
        "label",
        default=0,
    )


def school_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrix counts per school for the lookup baseline (most frequent label per answer pattern)."""
    return confusion_counts(_predict_test_baseline(spark, folder), SCHOOL_KEYS)


def school_benchmark_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lookup baseline's accuracy and macro and weighted F-scores per school, to find where it underperforms."""
    metrics = classification_summary(_predict_test_baseline(spark, folder), SCHOOL_KEYS)
    return project(
        metrics,
        *SCHOOL_KEYS,
        "n",
        "accuracy",
        macro_f="macro_f_score",
        weighted_f="weighted_f_score",
    )
