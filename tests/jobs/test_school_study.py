from hashlib import md5
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from fitloom.models.trees.nodes import TreeSettings
from fitloom.plans.survey import (
    classifiers,
    components,
    profiles,
    questionnaires,
    sql,
    training,
)
from fitloom.sources.schemas import ITEMS
from tests.support.compare import assert_same_rows, to_sorted_pandas, run_sql
from tests.support.plain_models import (
    fit_balanced_logistic,
    fit_reference_forest,
    softmax,
)


@pytest.fixture(scope="module")
def students(tables) -> pd.DataFrame:
    survey_pdf = (
        run_sql(tables, sql.SURVEY_TABLE)
        .to_pandas()
        .sort_values("idstud", ignore_index=True)
    )
    labelled_pdf = (
        survey_pdf[["idstud", *ITEMS]]
        .assign(label=survey_pdf["is18c_plan_capacity"])
        .fillna(0)
        .astype(int)
    )
    return labelled_pdf.assign(
        train=[
            md5(f"42:{student_id}".encode()).hexdigest()[0] > "3"
            for student_id in labelled_pdf.idstud
        ]
    )


def fit_reference_classifier(students, feature_cols):
    x = students[list(feature_cols)].to_numpy(float)
    coefficients = fit_balanced_logistic(
        x[students.train], students.label[students.train].to_numpy()
    )
    return coefficients, softmax(coefficients[:, 0] + x @ coefficients[:, 1:].T)


@pytest.fixture(scope="module")
def optimum(students):
    return fit_reference_classifier(students, classifiers.MODEL_ITEMS)


@pytest.fixture(scope="module")
def plain_tree(students):
    x = students[list(ITEMS)].to_numpy(float)
    one_hot_labels = np.eye(4)[students.label]
    return fit_reference_forest(
        x[students.train],
        one_hot_labels[students.train],
        x,
        TreeSettings(bootstrap=False),
    )


def test_survey_classifier_end_to_end(spark, tables, students, optimum, tmp_path):
    actual = to_sorted_pandas(
        classifiers.survey_classifier(spark, tables, str(tmp_path)), "idstud"
    )
    probabilities = optimum[1]
    assert (actual["role"] == "train").tolist() == students.train.tolist()
    assert actual["predicted"].tolist() == probabilities.argmax(axis=1).tolist()
    np.testing.assert_allclose(
        actual["top_probability"], probabilities.max(axis=1), atol=1e-4
    )
    np.testing.assert_allclose(
        actual["label_probability"],
        probabilities[students.index, students.label],
        atol=1e-4,
    )

    outputs = {path.name: pq.read_table(path) for path in tmp_path.iterdir()}
    assert_same_rows(outputs["survey_table"], run_sql(tables, sql.SURVEY_TABLE))
    assert_same_rows(outputs["correlations"], run_sql(tables, sql.SURVEY_CORRELATIONS))
    assert_same_rows(
        outputs["class_report"], classifiers.survey_class_report(spark, tables)
    )
    assert outputs["classes"].sort_by("position")["label"].to_pylist() == [0, 1, 2, 3]
    test_probabilities = (
        outputs["test_probabilities"].sort_by("idstud")["probabilities"].to_pylist()
    )
    np.testing.assert_allclose(
        test_probabilities, probabilities[~students.train], atol=1e-4
    )
    accuracy_by_split = (
        (actual["predicted"] == actual["label"]).groupby(actual["role"]).mean()
    )
    assert outputs["accuracy"].sort_by("role")["accuracy"].to_pylist() == pytest.approx(
        accuracy_by_split.tolist()
    )
    assert (
        0.85 < sum(outputs["component_variance"]["variance_share"].to_pylist()) < 0.95
    )
    assert min(outputs["important_items"]["importance"].to_pylist()) > 0.08
    assert len(outputs["columns"]) == 29 + 5 + 7


def test_classifier_coefficients_and_metrics_match_reference(
    spark, tables, students, optimum
):
    expected_coefficients, probabilities = optimum
    coefficients = to_sorted_pandas(
        classifiers.logistic_coefficients(spark, tables), "label", "term"
    )
    np.testing.assert_allclose(
        coefficients["coefficient"], expected_coefficients.ravel(), atol=1e-3
    )
    np.testing.assert_allclose(
        coefficients["class_rows"] * coefficients["class_weight"],
        students.train.sum() / 4,
    )

    row_metrics = {
        "accuracy": probabilities.argmax(axis=1) == students.label,
        "log_loss": -np.log(probabilities[students.index, students.label]),
        "majority_accuracy": students.label == students.label[students.train].mode()[0],
    }
    actual = to_sorted_pandas(
        classifiers.survey_accuracy_log_loss(spark, tables), "role"
    )
    np.testing.assert_allclose(
        actual[list(row_metrics)],
        pd.DataFrame(row_metrics).groupby(students.train).mean(),
        atol=1e-5,
    )
    counts = to_sorted_pandas(
        classifiers.survey_confusion_counts(spark, tables), "role", "label", "predicted"
    )
    assert (
        counts["n"].tolist()
        == students.groupby(["train", "label", probabilities.argmax(axis=1)])
        .size()
        .tolist()
    )


def test_held_out_class_probabilities_match_reference(spark, tables, students, optimum):
    actual = to_sorted_pandas(classifiers.survey_class_probabilities(spark, tables))
    expected = (
        pd.DataFrame(optimum[1], students.idstud)[~students.train.to_numpy()]
        .stack()
        .sort_index()
    )
    np.testing.assert_allclose(
        actual.sort_values(["idstud", "class"])["probability"], expected, atol=1e-4
    )


def test_decision_tree_matches_reference(spark, tables, students, plain_tree):
    importances = to_sorted_pandas(
        classifiers.tree_feature_selection(spark, tables), "item"
    )
    np.testing.assert_allclose(
        importances["importance"], plain_tree.importances, atol=0.02
    )
    assert (
        importances["selected"].tolist() == (importances["importance"] > 0.08).tolist()
    )

    predicted = to_sorted_pandas(
        classifiers.tree_class_predictions(spark, tables), "idstud"
    )["predicted"]
    correct, reference_correct = (
        y_pred == students.label
        for y_pred in (predicted, plain_tree.predicted.argmax(axis=1))
    )
    assert (
        correct.groupby(students.train).mean()
        - reference_correct.groupby(students.train).mean()
    ).abs().max() <= 0.02

    selected_items = importances.loc[importances["selected"], "item"]
    actual = to_sorted_pandas(
        classifiers.selected_items_classifier(spark, tables), "idstud"
    )
    assert set(actual["selected_items"]) == {",".join(selected_items)}
    _, probabilities = fit_reference_classifier(students, selected_items)
    np.testing.assert_allclose(
        actual["top_probability"], probabilities.max(axis=1), atol=1e-3
    )


def test_pca_matches_numpy_reference(spark, tables, students):
    items = students[list(ITEMS)]
    eigenvalues = np.linalg.eigvalsh(items.corr())[::-1]
    n_components = int((eigenvalues.cumsum() <= 0.85 * 15).sum()) + 1
    variance = to_sorted_pandas(components.pca_variance(spark, tables), "component")
    np.testing.assert_allclose(variance["eigenvalue"], eigenvalues)
    assert variance["kept"].sum() == n_components

    loadings = (
        to_sorted_pandas(components.pca_loadings(spark, tables), "item", "component")[
            "loading"
        ]
        .to_numpy()
        .reshape(15, n_components)
    )
    np.testing.assert_allclose(
        items.corr() @ loadings, loadings * eigenvalues[:n_components], atol=1e-10
    )
    expected = ((items - items.mean()) / items.std(ddof=0)).to_numpy() @ loadings
    scores = (
        to_sorted_pandas(components.pca_scores(spark, tables), "idstud")
        .drop(columns="idstud")
        .to_numpy()
    )
    np.testing.assert_allclose(scores[:, :n_components], expected, atol=1e-10)
    assert np.isnan(scores[:, n_components:]).all()
    outliers = to_sorted_pandas(components.pca_outliers(spark, tables), "idstud")
    np.testing.assert_allclose(
        outliers["t2"], (expected**2 / eigenvalues[:n_components]).sum(axis=1)
    )


def test_random_split_deduplicates_students(spark, odd_tables):
    roles = to_sorted_pandas(training.student_random_split(spark, odd_tables))["role"]
    assert roles.value_counts().to_dict() == {"train": 225, "test": 75}


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    submissions = pd.read_parquet(
        f"{tables}/students.parquet", columns=["idstud", "idschool", "submitted_at"]
    )
    days = submissions["submitted_at"].dt.date
    actual = profiles.approx_key_counts(spark, tables).collect()
    assert len(actual) == days.nunique()
    for day, count, *estimates in actual:
        rows_to_date = submissions[days <= day]
        assert count == len(rows_to_date)
        assert estimates == pytest.approx(
            [rows_to_date.idstud.nunique(), rows_to_date.idschool.nunique()],
            rel=0.03,
            abs=1,
        )


def test_questionnaires_load_from_csv(spark, odd_tables, tmp_path):
    for name in ("students", "teachers", "schools"):
        table = pq.read_table(Path(odd_tables) / f"{name}.parquet")
        table = table.select(
            [
                column
                for column in reversed(table.column_names)
                if column != "submitted_at"
            ]
        )
        pyarrow.csv.write_csv(
            table.rename_columns([c.upper() for c in table.column_names]),
            tmp_path / f"{name}.csv",
        )
    assert_same_rows(
        questionnaires.survey_table(spark, str(tmp_path)),
        run_sql(odd_tables, sql.SURVEY_TABLE),
    )

    (tmp_path / "schools.csv").write_text("IDSCHOOL\n1\n")
    with pytest.raises(ValueError, match="schools.*ip03_tech is missing"):
        questionnaires.survey_table(spark, str(tmp_path))
