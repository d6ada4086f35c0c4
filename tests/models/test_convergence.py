import numpy as np
import pytest

from fitloom.models.errors import ConvergenceError
from fitloom.models.lasso_path import lasso_path
from fitloom.models.logistic import fit_logistic


def test_lasso_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr("fitloom.models.lasso_path._STEPS_PER_FEATURE", 1)
    with pytest.raises(ConvergenceError):
        lasso_path(
            np.cov(np.random.default_rng(0).normal(size=(4, 50))), np.array([1e-9])
        )


def test_logistic_regression_raises_when_not_converged(spark):
    df = spark.range(60).selectExpr("id % 7 AS x", "int(id % 7 + id % 3 > 4) AS label")
    with pytest.raises(ConvergenceError):
        fit_logistic(df, ["x"], "label", steps=2)
