import numpy as np
import pandas as pd
import pytest

from fitloom.plans.indicators.validation import approx_series_robust_scale
from tests.support.compare import to_sorted_pandas


@pytest.mark.parametrize("source", ["tables", "odd_tables"])
def test_approx_scaling_uses_training_quantiles_within_rank_tolerance(
    spark, request, source, either_size
):
    folder = request.getfixturevalue(source)
    readings = pd.read_parquet(f"{folder}/indicator_points.parquet").sort_values(
        "point_id", ignore_index=True
    )
    amounts = readings["amount"].where(np.isfinite(readings["amount"]))
    result = to_sorted_pandas(approx_series_robust_scale(spark, folder), "point_id")
    np.testing.assert_allclose(
        result["scaled"],
        (amounts - result.center) / (result.q3 - result.q1).replace(0, 1),
    )

    train_amounts = amounts.where(readings["observed_at"].dt.year <= 2014).groupby(
        readings["series_id"]
    )
    for name, p in {"q1": 0.25, "center": 0.5, "q3": 0.75}.items():
        lower_bound = train_amounts.transform("quantile", p - 0.001, "lower")
        upper_bound = train_amounts.transform("quantile", p + 0.001, "higher")
        assert result[name].isna().equals(lower_bound.isna())
        assert (
            result[name].between(lower_bound, upper_bound).equals(lower_bound.notna())
        )
