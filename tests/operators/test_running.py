import numpy as np
import pandas as pd

from fitloom.operators.running import add_running_sums
from tests.support.compare import to_sorted_pandas
from tests.support.spark import from_pandas


def test_running_sums_and_lead_values_span_chunk_boundaries(spark, either_size):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"key": rng.choice(4, 400, p=[0.9, 0.08, 0.01, 0.01]), "at": rng.random(400)}
    )
    pdf = pdf.assign(n=rng.integers(0, 9, 400)).sort_values(
        ["key", "at"], ignore_index=True
    )
    groups = pdf.groupby("key")
    expected = pdf.assign(n_so_far=groups.n.cumsum(), n_total=groups.n.transform("sum"))
    expected["next_at"] = groups["at"].shift(-1)
    actual = add_running_sums(
        from_pandas(spark, pdf.sample(frac=1)), ["key"], "at", ["n"]
    )
    pd.testing.assert_frame_equal(to_sorted_pandas(actual, "key", "at"), expected)
