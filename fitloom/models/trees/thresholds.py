"""Compute candidate tree split thresholds in Spark from the sorted values of all training rows."""

from __future__ import annotations

import sys

import numpy as np
from pyspark.sql import DataFrame

from fitloom.functions.sql import literal
from fitloom.models.trees.nodes import LEAF
from fitloom.models.trees.splitting import (
    MIN_RELATIVE_GAP,
    Splitter,
    pad_gaps,
    midpoint_threshold,
)
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.operators.running import add_running_sums

_MAX_DOUBLE = literal(sys.float_info.max)
_IS_GAP = f"next_value / 2 - value / 2 > {literal(MIN_RELATIVE_GAP)} * abs(next_value)"


def _explode_features(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``features`` into (``feature``, ``value``) rows, clamping values to the finite double range."""
    exploded_df = df.selectExpr(*keep_cols, "posexplode(features) AS (feature, value)")
    return with_columns(
        exploded_df, value=f"greatest(least(value, {_MAX_DOUBLE}), -{_MAX_DOUBLE})"
    )


def compute_bin_gaps(df: DataFrame, num_features: int, bins: int) -> np.ndarray:
    """Return the values on both sides of each bin boundary, using at most ``bins`` bins per feature.

    A feature with at most ``bins`` distinct values keeps every gap. Other features are binned at exact
    quantiles that are denser in the tails, where a few rows can account for much of the error.
    """
    counts_df = aggregate(
        _explode_features(df), ["feature", "value"], rows="count(*)", kinds="1L"
    )
    cumulative_df = add_running_sums(counts_df, ["feature"], "value", ["rows", "kinds"])

    def bin_index_sql(row_count: str) -> str:
        return f"least(floor({bins} * acos(1 - 2 * ({row_count}) / rows_total) / pi()), {bins - 1})"

    ends_bin = f"{bin_index_sql('rows_so_far')} > {bin_index_sql('rows_so_far - rows')}"
    precedes_frequent_max = f"kinds_so_far = kinds_total - 1 AND {bin_index_sql('rows_so_far')} < {bins - 1}"
    boundaries_df = cumulative_df.filter(
        f"{_IS_GAP} AND (kinds_total <= {bins} OR {ends_bin} OR {precedes_frequent_max})"
    )
    gaps = np.array(
        sorted(boundaries_df.select("feature", "value", "next_value").collect())
    ).reshape(-1, 3)
    return pad_gaps(
        [gaps[gaps[:, 0] == feature, 1:] for feature in range(num_features)]
    )


def find_exact_splits(
    df: DataFrame, node_keys: np.ndarray, splitter: Splitter, num_outputs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the best split of each open node by evaluating all distinct feature values.

    ``node_keys`` must be sorted, ``df`` must hold each row's node in ``branch``, and ``splitter`` must
    use two bins per feature. Returns the records of those nodes and of their children.
    """
    stat_cols = ["rows", "draws", *(f"target{k}" for k in range(num_outputs))]
    sum_exprs = {name: f"sum(sums[{k}])" for k, name in enumerate(stat_cols[1:])}
    exploded_df = _explode_features(
        df.filter(f"branch IN ({', '.join(map(str, node_keys))})"), "branch", "sums"
    )
    stats_df = aggregate(
        exploded_df, ["branch", "feature", "value"], rows="count(*)", **sum_exprs
    )
    cumulative_df = add_running_sums(
        stats_df, ["branch", "feature"], "value", stat_cols
    )

    # Match the arithmetic of Splitter.split exactly, so a node gets the same split here and inside a task.
    residual_sums = [
        f"({name}_so_far - draws_so_far * ({name}_total / draws_total))"
        for name in stat_cols[2:]
    ]
    weight_product = "double(draws_so_far) * greatest(draws_total - draws_so_far, 1)"
    gain = f"if({_IS_GAP}, ({' + '.join(f'{term} * {term}' for term in residual_sums)}) / ({weight_product}), -1D)"
    left_sums = ", ".join(
        f"if({_IS_GAP}, {name}_so_far, {name}_total)" for name in stat_cols
    )
    totals = ", ".join(f"{name}_total" for name in stat_cols)
    best_split = f"max(struct({gain}, -value, value, next_value, array({left_sums}) AS below, array({totals}) AS totals))"
    best_rows = project(
        aggregate(cumulative_df, ["branch", "feature"], best=best_split),
        "branch",
        "feature",
        "best",
    ).collect()

    # Represent each feature's best split as a two-bin histogram and let the splitter choose among them.
    candidates = splitter.candidates(node_keys)
    best_splits = {(row.branch, row.feature): row.best for row in best_rows}
    splits = [
        best_splits[key, feature]
        for key, node_features in zip(node_keys, candidates)
        for feature in node_features
    ]
    histogram = np.array(
        [(split.below, np.subtract(split.totals, split.below)) for split in splits]
    )
    parents, children = splitter.split(
        node_keys,
        candidates,
        np.arange(2 * len(splits)),
        np.concatenate(histogram).T.copy(),
    )
    for parent in parents:
        if parent["feature"] != LEAF:
            split = best_splits[parent["key"], parent["feature"]]
            parent["threshold"] = midpoint_threshold(split.value, split.next_value)
    return parents, children
