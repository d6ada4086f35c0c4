"""Baseline classifier that predicts the most frequent label among rows with identical features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from fitloom.functions.sql import literal, quote
from fitloom.operators.columns import aggregate, with_columns
from fitloom.operators.joins import join_lookup


def predict_by_lookup(
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    default: Any = None,
) -> DataFrame:
    """Add ``predicted``, the most frequent training label among rows with the same features.

    Ties resolve to the smallest label, and rows with no match in the training data get ``default``.
    """
    counts_df = aggregate(train_df, [*features, label], _rows="count(*)")
    lookup_df = aggregate(
        counts_df,
        features,
        predicted=f"min_by({quote(label)}, struct(-_rows, {quote(label)}))",
    )
    return with_columns(
        join_lookup(df, lookup_df, features, "left"),
        predicted=f"coalesce(predicted, {literal(default)})",
    )
