"""Class label discovery and encoding for classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from fitloom.functions.sql import literal, quote
from fitloom.operators.columns import aggregate

# A label column with higher cardinality is likely an id or a continuous measure rather than a class.
MAX_CLASSES = 1000


@dataclass(frozen=True)
class Classes:
    """The sorted distinct ``values`` of a label column and the number of training ``rows`` per class."""

    values: tuple[Any, ...]
    rows: np.ndarray
    data_type: str

    def __len__(self) -> int:
        return len(self.values)

    @property
    def commonest(self) -> Any:
        """The most frequent class. Ties resolve to the smallest value."""
        return self.values[self.rows.argmax()]

    def index_of(self, column: str) -> str:
        """Return a SQL expression that maps a column's value to its class index, or -1 if unknown."""
        return f"int(array_position({literal(self.values)}, {quote(column)}) - 1)"

    def at(self, index: str) -> str:
        """Return a SQL expression that maps a class index back to its label."""
        return f"cast(get({literal(self.values)}, {index}) AS {self.data_type})"


def find_classes(train: DataFrame, label: str, weight: str = "1") -> Classes:
    """Return the distinct non-null labels and their row counts, weighted by ``weight``."""
    counts_df = aggregate(
        train.filter(f"{quote(label)} IS NOT NULL"),
        [label],
        _class_rows=f"sum({weight})",
    )
    counts = dict(sorted(counts_df.limit(MAX_CLASSES + 1).collect()))
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes.")
    return Classes(
        tuple(counts),
        np.array(list(counts.values())),
        train.schema[label].dataType.simpleString(),
    )
