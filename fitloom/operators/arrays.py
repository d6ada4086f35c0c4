"""Convert numeric columns between Spark arrays, Arrow arrays and NumPy matrices."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from fitloom.functions.sql import quote


def vector_sql(columns: Sequence[str]) -> str:
    """Return SQL that combines the columns into an array of doubles."""
    return "array(" + ", ".join(f"double({quote(column)})" for column in columns) + ")"


def to_matrix(vectors: pa.Array | pa.ChunkedArray, num_columns: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array. Nulls become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), num_columns)
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy array to an Arrow list column, flattening each slice along the first axis."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.prod(
        matrix.shape[1:], dtype=np.int32
    )
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
