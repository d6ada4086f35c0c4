"""Apply Python functions to Arrow batches bounded by byte size rather than row count."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
_BATCH_ROWS = 1_024


def unused_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def slice_by_size(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``target_size`` bytes (strings) or elements (lists). Rows are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each string to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose i-th element is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def ddl_to_arrow_type(ddl: str) -> pa.StructType:
    """Convert a DDL schema to an Arrow struct type. Call this on the driver, before tasks start."""
    return to_arrow_type(StructType.fromDDL(ddl))


def add_columns(
    df: DataFrame,
    input_exprs: Sequence[str],
    ddl: str,
    func: Callable[..., Sequence[Any]],
) -> DataFrame:
    """Add or replace the columns declared in ``ddl``. Only the values of the SQL ``input_exprs`` leave the JVM.

    ``func`` takes one Arrow array per input and returns one sequence per output column. Batches are
    sliced to bound the size of the first input.
    """
    arrow_type = ddl_to_arrow_type(ddl)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            input_arrays = batch.flatten()
            for row_slice in slice_by_size(input_arrays[0]):
                columns = func(*(array[row_slice] for array in input_arrays))
                arrays = [
                    _as_array(column, field.type)
                    for column, field in zip(columns, arrow_type, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on an output column.
    compute_udf = arrow_udf(compute, ddl).asNondeterministic()
    result_col = unused_name(df, "_computed")
    input_struct = struct(
        *(
            F.expr(expr).alias(f"_{position}")
            for position, expr in enumerate(input_exprs)
        )
    )
    computed_df = df.withColumn(result_col, compute_udf(input_struct))
    return computed_df.withColumns(
        {field.name: col(result_col)[field.name] for field in arrow_type}
    ).drop(result_col)


def _as_array(values: Sequence[Any], arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def add_columns_per_row(
    df: DataFrame, input_exprs: Sequence[str], ddl: str, func: Callable[..., tuple]
) -> DataFrame:
    """Like ``add_columns``, but ``func`` takes one row's Python values and returns a tuple of results."""

    def apply_per_row(*arrays: pa.Array) -> list[tuple]:
        return list(zip(*map(func, *(array.to_pylist() for array in arrays))))

    return add_columns(df, input_exprs, ddl, apply_per_row)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition's rows, as tuples and in order, through ``func``, which yields the output rows."""
    arrow_type = ddl_to_arrow_type(ddl)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, _BATCH_ROWS).columns
                    )
                )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(func(iter_rows(batches))):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    return df.mapInArrow(map_partition, ddl)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(map(sys.getsizeof, row))
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
