"""Helpers for running NumPy and Arrow code over a text column inside Spark tasks, in batches of bounded byte size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from surveymart.functions.names import unique_column_name
from surveymart.functions.text import ColumnOrName

# Intermediate arrays are tens of times larger than the input text, so Arrow batches are sliced to about this size.
SLICE_BYTES = 2 << 20


def map_texts(
    text: ColumnOrName,
    func: Callable[..., pa.Array | Sequence],
    return_type: str,
    *extra_columns: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one value of the DDL type ``return_type`` per text.

    ``func`` receives complete texts as an array of UTF-8 bytes, with nulls replaced by empty values, plus one array for
    each of ``extra_columns``. Each task has its own copy of ``func``, so it may keep state between calls.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            columns = [texts.cast(pa.large_binary()).fill_null(b""), *extra_arrays]
            for row_slice in text_slices(columns[0]):
                yield pa.array(
                    func(*(column[row_slice] for column in columns)), arrow_type
                )
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or the optimizer would inline it into filters on its result and evaluate it twice.
    return F.arrow_udf(process_batches, spark_type).asNondeterministic()(
        F.struct(text, *extra_columns)
    )


def text_slices(texts: pa.LargeBinaryArray) -> list[slice]:
    """Return consecutive row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    start_offsets = flat_bytes(texts)[1][:-1]
    slice_starts = np.flatnonzero(np.diff(start_offsets // SLICE_BYTES, prepend=-1))
    return [slice(start, end) for start, end in pairwise([*slice_starts, len(texts)])]


def flat_bytes(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the text bytes, and offsets where text ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its class definition. The caller is responsible for limiting its size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles as its value. Broadcasts use plain pickle, which serializes classes only by reference."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
