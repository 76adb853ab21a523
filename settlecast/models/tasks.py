"""Helpers for the NumPy code that runs inside Spark tasks."""

import sys
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Value = TypeVar("Value")


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules by value, so executors do not need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def broadcast_per_worker(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value of bounded size and return a getter that caches it per Python worker."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["pickled"])
        return cache["value"]

    return get_value


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def as_matrix(array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix, one row each; nulls become NaN."""
    return array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), -1)


def iter_matrix_blocks(array: pa.Array, rows_per_block: int) -> Iterator[np.ndarray]:
    """Split an Arrow array of equal-length lists into matrices of up to ``rows_per_block`` rows."""
    starts = range(0, len(array), rows_per_block)
    return (as_matrix(array.slice(start, rows_per_block)) for start in starts)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def as_byte_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert a byte matrix to an Arrow binary array with one value per row."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers).cast(
        pa.binary()
    )


def as_byte_matrix(array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length byte strings to a matrix, one row each."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [array.offset, array.offset + len(array)]
    ]
    return np.frombuffer(data, np.uint8)[start:end].reshape(len(array), -1)


def map_matrix(
    func: Callable[[np.ndarray], np.ndarray], array_col: Column, rows_per_block: int
) -> Column:
    """Apply ``func`` to an array column in CPU-cache-sized blocks, returning one double per row."""

    @arrow_udf("double")
    def apply_in_blocks(array: pa.Array) -> pa.Array:
        results = list(map(func, iter_matrix_blocks(array, rows_per_block)))
        return pa.array(np.concatenate(results or [np.empty(0)]))

    return apply_in_blocks(array_col)


register_pickle_by_value(__name__.partition(".")[0])
