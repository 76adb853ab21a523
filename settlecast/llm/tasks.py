"""Helpers for running vectorized functions over text in Spark tasks, in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Bounds worker memory: the intermediate arrays for a block take about 20 times its size.
BLOCK_BYTES = 4 * 2**20

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BLOCK_BYTES``, unless the session already sets a limit.

    By default, a batch of text can reach 64 MB, and several copies of it are held off-heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BLOCK_BYTES)


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into slices that exceed ``target_size`` by less than their last item's size."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, bounds, bounds[1:])


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of the first column, which must hold non-null strings or lists."""
    for batch in batches:
        values = batch.column(0)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        for row_slice in slices_by_size(
            length_fn(values).to_numpy().astype(np.int64), BLOCK_BYTES
        ):
            yield batch[row_slice]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    func: Callable[[pa.Array], Sequence[Any]],
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``func`` to each block of ``input_col``.

    ``func`` returns one array per output column. Columns are temporarily renamed by position to
    avoid collisions with the caller's column names.
    """
    limit_arrow_batch_size(df.sparkSession)
    new_fields = StructType.fromDDL(output_ddl)
    arrow_types = to_arrow_schema(new_fields).types
    input_df = df.select(input_col, "*").drop(*new_fields.names)
    names = [*input_df.columns[1:], *new_fields.names]
    aliases = [f"c{position}" for position in range(len(names) + 1)]
    spark_types = [field.dataType for field in (*input_df.schema[1:], *new_fields)]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            computed = map(pa.array, func(block.column(0)), arrow_types)
            yield pa.record_batch([*block.columns[1:], *computed], names=aliases[1:])
            # Otherwise Arrow retains freed memory, even while the worker runs other jobs.
            pa.default_memory_pool().release_unused()

    schema = StructType(list(map(StructField, aliases[1:], spark_types)))
    return (
        input_df.toDF(*aliases[: len(input_df.columns)])
        .mapInArrow(compute, schema)
        .toDF(*names)
    )


def replace_with_computed_columns(
    df: DataFrame,
    input_col: str,
    output_ddl: str,
    func: Callable[[pa.Array], Sequence[Any]],
) -> DataFrame:
    """Like ``with_computed_columns``, but drop ``input_col`` so it is not sent back to the JVM."""
    output_col = StructType.fromDDL(output_ddl).names[0]
    renamed_df = df.drop(output_col).withColumnRenamed(input_col, output_col)
    return with_computed_columns(
        renamed_df, col(output_col).alias(input_col), output_ddl, func
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def spans_to_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all spans."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
