"""Two strategies for running many model fits in a single Spark job.

A dataset that fits in one task is replicated to several tasks, each running a subset of the fits.
A larger dataset stays partitioned: each block emits partial sums for every fit, and those are
combined by tree aggregation. Both strategies produce the same models.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from settlecast.functions.arithmetic import integer_divide
from settlecast.operators.stacking import union_all

TASK_BYTES_SETTING = "spark.settlecast.trainingBytesPerTask"
DEFAULT_TASK_BYTES = 128 * 2**20

TASKS_PER_CORE = 2
MERGE_FAN_IN = 32

PACK_SCHEMA = "pack binary"
PACK_BYTES = 2**17

Columns = Mapping[str, Any]
TableFunction = Callable[[pa.Table], Iterable[Columns]]


def rows_per_task(spark: SparkSession, bytes_per_row: int) -> int:
    """Return how many training rows of the given size fit in a task's memory budget."""
    return max(
        int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
        // bytes_per_row,
        1,
    )


def map_datasets(
    jobs: Iterable[tuple[DataFrame, Sequence[TableFunction]]], schema: str
) -> DataFrame:
    """Run each dataset's functions in one stage. Datasets must share a schema and each fit in a task."""
    task_funcs, replicated_dfs = [], []
    for df, funcs in jobs:
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        first_task = len(task_funcs)
        n_tasks = min(len(funcs), TASKS_PER_CORE * n_cores)
        task_funcs += [funcs[i::n_tasks] for i in range(n_tasks)]
        task_ids = sequence(lit(first_task), lit(len(task_funcs) - 1))
        replicated_dfs.append(df.withColumn("task", explode(task_ids)))

    def run_task(table: pa.Table) -> Iterator[Columns]:
        for func in task_funcs[table["task"][0].as_py()]:
            yield from func(table)

    return map_blocks(
        union_all(replicated_dfs).repartitionById(len(task_funcs), "task"),
        run_task,
        schema,
    )


def map_blocks(
    rows: DataFrame, func: TableFunction, schema: str, block_rows: float = math.inf
) -> DataFrame:
    """Apply ``func`` to each block of about ``block_rows`` rows (default: a whole partition)."""
    build_table = make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, block_rows):
            for columns in func(block):
                yield from build_table(columns).to_batches()

    return rows.mapInArrow(process_partition, schema)


def packed(table: pa.Table) -> Columns:
    """Serialize a table into a few ``PACK_SCHEMA`` rows to avoid Spark's per-row overhead."""
    batches = table.to_batches(max(PACK_BYTES * len(table) // table.nbytes, 1))
    return {"pack": list(map(as_pack, batches))}


def as_pack(batch: pa.RecordBatch, compression: str | None = None) -> bytes:
    """Serialize a record batch as a pack: the bytes of an Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def deserialize_packs(packs: Iterable[bytes | pa.Buffer]) -> pa.Table:
    """Deserialize packs into a single Arrow table."""
    return pa.concat_tables(
        pa.ipc.open_stream(pack).read_all() for pack in packs
    ).combine_chunks()


def map_packs(packs_df: DataFrame, func: TableFunction, schema: str) -> DataFrame:
    """Apply ``func`` to deserialized packs, in blocks sized to the task memory budget."""

    def process_block(table: pa.Table) -> Iterable[Columns]:
        return func(deserialize_packs(pack.as_buffer() for pack in table["pack"]))

    return map_blocks(
        packs_df,
        process_block,
        schema,
        rows_per_task(packs_df.sparkSession, 2 * PACK_BYTES),
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    build_table = make_table_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return build_table(func(group))

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return a function that tasks can use to build an Arrow table with ``schema`` from columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(dict(columns), schema=arrow_schema)


def partial_sums(sums: np.ndarray, part: int | None = None, **keys: int) -> Columns:
    """Build one ``(keys..., part int, sums binary)`` row; ``part`` defaults to the partition ID."""
    part_id = TaskContext.get().partitionId() if part is None else part
    return {
        name: [value]
        for name, value in {**keys, "part": part_id, "sums": sums.tobytes()}.items()
    }


def merge_partial_sums(partials_df: DataFrame, n_parts: int) -> DataFrame:
    """Tree-aggregate partial sums until each key has at most ``MERGE_FAN_IN`` parts."""
    if n_parts <= MERGE_FAN_IN:
        return partials_df
    keys = partials_df.drop("sums").columns
    schema = partials_df.schema.toDDL()

    def merge_group(group: pa.Table) -> Columns:
        return partial_sums(
            sum_partials(group), **{key: group[key][0].as_py() for key in keys}
        )

    while n_parts > MERGE_FAN_IN:
        parent_part = integer_divide(col("part"), MERGE_FAN_IN).cast("int")
        partials_df = map_groups(
            partials_df.withColumn("part", parent_part), keys, merge_group, schema
        )
        n_parts = math.ceil(n_parts / MERGE_FAN_IN)
    return partials_df


def sum_partials(partials: pa.Table) -> np.ndarray:
    """Add up one key's float64 partial sums in ``part`` order."""
    sorted_indices = np.argsort(partials["part"].to_numpy(), kind="stable")
    return sum(np.frombuffer(partials["sums"][i].as_buffer()) for i in sorted_indices)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], block_rows: float
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``block_rows`` rows; the last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= block_rows:
            yield pa.Table.from_batches(pending).combine_chunks()
            pending = []
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()
