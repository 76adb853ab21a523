"""Distributed lookups in count tables that are too large to memory-map on every worker.

Each block of texts partitions its distinct hashes by *route*, a small group of shards. The task
serving a route opens only those shards and returns the counts. No worker needs the full model, and
each block takes only a few array operations regardless of the number of shards.

Hashes are deduplicated per block, so a block requests a frequent n-gram only once. Routes with too
many requests for one task are salted across several, and each task processes requests in batches.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
)

from settlecast.llm.hash_arrays import HashTable, Shard, shard_of
from settlecast.llm.ngram_counts import CountTable
from settlecast.llm.tasks import sizes_to_offsets
from settlecast.llm.words import find_run_starts
from settlecast.sources.small import create_small_df

# Roughly 100 MB of model data per route.
SHARDS_PER_ROUTE = 16

# ``values`` holds hashes in a request and their flattened rows of counts in a response.
MESSAGE_SCHEMA = "block long, table int, route int, values array<long>"
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "table": pa.int32(),
        "route": pa.int32(),
        "values": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class RoutedTable:
    """Routing metadata for a table: its ``number``, shard count and number of counts per row."""

    number: int
    n_shards: int
    width: int

    def requests(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Deduplicate ``hashes`` and build one request for each route they map to."""
        distinct = np.sort(hashes)
        distinct = distinct[find_run_starts(distinct)]
        sort_order, routes = self._route(distinct)
        starts = find_run_starts(routes)
        offsets = np.append(starts, len(routes))
        values = pa.ListArray.from_arrays(offsets, distinct[sort_order].view(np.int64))
        key_cols = np.full(len(starts), block_id), np.full(len(starts), self.number)
        return pa.table(
            [*key_cols, routes[starts], values], schema=_ARROW_MESSAGE_SCHEMA
        )

    def look_up(self, responses: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Return one row of counts for each hash the block requested."""
        table_responses = responses.filter(pc.field("table") == self.number).sort_by(
            "route"
        )
        distinct, inverse = np.unique(hashes, return_inverse=True)
        counts = np.empty((len(distinct), self.width), np.int64)
        flat_counts = table_responses["values"].combine_chunks().flatten().to_numpy()
        counts[self._route(distinct)[0]] = flat_counts.reshape(counts.shape)
        return counts.take(inverse, axis=0)

    def _route(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort ``hashes`` by route, and the sorted routes."""
        routes = shard_of(hashes, self.n_shards) // SHARDS_PER_ROUTE
        sort_order = np.argsort(routes, kind="stable")
        return sort_order, routes[sort_order]


def serve_lookups(
    requests: DataFrame,
    n_tasks: int,
    model_dir: str,
    tables: Sequence[tuple[RoutedTable, CountTable]],
) -> DataFrame:
    """Return a response for each request, reading the files of ``tables`` from ``model_dir``.

    A route's file names are shuffled with its requests and sorted ahead of them, so no task
    receives the full file list.
    """
    spark = requests.sparkSession
    tables_by_id = {table.number: table for table, _ in tables}
    n_routes = sum(
        math.ceil(table.n_shards / SHARDS_PER_ROUTE) for table in tables_by_id.values()
    )
    n_salts = math.ceil(n_tasks / n_routes)
    files = _files_by_route(spark, tables).withColumn(
        "server", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    salted = requests.withColumn("server", pmod(F.hash("block"), n_salts))
    messages = salted.unionByName(files, allowMissingColumns=True)
    messages = messages.repartition(n_tasks, "table", "route", "server").drop("server")

    def serve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = shards = None
        for group in (group for batch in batches for group in _split_by_route(batch)):
            table_id, route, shard_files = (
                group[name][0].as_py() for name in ("table", "route", "files")
            )
            table = tables_by_id[table_id]
            route_requests = group.filter(group["block"].is_valid())
            if current_key != (table_id, route):
                paths = {
                    entry["shard"]: f"{model_dir}/{entry['file']}"
                    for entry in shard_files or []
                }
                current_key = table_id, route
                shards = HashTable(paths, table.n_shards, table.width, Shard.fetched)
            if len(route_requests):
                yield _build_responses(route_requests, shards, table.width)

    return messages.sortWithinPartitions("table", "route", "block").mapInArrow(
        serve_partition, MESSAGE_SCHEMA
    )


def _files_by_route(
    spark: SparkSession, tables: Sequence[tuple[RoutedTable, CountTable]]
) -> DataFrame:
    records = (
        {"table": table.number, "shard": int(shard), "file": file}
        for table, count_table in tables
        for shard, file in count_table.files.items()
    )
    files = create_small_df(spark, records, "table int, shard int, file string")
    route = floor(col("shard") / SHARDS_PER_ROUTE).cast("int").alias("route")
    shard_files = collect_list(struct("shard", "file")).alias("files")
    return files.groupBy("table", route).agg(shard_files)


def _split_by_route(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    keys = batch["table"].to_numpy().astype(np.int64) << 32 | batch["route"].to_numpy()
    boundaries = [*find_run_starts(keys).tolist(), len(batch)]
    return (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def _build_responses(
    requests: pa.RecordBatch, shards: HashTable, width: int
) -> pa.RecordBatch:
    counts = shards.look_up(requests["values"].flatten().to_numpy().view(np.uint64))
    offsets = sizes_to_offsets(requests["values"].value_lengths().to_numpy()) * width
    key_cols = (requests[name] for name in ("block", "table", "route"))
    values = pa.ListArray.from_arrays(offsets, counts.ravel())
    return pa.record_batch([*key_cols, values], schema=_ARROW_MESSAGE_SCHEMA)
