"""Replicate a binned dataset that fits in one task, with low shuffle and memory overhead.

Spark sends each task a few packs (serialized Arrow batches) instead of individual rows. A task
deserializes them once for all its functions. It receives tickers only for the fold that it scores,
and keeps them compressed until scoring.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from settlecast.models import passes
from settlecast.models.passes import Columns
from settlecast.models.trees.bins import BinnedSet

ROWS_PER_PACK = 2**14

# Packs are serialized from, and deserialized into, blocks of at least this many rows.
ROWS_PER_BLOCK = 3 * ROWS_PER_PACK

_PACK_SCHEMA = "fold int, size int, binned binary, markets binary"
_NO_FOLD = -1


class PackedMarkets(NamedTuple):
    """A numbered pack of ``size`` tickers and labels, read with ``passes.deserialize_packs``."""

    number: int
    size: int
    pack: bytes


# Called with the loaded rows and the markets of the held-out fold. The held-out rows come first.
PackFunction = Callable[[Any, Sequence[PackedMarkets]], Iterable[Columns]]


def map_single_block(
    dataset: BinnedSet,
    load: Callable[[Iterator[pa.Table]], Any],
    funcs: Sequence[tuple[int | None, PackFunction]],
    schema: str,
) -> DataFrame:
    """Apply all ``funcs`` to a single-block dataset after ``load`` has read it in chunks.

    Each function is paired with the fold that it scores, if any. Pass the longest-running first.
    """
    n_cores = dataset.spark.sparkContext.defaultParallelism
    indices_by_fold = defaultdict(list)
    for i, (fold, _) in enumerate(funcs):
        indices_by_fold[_NO_FOLD if fold is None else fold].append(i)
    assignments = sorted(
        (func_indices[offset::n_cores], fold)
        for fold, func_indices in indices_by_fold.items()
        for offset in range(min(len(func_indices), n_cores))
    )
    build_table = passes.make_table_builder(schema)

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packs = [pack for batch in batches for pack in batch.to_pylist()]
        if not packs:
            return
        func_indices, fold = assignments[packs[0]["task"]]
        packs.sort(key=lambda pack: (pack["fold"] != fold, pack["number"]))
        held_out = [
            PackedMarkets(pack["number"], pack["size"], pack["markets"])
            for pack in packs
            if pack["markets"]
        ]
        binned_batches = (
            batch for pack in packs for batch in pa.ipc.open_stream(pack.pop("binned"))
        )
        rows = load(passes.coalesce_batches(binned_batches, ROWS_PER_BLOCK))
        for _, func in (funcs[i] for i in func_indices):
            for columns in func(rows, held_out):
                yield from build_table(columns).to_batches()

    replicated_df = (
        passes.map_blocks(dataset.rows, _serialize_packs, _PACK_SCHEMA, ROWS_PER_BLOCK)
        .withColumn("number", monotonically_increasing_id())
        .select(
            "*",
            posexplode(lit([fold for _, fold in assignments])).alias("task", "scored"),
        )
        .withColumn("markets", when(col("fold") == col("scored"), col("markets")))
    )
    return replicated_df.repartitionById(len(assignments), "task").mapInArrow(
        run_task, schema
    )


def split_by_pack(
    packs: Sequence[PackedMarkets], values: np.ndarray
) -> Iterator[tuple[PackedMarkets, np.ndarray]]:
    """Pair each pack of markets with the slice of ``values`` for its rows."""
    return zip(
        packs, np.split(values, np.cumsum([pack.size for pack in packs], dtype=int))
    )


def _serialize_packs(table: pa.Table) -> Iterator[Columns]:
    for fold in table["fold"].unique().to_pylist():
        for batch in table.filter(pc.equal(table["fold"], fold)).to_batches(
            ROWS_PER_PACK
        ):
            parts = batch.drop_columns("ticker"), batch.select(["ticker", "label"])
            binned, markets = (
                passes.as_pack(part, compression="zstd") for part in parts
            )
            yield {
                "fold": [fold],
                "size": [len(batch)],
                "binned": [binned],
                "markets": [markets],
            }
