"""Map-side aggregation and serialization of counts for shuffling.

One Spark row per n-gram would take several times the size of the corpus. Instead, each task
pre-aggregates its counts and emits one compressed payload per shard, in the ``parcel`` column.
"""

import numpy as np
import pyarrow as pa

from settlecast.llm.tasks import sizes_to_offsets
from settlecast.llm.words import find_run_starts


def sum_by_hash(
    hashes: np.ndarray, rows: np.ndarray, sum_columns: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of one representative row per hash.

    The ``sum_columns`` of the other rows with the same hash are added to that row in place.
    """
    approx_order = _order_by_leading_bits(hashes)
    hashes = hashes.take(approx_order)
    refinement = np.argsort(hashes, kind="stable")
    sort_order = approx_order.take(refinement)
    hashes = hashes.take(refinement)
    run_starts = find_run_starts(hashes)
    duplicates = np.flatnonzero(hashes[1:] == hashes[:-1])
    unique_idx = sort_order.take(run_starts)
    targets = unique_idx.take(duplicates - np.arange(len(duplicates)))
    sources = sort_order.take(duplicates + 1)
    flat_rows = rows.reshape(-1, copy=False)
    increments = rows.take(sources, axis=0)
    for column in sum_columns:
        nonzero = np.flatnonzero(increments[:, column])
        np.add.at(
            flat_rows,
            targets.take(nonzero) * rows.shape[1] + column,
            increments[nonzero, column],
        )
    return hashes.take(run_starts), unique_idx


def serialize_by_shard(shards: np.ndarray, rows: np.ndarray) -> list[dict]:
    """Serialize rows of unsigned integers into one ``(shard, n_rows, parcel)`` record per shard.

    Each payload starts with a mask of the byte positions in use, followed by the rows transposed
    into byte planes, which compress well. The first column is sorted and delta-encoded.
    """
    if not len(rows):
        return []
    aligned_first_column = rows[:, 0].astype(np.uint64) << 64 - max(
        int(rows[:, 0].max()).bit_length(), 1
    )
    shard_bits = int(shards.max()).bit_length() + 1
    sort_keys = (
        shards.astype(np.uint64) << 64 - shard_bits | aligned_first_column >> shard_bits
    )
    sort_order = _order_by_leading_bits(sort_keys)
    used_bits = np.array([np.bitwise_or.reduce(column) for column in rows.T])
    used_bits[0] = np.iinfo(rows.dtype).max
    byte_mask = used_bits.view(np.uint8) > 0
    records = []
    for row_idx in np.split(sort_order, find_run_starts(shards.take(sort_order))[1:]):
        shard = int(shards[row_idx[0]])
        shard_rows = rows.take(row_idx, axis=0)
        shard_rows[1:, 0] = np.diff(shard_rows[:, 0])
        compressed = pa.compress(
            shard_rows.view(np.uint8).T[byte_mask].ravel(), "zstd", asbytes=True
        )
        records.append(
            {
                "shard": shard,
                "n_rows": len(shard_rows),
                "parcel": byte_mask.tobytes() + compressed,
            }
        )
    return records


def deserialize_rows(payloads: pa.Table, n_columns: int, dtype: type) -> np.ndarray:
    """Decode payloads from ``serialize_by_shard`` into a single array of rows."""
    offsets = sizes_to_offsets(payloads["n_rows"].to_numpy())
    rows = np.zeros((offsets[-1], n_columns), dtype)
    for payload, chunk in zip(
        payloads["parcel"].to_pylist(), np.split(rows, offsets[1:])
    ):
        byte_mask = np.frombuffer(payload, bool, count=chunk[0].nbytes)
        planes = pa.decompress(
            payload[len(byte_mask) :], byte_mask.sum() * len(chunk), "zstd"
        )
        chunk.view(np.uint8).T[byte_mask] = np.frombuffer(planes, np.uint8).reshape(
            -1, len(chunk)
        )
        np.cumsum(chunk[:, 0], out=chunk[:, 0])
    return rows


def _order_by_leading_bits(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys`` by their leading bits.

    Overwriting each key's low bits with its index and sorting is far faster than ``argsort``.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed_keys = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    packed_keys.sort()
    return (packed_keys & index_mask).view(np.int64)
