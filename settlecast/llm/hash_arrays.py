"""Read-only lookup tables from 64-bit hashes to counts, stored as memory-mapped sorted arrays.

A table is a set of shards, one Arrow file each. A shard stores its hashes sorted and without their
leading bits: a directory maps each bit prefix to its start offset. Rows of counts are often
repeated, so they are dictionary-encoded and each hash stores only the index of its row.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from settlecast.llm.tasks import sizes_to_offsets
from settlecast.llm.words import hash_columns, find_run_starts

HASHES_PER_BUCKET = 16

# A process can map only about 65,000 files, so a table evicts shards beyond this limit.
MAX_MAPPED_SHARDS = 8_000


def shard_of(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each hash."""
    return (hashes % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))


@dataclass(frozen=True)
class Shard:
    """One shard of sorted ``keys``; the counts for key ``i`` are in row ``codes[i]``."""

    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, key_type: type) -> "Shard":
        """Build a shard from sorted hashes.

        With 32-bit keys, the false positive rate is about 1 in 300 million.
        """
        n_buckets = 2 ** max((len(hashes) // HASHES_PER_BUCKET).bit_length(), 1)
        buckets, keys = _split_hashes(hashes, n_buckets, np.dtype(key_type))
        codes, uniques = pd.factorize(hash_columns(counts.T))
        unique_row_idx = np.empty(len(uniques), np.int64)
        unique_row_idx[codes] = np.arange(len(codes))
        directory = sizes_to_offsets(np.bincount(buckets, minlength=n_buckets))
        return cls(
            _downcast_counts(directory),
            keys,
            _downcast_counts(codes),
            _downcast_counts(counts[unique_row_idx].ravel()),
        )

    def save(self, output_dir: str) -> str:
        """Write the shard and return its file name, which is unique so task attempts can't clash."""
        file_system, path = fs.FileSystem.from_uri(output_dir)
        file_system.create_dir(path)
        name = f"{uuid.uuid4().hex}.arrow"
        batch = pa.record_batch(
            {
                field: pa.ListArray.from_arrays([0, len(a)], a)
                for field, a in vars(self).items()
            }
        )
        with file_system.open_output_stream(f"{path}/{name}") as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write(batch)
        return name

    @classmethod
    def mapped(cls, path: str) -> "Shard":
        """Memory-map a saved shard. Pages load on demand and are shared by a machine's workers."""
        with pa.memory_map(path) as source:
            return cls._read(source)

    @classmethod
    def fetched(cls, uri: str) -> "Shard":
        """Memory-map a local shard, or read a remote one fully into memory."""
        file_system, path = fs.FileSystem.from_uri(uri)
        if isinstance(file_system, fs.LocalFileSystem):
            return cls.mapped(path)
        with file_system.open_input_file(path) as source:
            return cls._read(source)

    @classmethod
    def _read(cls, source: pa.NativeFile) -> "Shard":
        batch = pa.ipc.open_file(source).get_batch(0)
        return cls(*(column.values.to_numpy() for column in batch.columns))

    def look_up(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return ``width`` counts per hash, or zeros for a missing hash."""
        buckets, keys = _split_hashes(hashes, len(self.directory) - 1, self.keys.dtype)
        pos = self.directory.take(buckets).astype(np.int64)
        remaining = self.directory.take(buckets + 1) - pos
        for _ in range(int(remaining.max() - 1).bit_length()):
            half = remaining >> 1
            pos += half * (self.keys.take(pos + half, mode="clip") <= keys)
            remaining -= half
        found = (remaining > 0) & (self.keys.take(pos, mode="clip") == keys)
        rows = self.counts.reshape(-1, width).take(
            self.codes.take(pos, mode="clip"), axis=0
        )
        return rows * found[:, None]


class HashTable:
    """Sharded lookup table that opens shards lazily. A shard without a file is treated as empty."""

    def __init__(
        self,
        paths: Mapping[int, str],
        n_shards: int,
        width: int,
        open_shard: Callable[[str], Shard] = Shard.mapped,
    ) -> None:
        self._paths = paths
        self._n_shards = n_shards
        self._width = width
        self._open = open_shard
        self._shards: dict[int, Shard] = {}

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row of counts per hash, or zeros for a missing hash."""
        shards = shard_of(hashes, self._n_shards)
        sort_order = np.argsort(shards, kind="stable")
        starts = find_run_starts(shards[sort_order]).tolist()
        shard_ids = shards[sort_order[starts]].tolist()
        offsets = [*starts, len(hashes)]
        hashes, counts = hashes[sort_order], np.zeros(
            (len(hashes), self._width), np.int64
        )
        for shard_id, shard_slice in zip(shard_ids, map(slice, offsets, offsets[1:])):
            if shard_id not in self._paths:
                continue
            if shard_id not in self._shards:
                if len(self._shards) >= MAX_MAPPED_SHARDS:
                    self._shards.popitem()
                self._shards[shard_id] = self._open(self._paths[shard_id])
            counts[shard_slice] = self._shards[shard_id].look_up(
                hashes[shard_slice], self._width
            )
        inverse_order = np.empty_like(sort_order)
        inverse_order[sort_order] = np.arange(len(inverse_order))
        return counts.take(inverse_order, axis=0)


def _split_hashes(
    hashes: np.ndarray, n_buckets: int, key_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into a bucket (leading bits) and a key (next bits that fit ``key_type``)."""
    prefix_bits = n_buckets.bit_length() - 1
    keys = hashes << np.uint64(prefix_bits) >> np.uint64(64 - 8 * key_type.itemsize)
    return (hashes >> np.uint64(64 - prefix_bits)).astype(np.int64), keys.astype(
        key_type
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))
