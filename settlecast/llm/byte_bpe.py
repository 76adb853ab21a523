"""Byte-level BPE encoding and decoding with tiktoken-compatible token ids.

A regex pre-tokenizes each text into pieces. Each piece starts as single bytes, and the adjacent
pair whose concatenation has the lowest rank is merged until no ranked pair remains. A segment tree
over byte positions stores ``rank * width + position`` for every active pair, so its root is the
leftmost lowest-ranked pair. Each merge costs three point updates: the preceding pair, the following
pair and the removed pair.

No shuffle is required. Within a batch of texts, each distinct piece is encoded only once, and
merges for pieces of similar length are vectorised across the rows of one array.

Letter and digit classes come from the ``regex`` package. Characters newer than tiktoken's Unicode
tables may be split differently.
"""

import base64
import itertools
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from settlecast.errors import MalformedInputError
from settlecast.llm.tasks import (
    sizes_to_offsets,
    spans_to_indices,
    sanitize_text,
    with_computed_columns,
)
from settlecast.models.tasks import broadcast_per_worker

# Pre-tokenization pattern used to build GPT-2-style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NO_RANK = 2**31 - 1
REMOVED = -1

# Below this batch size, merging pieces one at a time is faster than the vectorised path.
FEWEST_SIDE_BY_SIDE = 16

# Target limit on the total number of segment tree leaves in a vectorised batch.
MAX_LEAVES_PER_BATCH = 2**17


class BytePairCodec:
    """Byte-level BPE codec defined by a split pattern and a vocabulary with ranks as token ids."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = dict(ranks)
        self._splitter = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), NO_RANK])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        # Split lazily: as Python strings, a batch's pieces would use 15x the memory of the batch.
        matches = (
            self._splitter.findall(text.as_py(), concurrent=False) for text in texts
        )
        chunks = [pa.array(text_pieces, pa.binary()) for text_pieces in matches]
        pieces = (
            pa.chunked_array(chunks, pa.binary()).combine_chunks().dictionary_encode()
        )
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        piece_offsets = sizes_to_offsets(
            np.array([len(text_pieces) for text_pieces in chunks])
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(piece_offsets), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an invalid id."""
        flat_ids = ids.flatten().fill_null(REMOVED).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), pa.scalar(b""))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(pieces).to_numpy()
        offsets = sizes_to_offsets(sizes)
        buffer = b"".join(pieces.to_numpy(zero_copy_only=False))
        byte_values = np.frombuffer(buffer, np.uint8)

        # Each token id is stored at the position of the token's first byte.
        ids = np.full(len(byte_values), REMOVED, np.int32)
        exact_match_ids = (
            pc.index_in(pieces, self._tokens).fill_null(REMOVED).to_numpy()
        )
        ids[offsets[:-1]] = exact_match_ids
        depths = np.where(exact_match_ids == REMOVED, np.frexp(sizes)[1], 0)
        for depth, piece_indices in _batch_by_tree_depth(depths):
            if len(piece_indices) < FEWEST_SIDE_BY_SIDE:
                for start, end in zip(
                    offsets[piece_indices], offsets[piece_indices + 1]
                ):
                    ids[start:end] = self._merge_one(buffer[start:end], depth)
            else:
                byte_mask = np.arange(2**depth) < sizes[piece_indices, None]
                byte_indices = spans_to_indices(
                    offsets[piece_indices], sizes[piece_indices]
                )
                rows = np.full(byte_mask.shape, REMOVED)
                rows[byte_mask] = self._byte_ids[byte_values[byte_indices]]
                ids[byte_indices] = self._merge_side_by_side(rows, depth)[byte_mask]
        token_mask = ids != REMOVED
        return pa.ListArray.from_arrays(
            sizes_to_offsets(token_mask)[offsets], ids[token_mask]
        )

    def _merge_one(self, piece: bytes, depth: int) -> list[int]:
        """Apply BPE merges to a single piece of fewer than ``2 ** depth`` bytes."""
        size, width = len(piece), 2**depth
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size + 1))
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        tree = [NO_RANK * width] * (2 * width)

        def update_tree(position: int) -> None:
            end = next_pos[next_pos[position]]
            is_pair = ids[position] != REMOVED and end <= size
            rank = self._ranks.get(piece[position:end], NO_RANK) if is_pair else NO_RANK
            node = width + position
            value = rank * width + position
            while node and tree[node] != value:
                tree[node] = value
                node, value = node // 2, min(value, tree[node ^ 1])

        for position in range(size):
            update_tree(position)
        while tree[1] < NO_RANK * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            ids[left], ids[right] = rank, REMOVED
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for position in (max(prev_pos[left], 0), left, right):
                update_tree(position)
        return ids

    def _merge_side_by_side(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """Apply vectorised BPE merges to rows of ``2 ** depth`` ids, each ending in ``REMOVED``."""
        n_rows, width = rows.shape
        ids = rows.ravel()
        positions = np.tile(np.arange(width), n_rows)
        next_pos = np.minimum(positions + 1, width - 1)
        prev_pos = np.maximum(positions - 1, 0)

        def compute_leaves(offset: np.ndarray, position: np.ndarray) -> np.ndarray:
            pair_keys = (
                ids[offset + position] << 32 | ids[offset + next_pos[offset + position]]
            )
            return (
                self._pair_ranks[self._pairs.get_indexer(pair_keys)] * width + position
            )

        # One array per tree level, shared by all trees and ordered from leaves to roots.
        levels = [compute_leaves(np.arange(len(ids)) - positions, positions)]
        for _ in range(depth):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        roots = levels[-1]

        active_rows = np.arange(n_rows)
        while len(active_rows := active_rows[roots[active_rows] < NO_RANK * width]):
            offset = active_rows * width
            rank = roots[active_rows] >> depth
            left = roots[active_rows] & (width - 1)
            right = next_pos[offset + left]
            ids[offset + left], ids[offset + right] = rank, REMOVED
            next_pos[offset + left] = next_pos[offset + right]
            prev_pos[offset + next_pos[offset + left]] = left
            offset, changed_pos = np.tile(offset, 3), np.hstack(
                [prev_pos[offset + left], left, right]
            )
            node = offset + changed_pos
            levels[0][node] = compute_leaves(offset, changed_pos)
            for children, parents in itertools.pairwise(levels):
                parents[node >> 1] = np.minimum(children[node], children[node ^ 1])
                node >>= 1
        return ids.reshape(rows.shape)


def load_codec(path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    """Load a codec from a ``.tiktoken`` file with one base64 token and its rank per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise MalformedInputError(f"{path} does not give every single byte a rank")
    return BytePairCodec(ranks, pattern)


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``token_ids``, empty for null or empty text. Special tokens are encoded as plain text."""
    get_codec = broadcast_per_worker(docs.sparkSession, codec)
    return with_computed_columns(
        docs,
        sanitize_text(),
        "token_ids array<int>",
        lambda texts: [get_codec().encode(texts)],
    )


def decode(rows: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` to ``decoded`` bytes: empty for a null list, null for an invalid id."""
    get_codec = broadcast_per_worker(rows.sparkSession, codec)
    ids = coalesce("token_ids", array().cast("array<int>"))
    return with_computed_columns(
        rows, ids, "decoded binary", lambda batch: [get_codec().decode(batch)]
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Compute ``decode(encode(docs))`` without sending the ids through the JVM between steps."""
    get_codec = broadcast_per_worker(docs.sparkSession, codec)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)]

    return with_computed_columns(
        docs, sanitize_text(), "token_ids array<int>, decoded binary", encode_and_decode
    )


def _batch_by_tree_depth(depths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield size-limited ``(depth, piece_indices)`` batches of the pieces that need merging."""
    for depth in np.unique(depths[depths > 0]).tolist():
        indices = np.flatnonzero(depths == depth)
        batch_size = max(MAX_LEAVES_PER_BATCH >> depth, 4 * FEWEST_SIDE_BY_SIDE)
        yield from (
            (depth, indices[i : i + batch_size])
            for i in range(0, len(indices), batch_size)
        )
