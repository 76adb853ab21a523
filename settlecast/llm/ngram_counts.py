"""Distributed n-gram counting that builds the count tables of a Kneser-Ney model.

The first pass counts words and assigns word IDs. The second counts the highest-order n-grams, and
each lower order is derived from the one above with one more shuffle. Every shuffle is keyed by the
hash of the full n-gram and preceded by map-side aggregation, so frequent words and phrases do not
cause skew.

Each task's fan-out is bounded. If the shard count exceeds that bound, n-grams are routed through an
intermediate task in the target shard range, which keeps the work linear in the corpus size.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, isnotnull, pmod, when, xxhash64

from settlecast.llm.hash_arrays import HashTable, Shard, shard_of
from settlecast.llm.parcels import sum_by_hash, serialize_by_shard, deserialize_rows
from settlecast.llm.tasks import split_batches, limit_arrow_batch_size
from settlecast.llm.words import Words, hash_columns, sliding_windows
from settlecast.session import get_shuffle_partitions

# Each shard is merged in memory, which takes about 200 bytes per token.
TOKENS_PER_SHARD = 1_000_000

# Above this many payloads per batch, their overhead exceeds the cost of an extra shuffle.
MAX_FAN_OUT = 4_096

# Most words repeat within a batch, so a vocabulary shard can cover far more text.
TEXT_BYTES_PER_WORD_SHARD = 32 * 2**20

UNKNOWN, BEGIN, END, FIRST_WORD = range(4)

# An n-gram entry stores its count and its context statistics: the total count of its extensions and
# the number of extensions with a count of 1, 2 and 3+. A word entry stores its count and its ID.
NGRAM_WIDTH = 5
WORD_WIDTH = 2

# Each row holds either a shuffle payload (``parcel``) or the metadata of a written shard.
_ROW_SCHEMA = (
    "shard int, n_rows int, parcel binary, level int, file string, tally array<long>"
)
_ARROW_ROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "n_rows": pa.int32(),
        "parcel": pa.binary(),
        "level": pa.int32(),
        "file": pa.string(),
        "tally": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class CountTable:
    """A table's shard files, total count, and number of entries with count 1, 2, 3, 4 and 5+."""

    n_shards: int
    files: Mapping[int, str]
    total: int
    count_of_counts: Sequence[int]

    @classmethod
    def of(cls, n_shards: int, metadata: Sequence[Row]) -> "CountTable":
        """Build a table by aggregating its per-shard metadata rows."""
        total, *histogram = sum(
            (np.array(row.tally) for row in metadata), np.zeros(6, int)
        ).tolist()
        return cls(
            n_shards, {row.shard: row.file for row in metadata}, total, histogram
        )

    def mapped(self, directory: str, width: int) -> HashTable:
        """Open the table from a directory on the local file system."""
        paths = {
            int(shard): f"{directory}/{name}" for shard, name in self.files.items()
        }
        return HashTable(paths, self.n_shards, width)


def tokenize_words(texts: pa.Array) -> Words:
    """Tokenize texts into words for the model, lowercasing ASCII letters only."""
    return Words.of(pc.ascii_lower(texts))


def token_stream(words: Words, ids: np.ndarray, order: int) -> np.ndarray:
    """Concatenate word IDs, padding each text with ``order - 1`` ``BEGIN`` IDs and one ``END``."""
    stream = np.full(len(words.codes) + order * words.n_texts, BEGIN, ids.dtype)
    stream[np.arange(len(words.codes)) + order * words.owners + order - 1] = ids[
        words.codes
    ]
    stream[np.cumsum(words.counts() + order) - 1] = END
    return stream


def count_words(texts: DataFrame, n_bytes: int, output_dir: str) -> CountTable:
    """Count the words in a text column and assign IDs. Frequent words get low IDs."""
    n_shards = _shard_count(texts, n_bytes / TEXT_BYTES_PER_WORD_SHARD)

    def count_batch(batch: pa.Array) -> list[dict]:
        words = tokenize_words(batch)
        counts = np.bincount(words.codes, minlength=len(words.spellings)).astype(
            np.uint64
        )
        hashes = words.spelling_hashes()[counts > 0]
        counts = counts[counts > 0]
        return serialize_by_shard(
            shard_of(hashes, n_shards), np.column_stack([counts, hashes])
        )

    def reduce_shard(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        word_rows = deserialize_rows(group, 2, np.uint64)
        hashes, unique_idx = sum_by_hash(word_rows[:, 1].copy(), word_rows, range(1))
        counts = word_rows[unique_idx, 0].astype(np.int64)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        ids = FIRST_WORD + ranks * n_shards + shard
        vocab_shard = Shard.of(hashes, np.column_stack([counts, ids]), np.uint64)
        return pa.Table.from_pylist(
            [_shard_metadata(shard, 0, vocab_shard.save(output_dir), counts)],
            _ARROW_ROW_SCHEMA,
        )

    metadata = _reduce_by_shard(
        _map_blocks(texts, count_batch), n_shards, reduce_shard
    ).collect()
    return CountTable.of(n_shards, metadata)


def count_ngrams(
    texts: DataFrame,
    get_vocabulary: Callable[[], HashTable],
    n_tokens: int,
    order: int,
    output_dir: str,
    key_dtype: type,
) -> list[CountTable]:
    """Build the n-gram count tables for orders 1 to ``order``.

    The highest order holds raw counts. Lower orders hold continuation counts: the number of
    distinct words that precede each n-gram.
    """
    n_shards = _shard_count(texts, n_tokens / TOKENS_PER_SHARD)
    dtype = np.uint32 if n_tokens < 2**30 else np.uint64
    strides = _routing_strides(n_shards)

    # Each row of ``ngram_rows`` holds an n-gram's ``level`` word IDs followed by its counts.
    def combine_and_serialize(
        ngram_rows: np.ndarray, level: int, stride: int = strides[0]
    ) -> list[dict]:
        hashes = hash_columns(ngram_rows.T[:level])
        keep_mask = np.zeros(len(ngram_rows), bool)
        keep_mask[
            sum_by_hash(hashes, ngram_rows, range(level, ngram_rows.shape[1]))[1]
        ] = True
        range_starts = shard_of(hashes[keep_mask], n_shards) // stride * stride
        return serialize_by_shard(range_starts, ngram_rows.compress(keep_mask, axis=0))

    def count_batch(batch: pa.Array) -> list[dict]:
        words = tokenize_words(batch)
        ids = get_vocabulary().look_up(words.spelling_hashes())[:, 1]
        *context, last = sliding_windows(
            token_stream(words, ids.astype(dtype), order), order
        )
        ngram_rows = np.column_stack([*context, last, np.ones_like(last)])
        return combine_and_serialize(ngram_rows.compress(last != BEGIN, axis=0), order)

    def make_reducer(
        level: int, next_stride: int | None = None
    ) -> Callable[[pa.Table], pa.Table]:
        """Return a reducer that writes a shard, or forwards payloads if ``next_stride`` is set."""
        width = 1 if level == order else NGRAM_WIDTH

        def reduce_shard(group: pa.Table) -> pa.Table:
            rows = group.filter(group["parcel"].is_null()).to_pylist()
            payloads = group.filter(group["parcel"].is_valid())
            if len(payloads) and next_stride:
                rows += combine_and_serialize(
                    deserialize_rows(payloads, level + width, dtype), level, next_stride
                )
            elif len(payloads):
                ngram_rows = deserialize_rows(payloads, level + width, dtype)
                hashes = hash_columns(ngram_rows.T[:level])
                hashes, unique_idx = sum_by_hash(
                    hashes, ngram_rows, range(level, level + width)
                )
                ngram_rows = ngram_rows.take(unique_idx, axis=0)
                filename = Shard.of(hashes, ngram_rows[:, level:], key_dtype).save(
                    output_dir
                )
                rows.append(
                    _shard_metadata(
                        group["shard"][0].as_py(), level, filename, ngram_rows[:, level]
                    )
                )
                if level > 1:
                    rows += combine_and_serialize(
                        _lower_order_counts(ngram_rows, level), level - 1
                    )
            return pa.Table.from_pylist(rows, _ARROW_ROW_SCHEMA)

        return reduce_shard

    shuffle_df = _map_blocks(texts, count_batch)
    for level in range(order, 0, -1):
        for stride, next_stride in zip(strides, strides[1:]):
            salt = pmod(xxhash64("parcel"), stride).cast("int")
            salted_shard = col("shard") + when(isnotnull("parcel"), salt).otherwise(0)
            shuffle_df = _reduce_by_shard(
                shuffle_df.withColumn("shard", salted_shard),
                n_shards,
                make_reducer(level, next_stride),
            )
        shuffle_df = _reduce_by_shard(shuffle_df, n_shards, make_reducer(level))
    metadata = shuffle_df.collect()
    return [
        CountTable.of(n_shards, [row for row in metadata if row.level == level])
        for level in range(1, order + 1)
    ]


def _shard_count(texts: DataFrame, min_shards: float) -> int:
    return max(get_shuffle_partitions(texts.sparkSession), math.ceil(min_shards))


def _routing_strides(n_shards: int) -> list[int]:
    """Return the size of the shard ranges targeted at each routing hop."""
    n_hops = max(math.ceil(math.log(n_shards, MAX_FAN_OUT)), 1)
    fan_out = math.ceil(n_shards ** (1 / n_hops))
    return [fan_out**hop for hop in reversed(range(n_hops))]


def _lower_order_counts(ngram_rows: np.ndarray, level: int) -> np.ndarray:
    """Return each distinct n-gram's contribution to its suffix count and context statistics."""
    observed = ngram_rows.compress(ngram_rows[:, level] > 0, axis=0)
    *words, count = observed.T[: level + 1]
    increments = np.zeros((2, len(observed), level - 1 + NGRAM_WIDTH), observed.dtype)
    suffix_columns = [*words[1:], 1]
    context_columns = [*words[:-1], 0, count, count == 1, count == 2, count > 2]
    for rows, columns in zip(increments, (suffix_columns, context_columns)):
        for i, column in enumerate(columns):
            rows[:, i] = column
    return increments.reshape(-1, increments.shape[2])


def _shard_metadata(shard: int, level: int, filename: str, counts: np.ndarray) -> dict:
    histogram = np.bincount(np.minimum(counts, 5).astype(np.uint8), minlength=6)[1:]
    return {
        "shard": shard,
        "level": level,
        "file": filename,
        "tally": [int(counts.sum()), *histogram],
    }


def _map_blocks(
    texts: DataFrame, count_batch: Callable[[pa.Array], list[dict]]
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.RecordBatch.from_pylist(
                count_batch(batch.column(0)), _ARROW_ROW_SCHEMA
            )

    limit_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(count_partition, _ROW_SCHEMA)


def _reduce_by_shard(
    df: DataFrame, n_shards: int, reducer: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    return (
        df.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(reducer, _ROW_SCHEMA)
    )
