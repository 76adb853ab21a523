"""Token alignment between two tokenizers, for transferring labels or logits from one to the other.

Both sides, A and B, decode to the same bytes. A *link* is an A token and a B token whose byte spans
overlap. When two tokens overlap, one starts inside the other. An as-of join keyed by document
therefore finds the token on the other side that covers each token's start, and joining in both
directions yields all links. Linked tokens that end at the same byte mark the end of a *group*.

Alignment requires no shuffle. Corpus-wide support for each link is computed in a separate step.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    monotonically_increasing_id,
    struct,
)

from settlecast.errors import InvalidSettingError
from settlecast.llm.joins import skew_join_groups
from settlecast.llm.tasks import (
    sizes_to_offsets,
    replace_with_computed_columns,
    slices_by_size,
    sanitize_text,
    with_computed_columns,
)
from settlecast.llm.tokenizer_pair import ID_BITS, Tokenizer, TokenizerPair
from settlecast.models.tasks import broadcast_per_worker
from settlecast.sources.scratch import materialize, new_scratch_path
from settlecast.sources.tables import save_table

# Available output columns. Each is documented on the ``Alignment`` method of the same name.
OUTPUTS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int>>",
    "groups": "string",
    "id_pairs": "array<struct<a_id: int, b_id: int, n_links: int>>",
}

# Align documents in batches of about this many tokens per side, so they fit in the CPU cache.
BATCH_TOKENS = 2**16

# Broadcast the support table up to this many id pairs (about 35 MB). Join larger tables instead.
MAX_SHARED_PAIRS = 2**21

_SUPPORT = ("n_best", "count_sum")
_SEPARATORS = (",", "|", ";", "")


class Side:
    """One tokenizer's tokens for a batch of documents. Byte offsets are relative to the batch."""

    def __init__(self, id_lists: pa.ListArray, tokenizer: Tokenizer) -> None:
        self.lists = id_lists
        self.ids = id_lists.flatten().to_numpy()
        self.counts = id_lists.value_lengths().to_numpy().astype(np.int64)
        self.documents = np.arange(len(id_lists)).repeat(self.counts)
        offsets = sizes_to_offsets(tokenizer.sizes[self.ids])
        self.starts, self.ends = offsets[:-1], offsets[1:]

    def covering(self, other: "Side") -> np.ndarray:
        """For each token, return the index of the ``other`` token that contains its first byte."""
        other_df = other.frame(token=np.arange(len(other.ids)))
        return pd.merge_asof(self.frame(), other_df, on="start", by="document")[
            "token"
        ].to_numpy()

    def frame(self, **extra_columns: np.ndarray) -> pd.DataFrame:
        """Return a pandas DataFrame with one row per token."""
        columns = {"document": self.documents, "start": self.starts, **extra_columns}
        return pd.DataFrame(columns, copy=False)

    def places(self, token_indices: np.ndarray) -> np.ndarray:
        """Convert batch-level token indices to positions within their documents."""
        return (
            token_indices - sizes_to_offsets(self.counts)[self.documents[token_indices]]
        )


class Alignment:
    """The links of a batch of documents: A token ``link_a[i]`` overlaps B token ``link_b[i]``."""

    def __init__(self, a: Side, b: Side, id_strings: pa.Array) -> None:
        self.a, self.b, self.numerals = a, b, id_strings
        a_to_b, b_to_a = a.covering(b), b.covering(a)
        (interior_b,) = (b.starts != a.starts[b_to_a]).nonzero()
        self.link_a = np.r_[: len(a.ids), b_to_a[interior_b]]
        self.link_b = np.r_[a_to_b, interior_b]

    @cached_property
    def group_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the last A token and the last B token of each group, in order."""
        (end_links,) = (self.a.ends[self.link_a] == self.b.ends[self.link_b]).nonzero()
        return np.sort(self.link_a[end_links]), np.sort(self.link_b[end_links])

    def n_a(self) -> np.ndarray:
        """Return the number of A tokens per document."""
        return self.a.counts

    def n_b(self) -> np.ndarray:
        """Return the number of B tokens per document."""
        return self.b.counts

    def n_groups(self) -> np.ndarray:
        """Return the number of groups per document."""
        return self._count_by_document(self.group_ends[0])

    def n_links(self) -> np.ndarray:
        """Return the number of links per document."""
        return self._count_by_document(self.link_a)

    def a_ids(self) -> pa.Array:
        """Return the A token ids of each document."""
        return self.a.lists

    def b_ids(self) -> pa.Array:
        """Return the B token ids of each document."""
        return self.b.lists

    def links(self) -> pa.Array:
        """Return the links in text order, as zero-based indices into ``a_ids`` and ``b_ids``."""
        sort_idx = (self.link_a + self.link_b).argsort()
        a = self.a.places(self.link_a[sort_idx])
        b = self.b.places(self.link_b[sort_idx])
        return _to_struct_list_array(sizes_to_offsets(self.n_links()), a=a, b=b)

    def groups(self) -> pa.Array:
        """Serialize each document's token ids by group, e.g. ``a1,a2|b1;a3|b2,b3``."""
        (last_a, last_b), n_separators = self.group_ends, len(_SEPARATORS)
        a_codes = n_separators * self.a.ids
        b_codes = n_separators * self.b.ids
        a_codes[last_a] += _SEPARATORS.index("|")
        is_doc_end = np.diff(self.b.documents[last_b], append=-1) != 0
        b_codes[last_b] += np.where(
            is_doc_end, _SEPARATORS.index(""), _SEPARATORS.index(";")
        )
        run_lengths = np.diff(
            np.column_stack([last_a, last_b]), axis=0, prepend=-1
        ).ravel()
        is_a = np.resize([True, False], len(run_lengths)).repeat(run_lengths)
        codes = np.empty(len(is_a), np.int32)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_codes, b_codes
        _, offsets, data = self.numerals.take(codes).buffers()
        doc_offsets = np.frombuffer(offsets, np.int32)[
            sizes_to_offsets(self.a.counts + self.b.counts)
        ]
        return pa.StringArray.from_buffers(
            len(doc_offsets) - 1, pa.py_buffer(doc_offsets), data
        )

    def id_pairs(self) -> pa.Array:
        """Return each document's distinct linked id pairs in ascending order, with link counts."""
        pair_keys = _pair_keys(self.a.ids[self.link_a], self.b.ids[self.link_b])
        doc_pair_keys = self.a.documents[self.link_a] << 2 * ID_BITS | pair_keys
        keys, n_links = np.unique(doc_pair_keys, return_counts=True)
        offsets = keys.searchsorted(np.arange(len(self.a.counts) + 1) << 2 * ID_BITS)
        a_id = keys >> ID_BITS & 2**ID_BITS - 1
        b_id = keys & 2**ID_BITS - 1
        return _to_struct_list_array(offsets, a_id=a_id, b_id=b_id, n_links=n_links)

    def _count_by_document(self, a_indices: np.ndarray) -> np.ndarray:
        return np.bincount(self.a.documents[a_indices], minlength=len(self.a.counts))


def align_tokens(
    docs: DataFrame, a: Tokenizer, b: Tokenizer, outputs: Sequence[str] = tuple(OUTPUTS)
) -> DataFrame:
    """Align both tokenizations of each full, space-prefixed text and add the selected ``OUTPUTS``.

    A text that is null, empty or fails to round-trip through either tokenizer has no tokens: its
    counts are 0, and its lists and groups are empty. Duplicate rows each get their own result.
    """
    if not outputs or set(outputs) - set(OUTPUTS):
        raise InvalidSettingError(f"choose outputs from {', '.join(OUTPUTS)}")
    vocab_size = max(len(a.sizes), len(b.sizes))
    id_strings = pa.array(
        [f"{id_}{sep}" for id_ in range(vocab_size) for sep in _SEPARATORS]
    )
    get_broadcast = broadcast_per_worker(
        docs.sparkSession, (TokenizerPair(a, b), id_strings)
    )

    def align(texts: pa.Array) -> list[pa.Array]:
        pair, id_strings = get_broadcast()
        ids, results = pair.encode(texts), []
        for batch in slices_by_size(ids.a.value_lengths().to_numpy() + 1, BATCH_TOKENS):
            aligned = Alignment(
                Side(ids.a[batch], pair.a), Side(ids.b[batch], pair.b), id_strings
            )
            results.append([pa.array(getattr(aligned, name)()) for name in outputs])
        return list(map(pa.concat_arrays, zip(*results)))

    output_ddl = ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs)
    return with_computed_columns(docs, sanitize_text(), output_ddl, align)


def pair_support(aligned: DataFrame) -> DataFrame:
    """Return ``(a_id, b_id, n_documents, is_best)`` for each distinct pair in ``id_pairs``.

    ``n_documents`` counts the rows containing the pair. ``is_best`` flags the pairs with the
    highest count for their A id, including ties.
    """
    grouped = aligned.select(inline("id_pairs")).groupBy("a_id", "b_id")
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    pair_counts = grouped.agg(count("*").alias("n_documents"))
    return pair_counts.withColumn("is_best", col("n_documents") == max_count)


def with_link_support(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_SHARED_PAIRS
) -> DataFrame:
    """Replace ``id_pairs`` with corpus-wide support metrics for each row's links.

    ``n_best`` counts the links flagged ``is_best`` by ``pair_support``, and ``count_sum`` sums
    ``n_documents`` over the links. Both are 0 for rows without links. The aligned rows are
    materialized so they are computed only once.
    """
    input_df = aligned.drop(*_SUPPORT)
    # Temporarily rename the passthrough columns by position to avoid name collisions.
    aliases = [
        name if name == "id_pairs" else f"c{i}"
        for i, name in enumerate(input_df.columns)
    ]
    passthrough = [
        col(c).alias(name)
        for c, name in zip(aliases, input_df.columns)
        if c != "id_pairs"
    ]
    with_row_ids = input_df.toDF(*aliases).withColumn(
        "number", monotonically_increasing_id()
    )
    staged_df = save_table(with_row_ids, new_scratch_path(aligned.sparkSession))
    support = materialize(pair_support(staged_df))
    if support.count() <= max_broadcast_pairs:
        result_df = _lookup_support(staged_df, support.toArrow())
    else:
        result_df = _join_support(staged_df, support)
    return result_df.select(*passthrough, *_SUPPORT)


def _lookup_support(df: DataFrame, support: pa.Table) -> DataFrame:
    a_ids, b_ids, n_documents, is_best = (
        column.to_numpy() for column in support.columns
    )
    index = pd.Index(_pair_keys(a_ids, b_ids))
    get_broadcast = broadcast_per_worker(df.sparkSession, (index, is_best, n_documents))

    def sum_support(id_pairs: pa.Array) -> list[np.ndarray]:
        pair_index, *metrics = get_broadcast()
        a_ids, b_ids, n_links = (
            field.to_numpy() for field in id_pairs.flatten().flatten()
        )
        indices = pair_index.get_indexer(_pair_keys(a_ids, b_ids))
        offsets = sizes_to_offsets(pc.list_value_length(id_pairs).to_numpy())
        return [
            np.diff(sizes_to_offsets(metric[indices] * n_links)[offsets])
            for metric in metrics
        ]

    return replace_with_computed_columns(
        df, "id_pairs", "n_best long, count_sum long", sum_support
    )


def _join_support(df: DataFrame, support: DataFrame) -> DataFrame:
    """Join support metrics, salting frequent pairs and aggregating per row before joining back."""
    pair = struct("a_id", "b_id").alias("pair")
    n_links = col("n_links")
    pair_stats = support.select(pair, col("n_documents").alias("n_rows"), "is_best")
    links = df.select("number", inline("id_pairs")).select("number", pair, n_links)
    metrics = n_links * col("is_best").cast("long"), n_links * col("n_rows")
    aggs = (F.sum(metric).alias(name) for name, metric in zip(_SUPPORT, metrics))
    totals = (
        skew_join_groups(links, pair_stats, "pair", ["number"])
        .groupBy("number")
        .agg(*aggs)
    )
    return (
        df.drop("id_pairs")
        .join(totals.hint("merge"), "number", "left")
        .fillna(0, _SUPPORT)
    )


def _pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << ID_BITS | b_ids


def _to_struct_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    columns = [values.astype(np.int32) for values in fields.values()]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, list(fields))
    )
