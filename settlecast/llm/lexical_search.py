"""BM25 document ranking for a set of queries, using exact integer arithmetic.

A score is the dot product of two vectors over the query vocabulary. The query vector holds each
term's IDF weight times its frequency in the query. The document vector holds each term's *impact*,
which saturates with term frequency and decreases with document length.

One pass counts the query terms in every text and saves the counts, which Spark aggregates into
corpus statistics. Each task then searches its partition using norm buckets and emits only its local
top k per query. Neither texts nor postings are shuffled, so no term can become a hot key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, desc, explode, row_number
from pyspark.sql.types import StructType

from settlecast.errors import InvalidSettingError
from settlecast.functions.arithmetic import total
from settlecast.llm import norm_buckets
from settlecast.llm.item_groups import iter_item_groups
from settlecast.llm.norm_buckets import SparseRows
from settlecast.llm.tasks import (
    split_batches,
    replace_with_computed_columns,
    sanitize_text,
)
from settlecast.models.tasks import broadcast_per_worker
from settlecast.operators.stacking import union_all
from settlecast.sources.scratch import Relay, materialize
from settlecast.sources.small import create_small_df

N_RESULTS = 10

# Maximum size of each broadcast group of queries. Each group requires one pass over the texts.
MAX_GROUP_BYTES = 8 * 2**20

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in hundredths; weights are thousandths, rounded down."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise InvalidSettingError(
                "k1 cannot be negative, and b lies from 0 to 100 percent"
            )

    def weights(self, doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
        """Compute each term's IDF weight from its document frequency."""
        ratios = ((2 * n_documents + 2) / (2 * n + 1) for n in doc_freqs.tolist())
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def impacts(
        self, counts: SparseRows, lengths: list[int], n_documents: int, n_terms: int
    ) -> SparseRows:
        """Compute impacts, in millionths, from term counts and document lengths in terms."""
        relative_lengths = [
            self.b_percent * length * n_documents // n_terms for length in lengths
        ]
        length_norm = self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )
        impacts = (
            10**9 * counts.values // (1000 * counts.values + length_norm[counts.owners])
        )
        return counts._replace(values=impacts)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    n_results: int = N_RESULTS,
    scoring: Bm25 = Bm25(),
    max_group_bytes: int = MAX_GROUP_BYTES,
) -> DataFrame:
    """Return the top ``(item_id, rank, doc_id, score)`` rows for each ``(item_id, text)`` query.

    Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. Null
    or empty texts have no terms and do not count as documents. Only positive scores are ranked.
    Ranks start at 1, with ties broken by ascending ``doc_id``, nulls last.

    Duplicate documents are counted and ranked separately. Queries are deduplicated, but distinct
    texts that share an id are separate queries. Extra columns are ignored. The result is empty if
    either input is empty.
    """
    if n_results < 1:
        raise InvalidSettingError("a query must ask for 1 result or more")
    id_types = queries.schema["item_id"].dataType, docs.schema["doc_id"].dataType
    schema = (
        StructType()
        .add("query", "long")
        .add("doc_id", id_types[1])
        .add("score", "long")
    )
    schema.add("item_id", id_types[0])
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.where(col("rank") <= n_results).select(
            "item_id", "rank", "doc_id", "score"
        )

    rankings = []
    with Relay() as checkpoint:
        for query_group in iter_item_groups(queries, max_group_bytes):
            candidates = _local_top_k(
                docs, query_group, n_results, scoring, schema, checkpoint
            )
            rankings.append(materialize(select_top_k(candidates)))
    return union_all(
        rankings or [select_top_k(create_small_df(docs.sparkSession, [], schema))]
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of terms and the index of each term's source text."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    folded = [
        None,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_CASE_FOLD_TABLE)),
    ]
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), folded)
    )
    is_term = pc.not_equal(pc.binary_length(tokens.values), 0)
    return (
        tokens.values.filter(is_term),
        tokens.value_parent_indices().filter(is_term).to_numpy(),
    )


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, SparseRows]:
    """Return each text's total term count and its term frequencies over ``vocabulary``."""
    terms, text_ids = split_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    keys, counts = np.unique(
        (text_ids << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = keys.searchsorted(np.arange(len(texts) + 1) << 32)
    return np.bincount(text_ids, minlength=len(texts)), SparseRows(
        offsets, keys % 2**32, counts
    )


def _local_top_k(
    docs: DataFrame,
    queries: pa.Table,
    n_results: int,
    scoring: Bm25,
    schema: StructType,
    checkpoint: Relay,
) -> DataFrame:
    """Return each partition's top documents for every query in a group."""
    spark = docs.sparkSession
    texts = queries["text"].combine_chunks()
    vocabulary = split_terms(texts)[0].unique()
    counts_df = checkpoint.replace(
        _term_counts(docs, vocabulary).where(col("length") > 0)
    )
    corpus_stats = tuple(counts_df.agg(count("*"), total("length")).first())
    by_term = (
        counts_df.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[by_term["term"].to_numpy()] = by_term["count"].to_numpy()

    _, query_counts = count_terms(texts, vocabulary)
    weights = scoring.weights(doc_freqs, corpus_stats[0])[query_counts.terms]
    query_vectors = query_counts._replace(values=query_counts.values * weights)
    get_queries = broadcast_per_worker(spark, (queries["item_id"], query_vectors))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, vectors = get_queries()
        min_scores = np.ones(len(item_ids), np.int64)
        top_k = []
        for block in split_batches(batches):
            impacts = scoring.impacts(
                _to_sparse_rows(block), block["length"].to_pylist(), *corpus_stats
            )
            for hits in norm_buckets.search(vectors, impacts, min_scores):
                columns = [
                    hits.queries,
                    block["doc_id"].take(hits.documents),
                    hits.scores,
                ]
                candidates = [*top_k, pa.table(columns, ["query", "doc_id", "score"])]
                top_k = [
                    _keep_top_k(pa.concat_tables(candidates), n_results, min_scores)
                ]
        for table in top_k:
            yield from table.append_column(
                "item_id", item_ids.take(table["query"])
            ).to_batches()

    return counts_df.select("terms", "counts", "length", "doc_id").mapInArrow(
        search_partition, schema
    )


def _term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    get_vocabulary = broadcast_per_worker(docs.sparkSession, vocabulary)

    def count_batch(texts: pa.Array) -> list:
        lengths, (offsets, *columns) = count_terms(texts, get_vocabulary())
        lists = [
            pa.ListArray.from_arrays(offsets, column.astype(np.int32))
            for column in columns
        ]
        return [*lists, lengths]

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    schema = "terms array<int>, counts array<int>, length long"
    return replace_with_computed_columns(texts, "text", schema, count_batch)


def _to_sparse_rows(block: pa.RecordBatch) -> SparseRows:
    offsets = block["terms"].offsets.to_numpy().astype(np.int64)
    terms, counts = (block[name].flatten().to_numpy() for name in ("terms", "counts"))
    return SparseRows(offsets - offsets[0], terms, counts.astype(np.int64))


def _keep_top_k(
    candidates: pa.Table, n_results: int, min_scores: np.ndarray
) -> pa.Table:
    """Keep each query's top k, updating ``min_scores`` in place to its k-th score, if any."""
    sort_keys = [
        ("query", "ascending"),
        ("score", "descending"),
        ("doc_id", "ascending"),
    ]
    ranked = candidates.sort_by(sort_keys)
    queries = ranked["query"].to_numpy()
    scores = ranked["score"].to_numpy()
    ranks = np.arange(1, len(queries) + 1) - queries.searchsorted(queries)
    min_scores[queries[ranks == n_results]] = scores[ranks == n_results]
    return ranked.filter(ranks <= n_results)
