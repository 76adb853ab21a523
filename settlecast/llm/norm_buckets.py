"""Maximum inner product search on sparse integer vectors, based on LEMP (Teflioudi et al., 2015).

Documents are sorted by descending vector norm and split into buckets. Each query has a
*threshold*, the minimum score a document needs to enter its current top results.

1. By Cauchy-Schwarz, a query can skip a bucket if the product of their norms is below its
   threshold. Once every query skips a bucket, all later buckets are pruned too.
2. Within a bucket, each coordinate is bounded by the per-term maximum. A query's lowest-impact
   coordinates are replaced by that bound, or by the Cauchy-Schwarz bound if it is tighter, and
   only the remaining coordinates are scanned.
3. Documents whose upper bound meets the threshold are scored exactly, using integer arithmetic.

All values must be non-negative. Documents that score exactly the threshold are kept, so
tie-breaking is left to the caller.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from settlecast.llm.tasks import sizes_to_offsets, slices_by_size, spans_to_indices

# Approximate limits on documents and coordinates per bucket, and on query coordinates per batch.
# Together they bound the memory usage of a search.
BUCKET_DOCUMENTS = 128
BUCKET_COORDINATES = 2**15
QUERY_COORDINATES = 2**13

# Maximum fraction of a query's threshold that unscanned coordinates may contribute.
UNSCANNED_FRACTION = 0.4

# Products of norms are scaled up by this factor to allow for floating-point error.
ROUNDING_FACTOR = 1 + 1e-9


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of its terms and values."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of coordinates in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each coordinate."""
        return np.arange(len(self.sizes)).repeat(self.sizes)

    def lengths(self) -> np.ndarray:
        """Return the L2 norm of each row."""
        return np.sqrt(
            np.bincount(self.owners, self.values.astype(float) ** 2, len(self.sizes))
        )

    def sum_by_row(self, values: np.ndarray) -> np.ndarray:
        """Return exact per-row sums, given one or more integer values per coordinate."""
        sums = np.zeros((len(self.sizes), *values.shape[1:]), np.int64)
        sums[self.sizes > 0] = np.add.reduceat(
            values, self.offsets[:-1][self.sizes > 0]
        )
        return sums

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = spans_to_indices(self.offsets[rows], sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.terms[indices], self.values[indices]
        )

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Filter coordinates by a boolean mask, preserving all rows."""
        return SparseRows(
            sizes_to_offsets(mask)[self.offsets], self.terms[mask], self.values[mask]
        )


class Hits(NamedTuple):
    """Query-document pairs, as row indices, with their exact scores."""

    queries: np.ndarray
    documents: np.ndarray
    scores: np.ndarray


def search(
    queries: SparseRows, documents: SparseRows, thresholds: np.ndarray
) -> Iterator[Hits]:
    """Yield the query-document pairs that meet the query's threshold, bucket by bucket.

    ``thresholds`` must be positive. The caller may raise them in place between buckets.
    """
    query_norms = ROUNDING_FACTOR * queries.lengths()
    doc_norms = documents.lengths()
    norm_order = np.argsort(-doc_norms, kind="stable")
    doc_costs = np.maximum(documents.sizes, BUCKET_COORDINATES // BUCKET_DOCUMENTS)[
        norm_order
    ]
    for doc_idx in (
        norm_order[chunk] for chunk in slices_by_size(doc_costs, BUCKET_COORDINATES)
    ):
        (active,) = (query_norms * doc_norms[doc_idx[0]] >= thresholds).nonzero()
        if not len(active):
            return
        bucket = Bucket(documents.take(doc_idx), doc_norms[doc_idx])
        for query_idx in (
            active[chunk]
            for chunk in slices_by_size(queries.sizes[active], QUERY_COORDINATES)
        ):
            hits = bucket.search(queries.take(query_idx), thresholds[query_idx])
            if len(hits.scores):
                yield Hits(
                    query_idx[hits.queries], doc_idx[hits.documents], hits.scores
                )


class Bucket:
    """Documents with similar norms, stored as a dense term-document matrix over their terms."""

    def __init__(self, documents: SparseRows, norms: np.ndarray) -> None:
        self.terms, term_idx = np.unique(documents.terms, return_inverse=True)
        self.values = np.zeros((len(self.terms), len(norms)), np.int64)
        self.values[term_idx, documents.owners] = documents.values
        self.highest = self.values.max(axis=1)
        self.lengths = norms

    def search(self, queries: SparseRows, thresholds: np.ndarray) -> Hits:
        """Return the query-document pairs that meet the query's threshold."""
        term_idx = self.terms.searchsorted(queries.terms)
        in_bucket = self.terms.take(term_idx, mode="clip") == queries.terms
        queries = queries._replace(terms=term_idx).where(in_bucket)
        query_idx, doc_idx = (
            self.bounds(queries, thresholds) >= thresholds[:, np.newaxis]
        ).nonzero()
        pairs = queries.take(query_idx)
        scores = pairs.sum_by_row(
            pairs.values * self.values[pairs.terms, doc_idx[pairs.owners]]
        )
        is_hit = scores >= thresholds[query_idx]
        return Hits(query_idx[is_hit], doc_idx[is_hit], scores[is_hit])

    def bounds(self, queries: SparseRows, thresholds: np.ndarray) -> np.ndarray:
        """Return an upper bound on each pair's score. Query terms must be bucket-local indices."""
        term_bounds = queries.values * self.highest[queries.terms]
        query_idx = queries.owners
        bound_order = np.lexsort((term_bounds, query_idx))
        prefix_sums = sizes_to_offsets(term_bounds[bound_order])
        is_unscanned = np.empty(len(term_bounds), bool)
        cumulative_bounds = prefix_sums[1:] - prefix_sums[queries.offsets[query_idx]]
        is_unscanned[bound_order] = (
            cumulative_bounds < UNSCANNED_FRACTION * thresholds[query_idx]
        )
        is_unscanned |= (queries.sum_by_row(term_bounds) < thresholds)[query_idx]

        scanned = queries.where(~is_unscanned)
        unscanned = queries.where(is_unscanned)
        partial_scores = scanned.sum_by_row(
            self.values[scanned.terms] * scanned.values[:, np.newaxis]
        )
        norm_bound = np.ceil(
            ROUNDING_FACTOR * np.outer(unscanned.lengths(), self.lengths)
        )
        coordinate_bound = unscanned.sum_by_row(term_bounds[is_unscanned])[
            :, np.newaxis
        ]
        return partial_scores + np.minimum(
            coordinate_bound, np.minimum(norm_bound, 2.0**62).astype(np.int64)
        )
