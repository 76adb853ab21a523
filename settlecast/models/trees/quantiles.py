"""Compute each feature's bin thresholds in a few counting passes over the data.

A feature's values are counted in *ranges*, each defined by its minimum and maximum. Ranges that
contain a required threshold are subdivided and recounted. Only a bounded number of counts per
feature is shuffled, and unlike a quantile sketch, they do not depend on row order or partitioning.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlecast.models import passes
from settlecast.models.tasks import as_matrix

# Allowed rank error between a threshold and its target quantile, as a fraction of the row count.
RANK_TOLERANCE = 1 / 4096

# Limits on a feature's new ranges in one pass: in total, and per value in the ranges being refined.
NEW_RANGES_PER_PASS = 8192
NEW_RANGES_PER_VALUE = 16

_MAGNITUDES = 2.0 ** np.arange(-16, 48, 1 / 64)
_INITIAL_EDGES = np.r_[-_MAGNITUDES[::-1], 0.0, _MAGNITUDES]


class _Ranges(NamedTuple):
    """A feature's non-empty ranges, in ascending order. No range has values of both signs."""

    low: np.ndarray
    high: np.ndarray
    n: np.ndarray

    def ends_bin(self, n_bins: int) -> np.ndarray:
        """Flag the ranges that contain a quantile, or all ranges if each can have its own bin."""
        quantiles = self.n.cumsum() * n_bins // self.n.sum()
        return (np.diff(quantiles, prepend=0) > 0) | (len(self.n) <= n_bins)

    def finer_edges(self, n_bins: int) -> np.ndarray | None:
        """Return the ranges' lower edges for the next pass, or None if no refinement is needed."""
        is_significant = (self.n > RANK_TOLERANCE * self.n.sum()) | (
            len(self.n) <= n_bins
        )
        needs_split = self.ends_bin(n_bins) & is_significant & (self.low < self.high)
        if not needs_split.any():
            return None
        # Spacing edges evenly over the float bit patterns converges quickly at any magnitude.
        low, high = (
            bounds[needs_split].view(np.int64) for bounds in (self.low, self.high)
        )
        n_new = min(
            NEW_RANGES_PER_PASS, NEW_RANGES_PER_VALUE * self.n[needs_split].sum()
        )
        fractions = np.linspace(0, 1, n_new // len(low), endpoint=False)
        inner_edges = (low + np.outer(fractions, high - low).astype(np.int64)).view(
            np.float64
        )
        return np.unique(np.r_[self.low, inner_edges.ravel(), self.high[needs_split]])

    def thresholds(self, n_bins: int) -> np.ndarray:
        """Return the midpoints between adjacent bins, or the upper value if no float lies between."""
        (cut_indices,) = self.ends_bin(n_bins)[:-1].nonzero()
        lower = self.high[cut_indices]
        upper = self.low[cut_indices + 1]
        midpoints = lower / 2 + upper / 2
        return np.where(midpoints > lower, midpoints, upper)


def compute_bin_thresholds(
    df: DataFrame, n_features: int, n_bins: int
) -> list[np.ndarray]:
    """Compute thresholds for each feature in ``values``: between distinct values, or at quantiles."""
    edges_by_feature, ranges = dict.fromkeys(range(n_features), _INITIAL_EDGES), {}
    while edges_by_feature:
        ranges |= _count_ranges(df, edges_by_feature)
        refined = {
            feature: ranges[feature].finer_edges(n_bins) for feature in edges_by_feature
        }
        edges_by_feature = {
            feature: edges for feature, edges in refined.items() if edges is not None
        }
    return [ranges[feature].thresholds(n_bins) for feature in range(n_features)]


def as_canonical_matrix(values: pa.Array) -> np.ndarray:
    """Convert feature arrays to a matrix, replacing NaN and negative zero with 0."""
    matrix = as_matrix(values)
    return np.where(np.isnan(matrix), 0.0, matrix + 0.0)


def _count_ranges(
    df: DataFrame, edges_by_feature: Mapping[int, np.ndarray]
) -> dict[int, _Ranges]:
    def count_block(table: pa.Table) -> Iterator[passes.Columns]:
        matrix = as_canonical_matrix(table["values"].chunk(0))
        for feature, edges in edges_by_feature.items():
            values = np.sort(matrix[:, feature])
            offsets = np.r_[0, values.searchsorted(edges), len(values)]
            (range_ids,) = np.diff(offsets).nonzero()
            start = offsets[range_ids]
            end = offsets[range_ids + 1]
            ranges = _Ranges(values[start], values[end - 1], end - start)
            yield {
                "feature": np.full(len(range_ids), feature),
                "range": range_ids,
                **ranges._asdict(),
            }

    range_counts = (
        passes.map_blocks(
            df, count_block, "feature int, range int, low double, high double, n long"
        )
        .groupBy("feature", "range")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("n").alias("n"),
        )
        .toArrow()
        .sort_by([("feature", "ascending"), ("range", "ascending")])
    )
    features, starts = np.unique(range_counts["feature"].to_numpy(), return_index=True)
    columns = (
        np.split(range_counts[name].to_numpy(), starts[1:]) for name in _Ranges._fields
    )
    return dict(zip(features.tolist(), map(_Ranges, *columns)))
