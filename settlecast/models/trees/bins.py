"""Feature binning: encode each feature value as a one-byte bin index."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from settlecast.models.datasets import TrainingSet
from settlecast.models.passes import rows_per_task
from settlecast.models.tasks import as_byte_matrix, as_byte_rows
from settlecast.models.trees.quantiles import (
    compute_bin_thresholds,
    as_canonical_matrix,
)
from settlecast.sources.scratch import materialize
from settlecast.sources.small import create_small_df

MAX_BINS = 256

# Task memory per row in addition to its bin indices: ticker, label, gradients, node, etc.
ROW_OVERHEAD_BYTES = 128

# Overhead for rows loaded from packs: no ticker, no Arrow table, and narrow label and fold dtypes.
PACKED_OVERHEAD_BYTES = 56


@dataclass(frozen=True)
class Bins:
    """Ascending thresholds per feature. A value's bin index is the number of thresholds <= it."""

    thresholds: Sequence[np.ndarray]

    @classmethod
    def fit(cls, df: DataFrame, n_features: int) -> "Bins":
        """Fit one bin per distinct feature value, or quantile bins if there are too many values."""
        return cls(
            compute_bin_thresholds(
                df.select(_feature_array().alias("values")), n_features, MAX_BINS
            )
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Bins":
        """Load bins from a DataFrame produced by ``to_table``."""
        return cls([np.array(row.thresholds) for row in sorted(df.collect())])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the thresholds as a DataFrame with one row per feature."""
        records = (
            {"feature": i, "thresholds": edges}
            for i, edges in enumerate(self.thresholds)
        )
        return create_small_df(spark, records, "feature int, thresholds array<double>")

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array([len(edges) + 1 for edges in self.thresholds])

    def upper_bounds(self, features: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return the exclusive upper bound for each (feature, bin) pair."""
        bounds = np.full((len(self.thresholds), MAX_BINS), np.inf)
        for feature, edges in enumerate(self.thresholds):
            bounds[feature, : len(edges)] = edges
        return bounds[features, bins]

    def codes(self) -> Column:
        """Encode the ``features`` vector as one-byte bin indices. NaN is treated as 0."""
        thresholds = self.thresholds

        @arrow_udf("binary")
        def bin_features(array: pa.Array) -> pa.Array:
            values = as_canonical_matrix(array)
            codes = np.empty(values.shape, np.uint8)
            for feature, edges in enumerate(thresholds):
                codes[:, feature] = np.searchsorted(
                    edges, values[:, feature], side="right"
                )
            return as_byte_rows(codes)

        return bin_features(_feature_array())


@dataclass(frozen=True)
class BinnedSet:
    """A binned training set, checkpointed as ``(ticker, key, label, fold, codes)`` rows."""

    rows: DataFrame
    bins: Bins
    size: int

    @classmethod
    def of(cls, train: TrainingSet) -> "BinnedSet":
        """Bin ``train``, or reuse the result cached by an earlier fit. Binning ignores labels."""
        return train.prepared(_bin_rows)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that ``rows`` belongs to."""
        return self.rows.sparkSession

    @property
    def bin_bytes(self) -> int:
        """The size in bytes of one row's bin indices."""
        return len(self.bins.thresholds)

    def block_rows(self, extra_bytes: int = 0) -> int:
        """Return how many rows fit in a task, allowing ``extra_bytes`` per row."""
        return rows_per_task(
            self.spark, self.bin_bytes + ROW_OVERHEAD_BYTES + extra_bytes
        )

    @property
    def is_one_block(self) -> bool:
        """Whether all rows fit in one task, so that no histograms need merging."""
        return self.size <= rows_per_task(
            self.spark, self.bin_bytes + PACKED_OVERHEAD_BYTES
        )


class Block(NamedTuple):
    """A task's binned rows as NumPy arrays. Each market's key seeds its random sampling."""

    keys: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        """Build a block from an Arrow table of binned rows."""
        keys, labels, folds = (
            table[name].to_numpy() for name in ("key", "label", "fold")
        )
        labels = labels.astype(np.int8)
        folds = folds.astype(np.min_scalar_type(-folds.max() - 1))
        return cls(keys, labels, folds, as_byte_matrix(table["codes"].combine_chunks()))

    @classmethod
    def joined(cls, tables: Iterable[pa.Table]) -> "Block":
        """Concatenate several Arrow tables of binned rows into one block."""
        return cls(*map(np.concatenate, zip(*map(cls.of, tables))))


def _feature_array() -> Column:
    return vector_to_array(col("features"))


def _bin_rows(train: TrainingSet) -> BinnedSet:
    bins = Bins.fit(train.rows, len(train.feature_names))
    key = xxhash64("ticker").alias("key")
    codes = bins.codes().alias("codes")
    binned_df = materialize(train.rows.select("ticker", key, "label", "fold", codes))
    return BinnedSet(binned_df, bins, train.size)
