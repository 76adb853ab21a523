"""Training and test datasets, partitioned for iterative fitting."""

import copy
import math
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple, Protocol, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from settlecast.errors import TrainingDataError
from settlecast.operators.folds import stratified_folds
from settlecast.operators.markets import filter_split
from settlecast.settings import N_FOLDS, TEST, TRAIN
from settlecast.sources.scratch import materialize

# Approximate upper limit on feature values per partition (32 MB as doubles).
VALUES_PER_PARTITION = 4_000_000

# Small datasets are still split into up to this many partitions for parallelism.
SMALL_SET_PARTITIONS = 8
MIN_ROWS_PER_TASK = 1_500

# A hyperparameter search saturates the cores with many fits, so each does best on fewer, larger tasks.
MIN_ROWS_PER_SEARCH_TASK = 4_000

# A trial is one search candidate, fitted with one fold held out and scored on that fold.
HELD_OUT_SCHEMA = "trial int, ticker string, label int, prob double"

Prepared = TypeVar("Prepared")


def choose_partition_count(
    n_rows: int, width: int, min_rows_per_task: int = MIN_ROWS_PER_TASK
) -> int:
    """Choose a partition count from the data size alone, so that fits are reproducible."""
    min_partitions = min(math.ceil(n_rows / min_rows_per_task), SMALL_SET_PARTITIONS)
    return max(1, min_partitions, math.ceil(n_rows * width / VALUES_PER_PARTITION))


def repartition_by_ticker(df: DataFrame, n_partitions: int) -> DataFrame:
    """Checkpoint ``df`` hash-partitioned and sorted by ticker, so input order has no effect."""
    return materialize(
        df.repartition(n_partitions, "ticker").sortWithinPartitions("ticker")
    )


def assign_folds(
    markets: DataFrame, order_by: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign each train ticker a stratified ``fold``, shared by all datasets of these markets."""
    keys_df = filter_split(markets, TRAIN).select(
        *dict.fromkeys(["ticker", "label", *order_by])
    )
    folds = materialize(
        stratified_folds(keys_df, order_by, n_folds).select("ticker", "label", "fold")
    )
    if folds.select("label", "fold").distinct().count() < 2 * n_folds:
        raise TrainingDataError(
            f"{n_folds}-fold cross-validation needs at least {n_folds} train markets of each label"
        )
    return folds.drop("label")


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed ``(ticker, label, fold, features)`` rows, with counts by fold and label.

    If ``journal`` is set, iterative fits checkpoint their progress to that directory.
    """

    rows: DataFrame
    feature_names: Sequence[str]
    counts: Mapping[tuple[int, int], int]
    journal: str | None = None
    _prepared: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _lock: Any = field(
        default_factory=threading.RLock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        feature_names: Sequence[str],
        folds: DataFrame | None = None,
    ) -> "TrainingSet":
        """Build from ``examples``, which is scanned twice. Without ``folds``, all rows get fold 0."""
        df = examples.select("ticker", "label", "features")
        df = (
            df.withColumn("fold", lit(0)) if folds is None else df.join(folds, "ticker")
        )
        count_rows = df.groupBy("fold", "label").count().collect()
        counts = {(fold, label): n for fold, label, n in count_rows}
        rows_per_task = MIN_ROWS_PER_TASK if folds is None else MIN_ROWS_PER_SEARCH_TASK
        n_partitions = choose_partition_count(
            sum(counts.values()), len(feature_names), rows_per_task
        )
        return cls(repartition_by_ticker(df, n_partitions), feature_names, counts)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def size(self) -> int:
        """The number of markets."""
        return sum(self.counts.values())

    @property
    def n_yes(self) -> int:
        """The number of markets that resolved YES."""
        return sum(n for (_, label), n in self.counts.items() if label == 1)

    @property
    def n_no(self) -> int:
        """The number of markets that resolved NO."""
        return self.size - self.n_yes

    @property
    def odds_of_no(self) -> float:
        """The NO-to-YES ratio, which is the YES weight that balances the classes."""
        self.require_both_labels()
        return self.n_no / self.n_yes

    @property
    def has_both_labels(self) -> bool:
        """Whether both classes are present, as required to fit a classifier."""
        return 0 < self.n_yes < self.size

    @property
    def folds(self) -> list[int]:
        """The sorted fold numbers."""
        return sorted({fold for fold, _ in self.counts})

    @property
    def checksum(self) -> str:
        """A checksum of the feature names and all row values, independent of row order."""
        return self.prepared(_checksum)

    def require_both_labels(self) -> None:
        """Raise ``TrainingDataError`` unless both YES and NO labels are present."""
        if not self.has_both_labels:
            raise TrainingDataError(
                f"fitting needs both labels, but train has {self.n_yes} YES and {self.n_no} NO"
            )

    def fold(self, fold: int) -> DataFrame:
        """Return the rows in ``fold``."""
        return self.rows.where(col("fold") == fold)

    def prepared(self, prepare: Callable[["TrainingSet"], Prepared]) -> Prepared:
        """Return ``prepare(self)``, computed once and cached for all fits on this set."""
        with self._lock:
            if prepare not in self._prepared:
                self._prepared[prepare] = prepare(self)
            return self._prepared[prepare]

    def with_journal(self, journal_dir: str) -> "TrainingSet":
        """Return a copy that journals to ``journal_dir`` and shares this set's ``prepared`` cache."""
        clone = copy.copy(self)
        object.__setattr__(clone, "journal", journal_dir)
        return clone

    def without_fold(self, fold: int | None) -> "TrainingSet":
        """Return a training set excluding ``fold``, or this set if ``fold`` is None."""
        if fold is None:
            return self
        counts = {key: n for key, n in self.counts.items() if key[0] != fold}
        return replace(self, rows=self.rows.where(col("fold") != fold), counts=counts)


@dataclass(frozen=True)
class Dataset:
    """A training set and its test rows ``(ticker, label, last_yes_price, features)``."""

    train: TrainingSet
    test: DataFrame

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        feature_names: Sequence[str],
        folds: DataFrame | None = None,
    ) -> "Dataset":
        """Split ``examples`` into train and test sets by the ``split`` column."""
        test = filter_split(examples, TEST).select(
            "ticker", "label", "last_yes_price", "features"
        )
        return cls(
            TrainingSet.of(filter_split(examples, TRAIN), feature_names, folds), test
        )


class Model(Protocol):
    """A fitted classifier."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prob``, the probability of YES, to rows with a ``features`` vector."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""


class Learner(Protocol):
    """A classifier's hyperparameters, as a frozen dataclass."""

    name: str

    def fit(self, train: TrainingSet) -> Model:
        """Fit on all rows of ``train``."""

    def load(self, spark: SparkSession, path: str) -> Model:
        """Load a saved model of this type."""

    def shared_with(self, other: Self, n_rows: int) -> Self | None:
        """Return a learner whose single fit on ``n_rows`` rows yields both models, or None."""

    @staticmethod
    def held_out_scores(train: TrainingSet, fits: Sequence["Fit"]) -> DataFrame:
        """Run fits of this type as a batch and return their trials' ``HELD_OUT_SCHEMA`` rows."""


class Fit(NamedTuple):
    """A learner to fit with ``fold`` held out, and the candidates it covers, keyed by trial ID."""

    learner: Learner
    fold: int
    serves: Mapping[int, Learner]


def held_out_columns(
    trial_id: int, markets: pa.Table, prob: np.ndarray
) -> dict[str, Any]:
    """Build the ``HELD_OUT_SCHEMA`` columns for a batch of markets scored by a task."""
    passthrough_cols = {name: markets[name] for name in ("ticker", "label")}
    return {"trial": np.full(len(markets), trial_id), **passthrough_cols, "prob": prob}


def _checksum(train: TrainingSet) -> str:
    row_hash = xxhash64("ticker", "label", "fold", vector_to_array(col("features")))
    (hash_sum,) = train.rows.agg(F.sum(row_hash.cast("decimal(38, 0)"))).first()
    return repr((list(train.feature_names), train.size, str(hash_sum)))
