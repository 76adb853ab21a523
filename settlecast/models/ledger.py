"""A persistent store of completed fits, so that an interrupted hyperparameter search can resume.

Each batch of fits gets a new directory. Its held-out scores or model are written first, followed by
a manifest listing the fits. Batches without a complete manifest are ignored. Each fit is keyed by a
fingerprint of its hyperparameters, fold and training data, so stale results are never reused.
In-progress fits may also keep a journal here to resume from.
"""

import hashlib
import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from settlecast.functions.outcomes import predicts_yes
from settlecast.models.datasets import HELD_OUT_SCHEMA, Learner, Model, TrainingSet
from settlecast.operators.metrics import score_metrics
from settlecast.sources import storage
from settlecast.sources.small import create_small_df
from settlecast.sources.tables import save_table

MANIFEST_FILE = "fits.json"


def compute_fingerprint(*values: Any) -> str:
    """Return a SHA-256 hex digest of the given JSON-serialisable values."""
    return hashlib.sha256(json.dumps(values, sort_keys=True).encode()).hexdigest()


class Trial(NamedTuple):
    """A learner, its training set and the fold to hold out (None to fit on all rows)."""

    learner: Learner
    train: TrainingSet
    fold: int | None

    def key(self) -> str:
        """Return the fingerprint that identifies this trial."""
        return compute_fingerprint(
            self.learner.name, asdict(self.learner), self.fold, self.train.checksum
        )


@dataclass(frozen=True)
class TrialResult:
    """A completed fit: the location of its scores or model, and its metrics on the held-out fold.

    Precision and recall treat a probability of exactly 0.5 as a YES prediction.
    """

    key: str
    model: str
    settings: Mapping[str, Any]
    fold: int | None
    batch: str
    trial: int | None = None
    auc: float | None = None
    yes_precision: float | None = None
    yes_recall: float | None = None


class TrialStore:
    """Trial results stored under ``root_dir``. Multiple searches may write to it concurrently."""

    def __init__(self, spark: SparkSession, root_dir: str) -> None:
        self.spark, self.folder = spark, root_dir
        batch_dirs = storage.iter_paths_descending(spark, root_dir)
        self._entries = {
            entry.key: entry for path in batch_dirs for entry in self._read(path)
        }

    @property
    def journal(self) -> str:
        """The directory where in-progress fits checkpoint their state."""
        return storage.child(self.folder, "journal")

    def find(self, trial: Trial) -> TrialResult | None:
        """Return the stored result for ``trial``, or None if there is none."""
        return self._entries.get(trial.key())

    def table(self) -> DataFrame:
        """Return all recorded fits with their settings as JSON; refits have null fold and AUC."""
        entries = self._entries.values()
        records = (
            asdict(entry) | {"settings": json.dumps(entry.settings)}
            for entry in entries
        )
        schema = "model string, settings string, fold int, auc double"
        return create_small_df(self.spark, records, schema).orderBy(
            "model", "settings", "fold"
        )

    def record_scores(self, trials: Mapping[int, Trial], scores_df: DataFrame) -> None:
        """Save the ``HELD_OUT_SCHEMA`` scores of ``trials`` (keyed by ID) and record their metrics."""
        batch_id = uuid.uuid4().hex
        saved_df = save_table(scores_df, self._path(batch_id, "scores"))
        metrics_df = score_metrics(
            saved_df, ["trial"], predicts_yes(col("prob"), inclusive=True)
        )
        rows = metrics_df.select(
            "trial", "auc", "yes_precision", "yes_recall"
        ).collect()
        self._write(
            batch_id,
            [
                _build_trial_result(trials[row.trial], batch_id, row.asDict())
                for row in rows
            ],
        )

    def scores(self, trial: Trial) -> DataFrame:
        """Load a recorded trial's held-out scores as ``(ticker, label, fold, prob)`` rows."""
        entry = self._entries[trial.key()]
        batch_df = self.spark.read.schema(HELD_OUT_SCHEMA).parquet(
            self._path(entry.batch, "scores")
        )
        trial_df = batch_df.where(col("trial") == entry.trial)
        return trial_df.select("ticker", "label", lit(entry.fold).alias("fold"), "prob")

    def fitted(self, learner: Learner, train: TrainingSet) -> Model:
        """Load the stored model for ``learner`` on all of ``train``, or fit and store a new one."""
        trial = Trial(learner, train, None)
        if entry := self.find(trial):
            return learner.load(self.spark, self._path(entry.batch, "model"))
        model = learner.fit(train)
        batch_id = uuid.uuid4().hex
        model.save(self.spark, self._path(batch_id, "model"))
        self._write(batch_id, [_build_trial_result(trial, batch_id, {})])
        return model

    def _path(self, batch_id: str, name: str) -> str:
        return storage.child(self.folder, batch_id, name)

    def _write(self, batch_id: str, entries: list[TrialResult]) -> None:
        manifest = json.dumps(list(map(asdict, entries)))
        storage.write_text_file(
            self.spark, self._path(batch_id, MANIFEST_FILE), manifest
        )
        self._entries.update({entry.key: entry for entry in entries})

    def _read(self, batch_dir: str) -> list[TrialResult]:
        manifest = storage.read_json_file(
            self.spark, storage.child(batch_dir, MANIFEST_FILE)
        )
        return [TrialResult(**entry) for entry in manifest or []]


def _build_trial_result(
    trial: Trial, batch_id: str, metrics: Mapping[str, Any]
) -> TrialResult:
    learner = trial.learner
    return TrialResult(
        trial.key(), learner.name, asdict(learner), trial.fold, batch_id, **metrics
    )
