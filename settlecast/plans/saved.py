"""Job output layout, and readers and writers for the intermediate tables shared between jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from settlecast.concurrency import run_concurrently
from settlecast.functions.clock import train_test_label
from settlecast.operators.markets import (
    filter_train_markets,
    filter_test_markets,
    union_splits,
)
from settlecast.operators.paths import paths_from_steps
from settlecast.operators.prefix import untitled_prefixes
from settlecast.operators.trajectory import require_complete
from settlecast.settings import N_STEPS, PREFIX_STEPS, SUMMARY_CUTOFF, TRAJECTORY_CUTOFF
from settlecast.sources import schemas
from settlecast.sources.reports import ReportWriter
from settlecast.sources.scratch import materialize
from settlecast.sources.storage import child
from settlecast.sources.tables import load_table, save_table

# The path to a saved trajectory table, or a DataFrame when the table does not need to be saved.
Trajectory = str | DataFrame


@dataclass(frozen=True)
class JobOutput:
    """The layout of a job's output folder."""

    folder: str

    @property
    def reports(self) -> ReportWriter:
        """Writer for CSV reports and curve tables under ``reports``."""
        return ReportWriter(self.path("reports"))

    @property
    def encoder(self) -> str:
        """Path to the fitted scalers and category codes."""
        return self.path("encoder")

    @property
    def ledger(self) -> str:
        """Path where hyperparameter searches record completed fits."""
        return self.path("ledger")

    @property
    def journal(self) -> str:
        """Path where a long-running fit outside a search records its progress."""
        return self.path("journal")

    def path(self, name: str) -> str:
        """Return the output path for the table ``name``."""
        return child(self.folder, name)

    def model(self, name: str) -> str:
        """Return the output path for a fitted model, such as ``models/random_forest``."""
        return child(self.folder, "models", name.lower().replace(" ", "_"))


def load_summary(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved summary table, or its train or test split."""
    return load_table(spark, path, schemas.SUMMARY)


def load_splits(spark: SparkSession, train: str, test: str) -> DataFrame:
    """Load and union the saved train and test tables, adding a ``split`` column."""
    return union_splits(load_summary(spark, train), load_summary(spark, test))


def save_sides(
    summary_df: DataFrame, output: str, cutoff: str = SUMMARY_CUTOFF
) -> tuple[str, str]:
    """Overwrite ``<output>/train`` and ``<output>/test`` with the splits and return both paths."""
    train_path = child(output, "train")
    test_path = child(output, "test")
    run_concurrently(
        summary_df.sparkSession,
        lambda: save_table(filter_train_markets(summary_df, cutoff), train_path),
        lambda: save_table(filter_test_markets(summary_df, cutoff), test_path),
    )
    return train_path, test_path


def load_prefixes(
    spark: SparkSession,
    trajectory: Trajectory,
    steps: Sequence[int] = PREFIX_STEPS,
    cutoff: str = TRAJECTORY_CUTOFF,
) -> DataFrame:
    """Return checkpointed prefix features with a ``split`` column (null if ``close_time`` is null).

    The trajectory is scanned once and must contain every step of every market.
    """
    prefixes_df = untitled_prefixes(_load_trajectory_rows(spark, trajectory), steps)
    split_df = prefixes_df.withColumn(
        "split", train_test_label(col("close_time"), cutoff)
    )
    return require_complete(materialize(split_df))


def load_paths(
    spark: SparkSession, trajectory: Trajectory, cutoff: str, n_steps: int = N_STEPS
) -> DataFrame:
    """One checkpointed row of arrays per market, from one pass over a complete trajectory."""
    paths_df = paths_from_steps(
        _load_trajectory_rows(spark, trajectory), cutoff, n_steps
    )
    return require_complete(materialize(paths_df), n_steps)


def _load_trajectory_rows(spark: SparkSession, trajectory: Trajectory) -> DataFrame:
    if isinstance(trajectory, DataFrame):
        return trajectory
    return load_table(spark, trajectory, schemas.TRAJECTORY)
