"""Build model training and test datasets from saved tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from settlecast.concurrency import map_concurrently
from settlecast.features.prefix import PrefixEncoder
from settlecast.features.sequences import SequenceEncoder, steps_in
from settlecast.features.tabular import TabularEncoder
from settlecast.models.datasets import Dataset, assign_folds
from settlecast.operators.folds import BY_CLOSE_TIME, BY_TICKER
from settlecast.plans.raw_to_report import run_stage
from settlecast.plans.saved import JobOutput, load_splits


def build_tabular_dataset(markets: DataFrame, out: JobOutput) -> Dataset:
    """Build a dataset of standardised summary features for both splits and save the encoder."""
    encoder = TabularEncoder.fit(markets)
    encoder.save(markets.sparkSession, out.encoder)
    return Dataset.of(encoder.examples(markets), encoder.feature_names)


def build_tabular_cv_dataset(
    spark: SparkSession, train: str, test: str, out: JobOutput
) -> Dataset:
    """Build the tabular dataset with cross-validation folds for hyperparameter tuning.

    The encoder is refitted only if the input tables changed. Its floating-point sums can differ
    slightly between runs, which the tuning ledger would treat as new data.
    """
    inputs = {"train": train, "test": test}
    markets = load_splits(spark, train, test)
    run_stage(
        spark, _fit_tabular_encoder, inputs, {"output": out.encoder}, [out.encoder]
    )
    encoder = TabularEncoder.load(spark, out.encoder)
    folds = assign_folds(markets, BY_CLOSE_TIME)
    return Dataset.of(encoder.examples(markets), encoder.feature_names, folds)


def build_prefix_datasets(
    prefixes: DataFrame, steps: Sequence[int], out: JobOutput, with_folds: bool = False
) -> dict[int, Dataset]:
    """Build one dataset per cutoff step from checkpointed prefixes and save the encoder."""
    spark = prefixes.sparkSession
    encoder = PrefixEncoder.fit(prefixes, steps)
    encoder.save(spark, out.encoder)
    examples = encoder.examples(prefixes)
    feature_names = encoder.feature_names
    step = col("cutoff_step")
    folds = (
        assign_folds(prefixes.where(step == steps[0]), BY_TICKER)
        if with_folds
        else None
    )
    datasets = map_concurrently(
        spark,
        lambda cutoff: Dataset.of(examples.where(step == cutoff), feature_names, folds),
        steps,
    )
    return dict(zip(steps, datasets))


def build_sequence_dataset(
    trajectories: DataFrame, fraction: float, out: JobOutput, with_folds: bool = False
) -> Dataset:
    """Encode the first ``fraction`` of each trajectory, scaled on those steps; save the encoder."""
    encoder = SequenceEncoder.fit(trajectories, steps_in(fraction))
    encoder.save(trajectories.sparkSession, out.encoder)
    folds = assign_folds(trajectories, BY_TICKER) if with_folds else None
    return Dataset.of(encoder.examples(trajectories), encoder.feature_names, folds)


def _fit_tabular_encoder(
    spark: SparkSession, train: str, test: str, output: str
) -> None:
    TabularEncoder.fit(load_splits(spark, train, test)).save(spark, output)
