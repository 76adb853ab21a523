"""Jobs to encode the saved training tables as model features and save the fitted encoders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from settlecast.errors import MalformedInputError
from settlecast.features.embeddings import TitleEncoder, embed_titles
from settlecast.features.sequences import SequenceEncoder, steps_in
from settlecast.features.tabular import Z_COLUMNS, TabularEncoder
from settlecast.features.titles import VOCABULARY_SIZE, TitleVocabulary
from settlecast.operators.prefix import prefix_features
from settlecast.plans.saved import JobOutput, load_paths, load_splits, load_summary
from settlecast.settings import N_STEPS, PREFIX_STEPS, TRAJECTORY_CUTOFF
from settlecast.sources import raw, schemas
from settlecast.sources.tables import load_table, save_table

SEQUENCE_COLUMNS = ("seq", "static")


def build_tabular_features(
    spark: SparkSession, train: str, test: str, output: str
) -> DataFrame:
    """Save the nine standardised features for both splits, along with the fitted encoder."""
    markets_df = load_splits(spark, train, test)
    job_output = JobOutput(output)
    encoder = TabularEncoder.fit(markets_df)
    encoder.save(spark, job_output.encoder)
    features_df = encoder.transform(markets_df).select(
        "ticker", "split", "label", *Z_COLUMNS
    )
    return save_table(features_df, job_output.path("tabular_features"))


def build_sequence_features(
    spark: SparkSession,
    trajectory: str,
    output: str,
    fraction: float = 0.5,
    cutoff: str = TRAJECTORY_CUTOFF,
    n_steps: int = N_STEPS,
) -> DataFrame:
    """Save each market's first ``fraction`` of steps as a scaled sequence, plus the encoder."""
    paths_df = load_paths(spark, trajectory, cutoff, n_steps)
    job_output = JobOutput(output)
    encoder = SequenceEncoder.fit(paths_df, steps_in(fraction, n_steps))
    encoder.save(spark, job_output.encoder)
    features_df = encoder.transform(paths_df).select(
        "ticker", "split", "label", *SEQUENCE_COLUMNS
    )
    return save_table(features_df, job_output.path("sequence_features"))


def build_prefix_features(
    spark: SparkSession,
    trajectory: str,
    output: str,
    steps: Sequence[int] = PREFIX_STEPS,
) -> DataFrame:
    """Compute trajectory prefix features up to each of ``steps`` and overwrite ``output``."""
    trajectory_df = load_table(spark, trajectory, schemas.TRAJECTORY)
    return save_table(prefix_features(trajectory_df, steps), output)


def build_title_vocabulary(
    spark: SparkSession, train: str, output: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Overwrite the vocabulary with the train titles' most frequent terms and their IDF weights."""
    return TitleVocabulary.fit(load_summary(spark, train), size).save(spark, output)


def build_title_embeddings(
    spark: SparkSession, train: str, test: str, title_encoder: str, output: str
) -> DataFrame:
    """Save the tabular features with dense title embeddings from a saved title encoder."""
    markets_df = load_splits(spark, train, test)
    job_output = JobOutput(output)
    embedding_model = TitleEncoder.from_table(
        raw.TITLE_ENCODER.read(spark, title_encoder)
    )
    encoder = TabularEncoder.fit(markets_df)
    encoder.save(spark, job_output.encoder)
    features_df = embed_titles(encoder.transform(markets_df), embedding_model)
    columns = ("ticker", "split", "label", *Z_COLUMNS, "title_embedding")
    return save_table(
        features_df.select(*columns), job_output.path("embedded_features")
    )


def save_and_verify(
    encoder: TabularEncoder | SequenceEncoder,
    df: DataFrame,
    columns: Sequence[str],
    path: str,
) -> TabularEncoder | SequenceEncoder:
    """Save an encoder and return the reloaded copy after verifying it reproduces ``columns``."""
    encoder.save(df.sparkSession, path)
    reloaded = type(encoder).load(df.sparkSession, path)
    features = struct(*columns)
    comparison_df = reloaded.transform(
        encoder.transform(df).withColumn("fitted", features)
    )
    if comparison_df.where(~features.eqNullSafe(col("fitted"))).count():
        raise MalformedInputError(
            f"the encoder at {path} does not reproduce the fitted features"
        )
    return reloaded
