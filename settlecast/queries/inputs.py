"""Model input queries: scaled features, sequences, title terms, class weights and folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from settlecast.concurrency import run_concurrently
from settlecast.features.prefix import PrefixEncoder
from settlecast.features.sequences import (
    SequenceEncoder,
    pack_sequences,
    steps_in,
    unpack_steps,
)
from settlecast.features.tabular import Z_COLUMNS, TabularEncoder
from settlecast.features.titles import TitleVocabulary
from settlecast.features.transformers import Transformers, transformers_to_df
from settlecast.operators import folds, profiles
from settlecast.operators.audits import with_trajectory_splits
from settlecast.operators.markets import labelled_markets, filter_split, with_split
from settlecast.operators.stacking import union_with_key
from settlecast.plans import encode
from settlecast.plans.saved import load_prefixes
from settlecast.queries.exports import Exports
from settlecast.settings import TRAIN
from settlecast.sources.raw import TITLE_ENCODER
from settlecast.sources.scratch import materialize
from settlecast.sources.tables import save_table


def tabular_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return nine features per summarised market, standardised with train split statistics."""
    data = Exports(spark, folder)
    return encode.build_tabular_features(spark, *data.save_sides(), data.output)


def prefix_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return standardised prefix features and category dummies by market, cutoff and feature."""
    prefixes = load_prefixes(spark, Exports(spark, folder).trajectory())
    return PrefixEncoder.fit(prefixes).design_matrix(prefixes)


def sequence_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the first half of each trajectory as a scaled sequence with two static features."""
    data = Exports(spark, folder)
    return encode.build_sequence_features(spark, data.save_trajectory(), data.output)


def packed_sequences(
    spark: SparkSession, folder: str, fraction: float = 0.9
) -> DataFrame:
    """Pack each market's first ``fraction`` of scaled steps and static features into one array."""
    paths_df = Exports(spark, folder).market_paths()
    return pack_sequences(
        SequenceEncoder.fit(paths_df, steps_in(fraction)).transform(paths_df)
    )


def unpacked_sequence_steps(
    spark: SparkSession, folder: str, fraction: float = 0.7
) -> DataFrame:
    """Unpack the first ``fraction`` of steps from saved full-length arrays without rescaling."""
    packed = packed_sequences(spark, folder, fraction=1.0)
    saved = save_table(packed, Exports(spark, folder).output_path("packed"))
    return unpack_steps(saved, steps_in(fraction))


def saved_transformers(spark: SparkSession, folder: str) -> DataFrame:
    """Save, reload and verify the tabular and sequence encoders, and return their fitted state."""
    data = Exports(spark, folder)

    def round_trip_tabular() -> Transformers:
        markets = data.sides()
        path = data.output_path("tabular_encoder")
        encoder = TabularEncoder.fit(markets)
        return encode.save_and_verify(encoder, markets, Z_COLUMNS, path).transformers

    def round_trip_sequence() -> Transformers:
        paths_df = data.market_paths()
        path = data.output_path("sequence_encoder")
        encoder = SequenceEncoder.fit(paths_df, steps_in(0.5))
        return encode.save_and_verify(
            encoder, paths_df, encode.SEQUENCE_COLUMNS, path
        ).transformers

    tabular_state, sequence_state = run_concurrently(
        spark, round_trip_tabular, round_trip_sequence
    )
    return transformers_to_df(spark, {**tabular_state, **sequence_state})


def title_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the 1,000 most frequent terms in the training titles, with IDF weights."""
    data = Exports(spark, folder)
    return TitleVocabulary.fit(data.train()).save(spark, data.output_path("vocabulary"))


def title_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the TF-IDF weight of each vocabulary term in each summarised market's title."""
    markets = with_split(Exports(spark, folder).summary())
    titles = materialize(markets.select("ticker", "split", "title"))
    return TitleVocabulary.fit(filter_split(titles, TRAIN)).term_weights(titles)


def title_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tabular features with dense title embeddings from the saved encoder."""
    data = Exports(spark, folder)
    split_paths = data.save_sides()
    return encode.build_title_embeddings(
        spark, *split_paths, data.path(TITLE_ENCODER), data.output
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class balance and class weights of the tabular and sequence training sets."""
    data = Exports(spark, folder)
    splits_df = with_trajectory_splits(labelled_markets(data.markets))
    labels = {
        "tabular": data.train().select("label"),
        "sequence": splits_df.where(col("sequence_split") == TRAIN).select("label"),
    }
    return profiles.class_weights(union_with_key(labels, "dataset"), ["dataset"])


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training markets to three stratified folds without random shuffling."""
    train = Exports(spark, folder).train().select("ticker", "label", "close_time")
    return folds.stratified_folds(train).drop("close_time")
