"""Selection of eligible markets and time-based train/test splits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from settlecast.functions.clock import (
    hours_between,
    timestamp_literal,
    train_test_label,
)
from settlecast.functions.outcomes import is_eligible, outcome_label
from settlecast.functions.text import event_prefix
from settlecast.operators.categories import CategoryRules
from settlecast.settings import MIN_VOLUME, SUMMARY_CUTOFF, TEST, TRAIN


def labelled_markets(markets: DataFrame, min_volume: int = MIN_VOLUME) -> DataFrame:
    """Return settled markets that meet ``min_volume``, with their label, duration and series."""
    return markets.where(is_eligible(min_volume)).select(
        "ticker",
        "title",
        outcome_label().alias("label"),
        "open_time",
        "close_time",
        hours_between("open_time", "close_time").alias("market_duration_hours"),
        event_prefix().alias("event_prefix"),
    )


def eligible_markets(
    markets: DataFrame, rules: CategoryRules, min_volume: int = MIN_VOLUME
) -> DataFrame:
    """Return labelled markets with their category, the base input for every training table."""
    categorized = rules.categorize(labelled_markets(markets, min_volume))
    return categorized.drop("event_prefix", "topic", "subtopic")


def filter_train_markets(markets: DataFrame, cutoff: str = SUMMARY_CUTOFF) -> DataFrame:
    """Return the train split: markets that closed before the cutoff."""
    return markets.where(col("close_time") < timestamp_literal(cutoff))


def filter_test_markets(markets: DataFrame, cutoff: str = SUMMARY_CUTOFF) -> DataFrame:
    """Return the test split: markets that closed at or after the cutoff."""
    return markets.where(col("close_time") >= timestamp_literal(cutoff))


def with_split(markets: DataFrame, cutoff: str = SUMMARY_CUTOFF) -> DataFrame:
    """Add the train/test ``split`` column, dropping markets with a null close time."""
    close = col("close_time")
    return markets.where(close.isNotNull()).withColumn(
        "split", train_test_label(close, cutoff)
    )


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test DataFrames, tagging each row with its ``split``."""
    return train.withColumn("split", lit(TRAIN)).unionByName(
        test.withColumn("split", lit(TEST))
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.where(col("split") == split)
