"""Data profiling queries for the market summary."""

from pyspark.sql import DataFrame, SparkSession

from settlecast.operators import curves, estimates, profiles
from settlecast.operators.markets import with_split
from settlecast.queries.exports import Exports


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the summary's size, class balance, date range and last-price accuracy in one row."""
    return profiles.summary_overview(Exports(spark, folder).summary())


def summary_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values in each summary column and flag the critical columns."""
    return profiles.null_counts(Exports(spark, folder).summary())


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of the eight features."""
    return profiles.feature_summary(Exports(spark, folder).summary())


def feature_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of the eight features for the train and test splits."""
    return estimates.approximate_quartiles(
        with_split(Exports(spark, folder).summary()), ["split"]
    )


def category_yes_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the market count and class balance of each category."""
    return profiles.category_yes_rates(Exports(spark, folder).summary())


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 largest categories with their class balance."""
    return profiles.top_categories(Exports(spark, folder).summary())


def category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count markets per category and split, flagging categories absent from the test split."""
    return profiles.category_coverage(with_split(Exports(spark, folder).summary()))


def last_price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count markets per 10-cent bucket of the last price."""
    return curves.last_price_histogram(Exports(spark, folder).summary())
