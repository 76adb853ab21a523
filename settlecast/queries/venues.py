"""Queries for the second venue and comparisons with the main venue."""

from pyspark.sql import DataFrame, SparkSession

from settlecast.models.classical import Boosted
from settlecast.operators.markets import filter_test_markets
from settlecast.operators.venues import baseline_by_venue
from settlecast.plans import aggregate, ingest, studies
from settlecast.queries.exports import Exports
from settlecast.sources.raw import (
    CATEGORY_RULES,
    SECOND_VENUE_FILLS,
    SECOND_VENUE_MARKETS,
)


def second_venue_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the second venue's markets to the main venue's schema, with timestamps in UTC."""
    data = Exports(spark, folder)
    return ingest.conform_second_markets(
        spark, data.path(SECOND_VENUE_MARKETS), data.output
    )


def second_venue_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the second venue's fills to the main venue's trade schema, with YES-side prices."""
    data = Exports(spark, folder)
    return ingest.conform_second_trades(
        spark, data.path(SECOND_VENUE_FILLS), data.output
    )


def second_venue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the market summary for the second venue."""
    data = Exports(spark, folder)
    inputs = data.paths(SECOND_VENUE_MARKETS, SECOND_VENUE_FILLS, CATEGORY_RULES)
    return aggregate.build_second_summary(spark, *inputs, data.output)


def venue_baseline_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the last-price baseline on each venue, overall and per category."""
    data = Exports(spark, folder)
    return baseline_by_venue(
        {"main": data.test(), "second": filter_test_markets(data.second_summary())}
    )


def cross_venue_transfer(
    spark: SparkSession, folder: str, learner: Boosted = Boosted()
) -> DataFrame:
    """Train boosted trees on each venue and evaluate them on both."""
    data = Exports(spark, folder)
    summaries = {"main": data.summary(), "second": data.second_summary()}
    paths = {
        venue: data.save(summary, f"{venue}_summary")
        for venue, summary in summaries.items()
    }
    return studies.study_venue_transfer(spark, paths, data.output, learner)
