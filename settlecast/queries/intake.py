"""Queries on the raw exports: data quality, categorisation and market updates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from settlecast.operators import audits, categories, estimates, quality
from settlecast.plans import ingest, refresh
from settlecast.queries.exports import Exports
from settlecast.sources.raw import CATEGORY_RULES, MARKET_UPDATES, MARKETS, TRADES


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row profile of the raw data: markets, class balance and trades."""
    data = Exports(spark, folder)
    return quality.dataset_profile(data.markets, data.trades)


def market_files_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the market rows that violate each rule of the documented schema."""
    return ingest.check_market_files(spark, Exports(spark, folder).path(MARKETS))


def trade_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the trades into clean and quarantine tables, and return the validation results."""
    data = Exports(spark, folder)
    return ingest.load_trades(spark, *data.paths(MARKETS, TRADES), data.output)


def market_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's series and three-level category."""
    data = Exports(spark, folder)
    return categories.market_categories(data.markets, data.rules)


def eligible_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return settled markets that meet the minimum volume, with label, duration and category."""
    return Exports(spark, folder).eligible()


def category_distribution(
    spark: SparkSession, folder: str, examples: Mapping[str, str] | None = None
) -> DataFrame:
    """Check any ``examples``, then break down eligible markets and outcomes by category."""
    paths = Exports(spark, folder).paths(MARKETS, CATEGORY_RULES)
    return ingest.check_categories(spark, *paths, examples)


def event_prefix_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the category rule that matches each series, and any unmatched series."""
    data = Exports(spark, folder)
    return categories.event_prefix_coverage(data.markets, data.rules)


def trade_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count all trades by category and by timing relative to their market's lifetime."""
    data = Exports(spark, folder)
    return audits.trade_leakage_audit(data.markets, data.trades, data.rules)


def traded_markets_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of traded markets per category and month, and over all time."""
    data = Exports(spark, folder)
    return estimates.traded_markets(data.markets, data.trades, data.rules)


def market_updates_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the polled updates and return each stored market with its merge outcome."""
    data = Exports(spark, folder)
    return refresh.merge_updates(
        spark, *data.paths(MARKETS, MARKET_UPDATES), data.output
    )
