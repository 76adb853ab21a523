"""Ingestion jobs to validate raw exports, load trades and conform the second venue's data."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from settlecast.concurrency import run_concurrently
from settlecast.functions.clock import utc_month
from settlecast.operators import venues
from settlecast.operators.categories import (
    CategoryRules,
    category_distribution,
    check_examples,
)
from settlecast.operators.quality import ACCEPTED, market_violations, validate_trades
from settlecast.sources import raw
from settlecast.sources.reports import ReportWriter
from settlecast.sources.scratch import materialize
from settlecast.sources.small import create_small_df
from settlecast.sources.storage import child
from settlecast.sources.tables import append_partitioned, save_table, filter_new_rows

log = logging.getLogger(__name__)


def check_categories(
    spark: SparkSession,
    markets: str,
    rules: str,
    examples: Mapping[str, str] | None = None,
    reports: str | None = None,
) -> DataFrame:
    """Check the category rules against examples and report eligible markets per category.

    ``examples`` maps event tickers to their expected category. Mismatches are logged as warnings.
    """
    category_rules = CategoryRules(raw.CATEGORY_RULES.read(spark, rules))
    if examples:
        records = [
            {"event_ticker": ticker, "expected": name}
            for ticker, name in examples.items()
        ]
        examples_df = create_small_df(
            spark, records, "event_ticker string, expected string"
        )
        checked_df = ReportWriter(reports).publish(
            "examples", check_examples(examples_df, category_rules)
        )
        for row in checked_df.where(~col("as_expected")).collect():
            log.warning(
                "%s is %s, not %s", row.event_ticker, row.category, row.expected
            )
    distribution_df = category_distribution(
        raw.MARKETS.read(spark, markets), category_rules
    )
    return ReportWriter(reports).publish("category_distribution", distribution_df)


def check_market_files(
    spark: SparkSession, markets: str, reports: str | None = None
) -> DataFrame:
    """Count the market rows that break the documented schema; a missing column fails the job."""
    violations_df = market_violations(raw.MARKETS.read_strictly(spark, markets))
    return ReportWriter(reports).publish("market_violations", violations_df)


def load_trades(
    spark: SparkSession, markets: str, trades: str, output: str
) -> DataFrame:
    """Append new trades to ``<output>/accepted`` or ``<output>/quarantine``, partitioned by month.

    Returns the validation result for every input trade. The load is idempotent: trades are
    deduplicated and those already in either table are skipped, so it is safe to rerun or resume.
    """
    accepted_path = child(output, "accepted")
    quarantine_path = child(output, "quarantine")
    validated_df = validate_trades(
        raw.TRADES.read(spark, trades), raw.MARKETS.read(spark, markets)
    )
    batch_df = materialize(
        validated_df.withColumn("trade_month", utc_month("created_time"))
    )

    new_trades_df = filter_new_rows(
        batch_df, [accepted_path, quarantine_path], "trade_id", "trade_month"
    )
    valid_df = new_trades_df.where(col("verdict") == ACCEPTED).drop(
        "n_copies", "verdict"
    )
    invalid_df = new_trades_df.where(col("verdict") != ACCEPTED).drop("n_copies")
    run_concurrently(
        spark,
        lambda: append_partitioned(valid_df, accepted_path, "trade_id", "trade_month"),
        lambda: append_partitioned(
            invalid_df, quarantine_path, "trade_id", "trade_month"
        ),
    )
    return batch_df.select("trade_id", "ticker", "n_copies", "verdict")


def conform_second_markets(spark: SparkSession, markets: str, output: str) -> DataFrame:
    """Validate the second venue's markets and save them in the main venue's schema."""
    return save_table(
        venues.conform_markets(raw.SECOND_VENUE_MARKETS.read(spark, markets)), output
    )


def conform_second_trades(spark: SparkSession, fills: str, output: str) -> DataFrame:
    """Validate the second venue's fills and save them as trades in the main venue's schema."""
    return save_table(
        venues.conform_trades(raw.SECOND_VENUE_FILLS.read(spark, fills)), output
    )
