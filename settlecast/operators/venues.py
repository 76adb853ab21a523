"""Conform the second venue's exports to the main venue's schema so every job supports both."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds, when

from settlecast.functions.arithmetic import clamp, integer_divide
from settlecast.functions.clock import parse_iso_time
from settlecast.functions.outcomes import MAX_PRICE, MIN_PRICE, PAYOUT_CENTS
from settlecast.functions.text import ascii_upper
from settlecast.operators.categories import CategoryRules
from settlecast.operators.metrics import price_metrics
from settlecast.operators.stacking import union_with_key, with_overall_group
from settlecast.operators.summary import market_summary
from settlecast.settings import ALL_CATEGORIES

MILLS_PER_CENT = 10

# 2099-12-31 23:59:59 UTC. Larger values are millisecond timestamps or invalid data.
MAX_EPOCH_SECONDS = 4_102_444_799


def conform_markets(markets: DataFrame) -> DataFrame:
    """Map the second venue's markets to the main venue's columns, with timestamps in UTC."""
    winner = col("winner")
    return markets.select(
        col("market_id").cast("string").alias("ticker"),
        ascii_upper("slug").alias("event_ticker"),
        col("question").alias("title"),
        when(winner.isNull(), "open").otherwise("finalized").alias("status"),
        when(winner == "Yes", "yes")
        .when(winner == "No", "no")
        .otherwise("")
        .alias("result"),
        col("shares_traded").alias("volume"),
        parse_iso_time(col("start_date")).alias("open_time"),
        parse_iso_time(col("end_date")).alias("close_time"),
    )


def conform_trades(fills: DataFrame) -> DataFrame:
    """Deduplicate Yes/No fills and convert them to trades with YES prices in whole cents.

    Buying Yes and selling No both map to the YES taker side.
    """
    is_yes = col("outcome") == "Yes"
    side = col("side")
    seconds = col("epoch_seconds")
    mills = col("price_mills").cast("long")
    yes_mills = when(is_yes, mills).otherwise(PAYOUT_CENTS * MILLS_PER_CENT - mills)
    cents = integer_divide(yes_mills + MILLS_PER_CENT // 2, MILLS_PER_CENT)
    yes_price = clamp(cents, MIN_PRICE, MAX_PRICE).cast("int")
    taker_side = when((side == "BUY") == is_yes, "yes").otherwise("no")
    time = timestamp_seconds(when(seconds.between(0, MAX_EPOCH_SECONDS), seconds))
    return (
        fills.where(col("outcome").isin("Yes", "No"))
        .distinct()
        .select(
            col("fill_id").cast("string").alias("trade_id"),
            col("market_id").cast("string").alias("ticker"),
            col("shares").alias("count"),
            yes_price.alias("yes_price"),
            (PAYOUT_CENTS - yes_price).alias("no_price"),
            when(side.isin("BUY", "SELL"), taker_side).alias("taker_side"),
            time.alias("created_time"),
        )
    )


def second_venue_summary(
    markets: DataFrame, fills: DataFrame, rules: CategoryRules
) -> DataFrame:
    """Build the second venue's market summary from its raw tables."""
    fill_tickers = fills.select(col("market_id").cast("string").alias("ticker"))
    return market_summary(
        conform_markets(markets), conform_trades(fills), rules, history=fill_tickers
    )


def baseline_by_venue(test_by_venue: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate the last-price baseline on each venue's test set, overall and per category."""
    markets = with_overall_group(
        union_with_key(test_by_venue, "venue"), "category", ALL_CATEGORIES
    )
    return price_metrics(markets, ["venue", "category"]).select(
        "venue", "category", "n", "yes_rate", "mean_prob", "accuracy", "auc"
    )
