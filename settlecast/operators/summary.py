"""Aggregate pre-close trades into one row of features per market.

Trades at or after the close are excluded to prevent label leakage. Pre-open trades are included,
and duplicate rows are not removed. Trades are ordered by time, then by ``trade_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regr_slope,
    struct,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)

from settlecast.functions.arithmetic import (
    stddev_from_sums,
    safe_divide,
    total,
    integer_divide,
)
from settlecast.functions.clock import MICROS_PER_HOUR, hours_between, micros_between
from settlecast.operators.categories import CategoryRules
from settlecast.operators.markets import eligible_markets, labelled_markets
from settlecast.operators.skew import join_to_markets
from settlecast.settings import MIN_VOLUME, NEUTRAL_TAKER_RATIO, SUMMARY_FEATURES
from settlecast.sources import schemas

# A market shorter than this has no meaningful price trend.
MIN_HOURS_FOR_SLOPE = 1

LIFETIME_COLUMNS = ("ticker", "open_time", "close_time")

_ADDITIVE_COLUMNS = (
    "n_prices",
    "price_sum",
    "price_squares",
    "total_volume",
    "yes_volume",
    "trade_count",
)


def pre_close_trades(
    trades: DataFrame, markets: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return trades made strictly before their market's close, with its open and close times."""
    projected = trades.select(
        "ticker", "trade_id", "created_time", "yes_price", "count", "taker_side"
    )
    joined = join_to_markets(
        projected, markets.select(*LIFETIME_COLUMNS), history=history
    )
    return joined.where(col("created_time") < col("close_time"))


def aggregate_trades(
    trades: DataFrame, *extra_aggs: Column, by: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Aggregate trades into a fixed-size record per ``by`` group, plus any ``extra_aggs``.

    Every field of the record is mergeable, so skewed tickers are partially aggregated before the
    shuffle, and the same record can be used as streaming state.
    """
    sortable_trade = struct("created_time", "trade_id", "yes_price")
    price = col("yes_price").cast("double")
    return trades.groupBy(*by).agg(
        F.min(sortable_trade).alias("first_trade"),
        F.max(sortable_trade).alias("last_trade"),
        count(price).alias("n_prices"),
        F.sum(price).alias("price_sum"),
        F.sum(price * price).alias("price_squares"),
        total("count").alias("total_volume"),
        total(when(col("taker_side") == "yes", col("count"))).alias("yes_volume"),
        count("*").alias("trade_count"),
        *extra_aggs,
    )


def merge_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial aggregates from ``aggregate_trades`` into one record per group."""
    return totals.groupBy(*by).agg(
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        *[F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS],
    )


def with_features(totals: DataFrame) -> DataFrame:
    """Add ``last_trade_time`` and the eight features to totals that have open and close times."""
    hours = hours_between("open_time", "close_time")
    last_price = col("last_trade.yes_price")
    slope = try_divide(last_price.cast("long") - col("first_trade.yes_price"), hours)
    n_prices = col("n_prices")
    price_sum = col("price_sum")
    return totals.withColumns(
        {
            "last_trade_time": col("last_trade.created_time"),
            "last_yes_price": last_price,
            "avg_yes_price": try_divide(price_sum, n_prices),
            "price_std": stddev_from_sums(n_prices, price_sum, col("price_squares")),
            "price_slope": when(hours < MIN_HOURS_FOR_SLOPE, 0.0).otherwise(slope),
            "taker_yes_ratio": safe_divide(
                col("yes_volume"), col("total_volume"), NEUTRAL_TAKER_RATIO
            ),
            "market_duration_hours": hours,
        }
    )


def market_features(markets: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute the eight features for each market whose last pre-close trade has a price."""
    return _priced_markets(markets, trades).select(
        "ticker", "last_trade_time", *SUMMARY_FEATURES
    )


def market_summary(
    markets: DataFrame,
    trades: DataFrame,
    rules: CategoryRules,
    min_volume: int = MIN_VOLUME,
    history: DataFrame | None = None,
) -> DataFrame:
    """Build the training table: label, features and category per eligible market with a price."""
    eligible = eligible_markets(markets, rules, min_volume)
    return _priced_markets(eligible, trades, history=history).select(
        *schemas.SUMMARY.names
    )


def trade_time_slope(markets: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute each summarised market's least-squares and endpoint slopes in cents per hour.

    The sums use exact decimals because floating point loses precision for trades microseconds
    apart and months from the close. Falls back to ``regr_slope`` only if the decimals overflow.
    """
    price = col("yes_price")
    time = when(price.isNotNull(), micros_between("close_time", "created_time"))
    decimal_time = time.cast("decimal(19, 0)")
    summary = _priced_markets(
        labelled_markets(markets),
        trades,
        F.sum(decimal_time).alias("time_sum"),
        try_sum(decimal_time * decimal_time).alias("time_squares"),
        try_sum(decimal_time * price).alias("time_price_sum"),
        regr_slope(price, time).alias("rounded_slope"),
    )
    slope_per_micro = coalesce(_slope_from_sums(), "rounded_slope", lit(0.0))
    return summary.select(
        "ticker",
        col("n_prices").alias("n_points"),
        when(col("price_std") > 0, slope_per_micro * MICROS_PER_HOUR)
        .otherwise(0.0)
        .alias("time_slope"),
        col("price_slope").alias("endpoint_slope"),
    )


def _priced_markets(
    markets: DataFrame,
    trades: DataFrame,
    *extra_aggs: Column,
    history: DataFrame | None = None
) -> DataFrame:
    totals = aggregate_trades(pre_close_trades(trades, markets, history), *extra_aggs)
    # Sort-merge join: totals are already sorted by ticker, and titles make markets a large table.
    features = with_features(totals.join(markets.hint("merge"), "ticker"))
    return features.where(col("last_yes_price").isNotNull())


def _slope_from_sums() -> Column:
    """Compute the slope, centring the sums on the integer mean time before casting to double."""
    n = col("n_prices")
    time_sum = col("time_sum")
    price_sum = col("price_sum")
    integer_mean = integer_divide(time_sum, n)
    remainder = time_sum % n
    sum_of_squares = try_subtract(
        "time_squares", try_multiply(integer_mean, time_sum + remainder)
    )
    sum_of_products = try_subtract(
        "time_price_sum", try_multiply(integer_mean, price_sum.cast("decimal(28, 0)"))
    )
    mean_offset = remainder.cast("double") / n
    return try_divide(
        sum_of_products - mean_offset * price_sum,
        sum_of_squares - mean_offset * remainder,
    )
