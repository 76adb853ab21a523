"""Data quality checks that validate the raw exports against their documented schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from settlecast.functions.outcomes import (
    MAX_PRICE,
    MIN_PRICE,
    PAYOUT_CENTS,
    SIDES,
    STATUSES,
    is_eligible,
    is_settled,
    outcome_label,
)
from settlecast.operators.skew import join_to_markets

ACCEPTED = "accepted"


def market_violations(markets: DataFrame) -> DataFrame:
    """Return the violation count and first failing ticker for each market validation rule."""
    open_time = col("open_time")
    close_time = col("close_time")
    rules = {
        "bad_status": _is_violated(col("status").isin(*STATUSES)),
        "bad_result": _is_violated(col("result").isin(*SIDES, "")),
        "no_outcome": (col("status") == "finalized") & _is_violated(is_settled()),
        "bad_volume": _is_violated(col("volume") >= 0),
        "bad_last_price": ~col("last_price").between(MIN_PRICE, MAX_PRICE),
        "missing_time": open_time.isNull() | close_time.isNull(),
        "empty_lifetime": close_time <= open_time,
    }
    rule_stats = [
        struct(
            lit(rule).alias("rule"),
            count_if(is_invalid).alias("n_bad"),
            count("*").alias("n_rows"),
            F.min(when(is_invalid, col("ticker"))).alias("first_ticker"),
        )
        for rule, is_invalid in rules.items()
    ]
    return markets.agg(array(*rule_stats).alias("findings")).select(inline("findings"))


def validate_trades(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Deduplicate trades, adding an occurrence count and the first failed rule or ``accepted``."""
    yes_price = col("yes_price")
    is_valid_price = yes_price.between(MIN_PRICE, MAX_PRICE) & (
        yes_price.cast("long") + col("no_price") == PAYOUT_CENTS
    )
    validation_status = (
        when(isnull("is_listed"), "unknown_market")
        .when(isnull("created_time"), "missing_time")
        .when(_is_violated(is_valid_price), "bad_price")
        .when(_is_violated(col("count") >= 0), "bad_count")
        .when(_is_violated(col("taker_side").isin(*SIDES)), "bad_side")
        .otherwise(ACCEPTED)
    )
    known_tickers = markets.select("ticker", lit(True).alias("is_listed"))
    deduplicated = trades.groupBy(*trades.columns).agg(count("*").alias("n_copies"))
    joined = join_to_markets(deduplicated, known_tickers, "left", history=trades)
    return joined.select(*deduplicated.columns, validation_status.alias("verdict"))


def dataset_profile(markets: DataFrame, trades: DataFrame) -> DataFrame:
    """Profile the raw data in one row: market counts, class balance and trade statistics."""
    market_stats = markets.agg(
        count("*").alias("n_markets"),
        count_if(is_settled()).alias("n_settled"),
        avg(when(is_settled(), outcome_label())).alias("settled_yes_rate"),
        count_if(is_eligible()).alias("n_eligible"),
        avg(when(is_eligible(), outcome_label())).alias("eligible_yes_rate"),
    )
    trade_stats = trades.agg(
        count("*").alias("n_trade_rows"),
        count_distinct("trade_id").alias("n_trades"),
        count_distinct("ticker").alias("n_traded_tickers"),
        F.min("created_time").alias("first_trade_time"),
        F.max("created_time").alias("last_trade_time"),
    )
    combined = market_stats.unionByName(trade_stats, allowMissingColumns=True)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def _is_violated(constraint: Column) -> Column:
    """Return true where the constraint evaluates to false or null."""
    return ~constraint.eqNullSafe(True)
