"""Audits of the data that the training tables include, exclude and approximate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from settlecast.functions.arithmetic import total
from settlecast.functions.clock import train_test_label
from settlecast.functions.grid import final_grid_time, latest_grid_time
from settlecast.functions.outcomes import is_eligible
from settlecast.functions.text import event_prefix
from settlecast.operators.categories import CategoryRules
from settlecast.operators.markets import labelled_markets
from settlecast.operators.metrics import price_metrics
from settlecast.operators.skew import join_to_markets
from settlecast.operators.summary import pre_close_trades, aggregate_trades
from settlecast.operators.trajectory import (
    expand_runs,
    last_priced_trade,
    step_bars,
    with_runs,
)
from settlecast.settings import N_STEPS, NEUTRAL_PRICE, TEST, TRAJECTORY_CUTOFF

NO_CATEGORY = "(none)"
NO_SIDE = "none"


def trade_leakage_audit(
    markets: DataFrame, trades: DataFrame, rules: CategoryRules
) -> DataFrame:
    """Count all input trades by category and timing relative to market open and close."""
    trade_ts = col("created_time")
    open_ts = col("open_time")
    close_ts = col("close_time")
    is_unknown = isnull("event_prefix")
    timing = (
        when(is_unknown, "unknown_market")
        .when(~col("eligible"), "ineligible_market")
        .when(trade_ts.isNull() | close_ts.isNull(), "no_time")
        .when(trade_ts >= close_ts, "from_close")
        .when(open_ts.isNull(), "no_open")
        .when(trade_ts < open_ts, "before_open")
        .otherwise("in_life")
    )
    market_lookup = markets.select(
        "ticker",
        open_ts,
        close_ts,
        event_prefix().alias("event_prefix"),
        is_eligible().eqNullSafe(True).alias("eligible"),
    )
    per_market = (
        join_to_markets(
            trades.select("ticker", trade_ts, "count"), market_lookup, "left"
        )
        .groupBy("ticker", "event_prefix", timing.alias("timing"))
        .agg(
            count("*").alias("n_trades"),
            lit(1).alias("n_markets"),
            total("count").alias("contracts"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("n_trades", "n_markets", "contracts")]
    per_series = rules.categorize(
        per_market.groupBy("event_prefix", "timing").agg(*sums)
    )
    category = when(is_unknown, NO_CATEGORY).otherwise(col("category"))
    return per_series.groupBy(category.alias("category"), "timing").agg(*sums)


def reconcile_volumes(markets: DataFrame, trades: DataFrame) -> DataFrame:
    """Compare each eligible market's summary, final trajectory step and listed volume.

    Unlike the trajectory, the summary includes pre-open trades and requires a non-null price on
    the last trade. Both sets of values are computed in a single pass over the trades.
    """
    eligible = markets.where(is_eligible())
    is_market_open = col("created_time") >= col("open_time")
    totals = aggregate_trades(
        pre_close_trades(trades, eligible),
        total(when(is_market_open, col("count"))).alias("life_volume"),
        last_priced_trade(is_market_open)["yes_price"].alias("life_price"),
    )
    summary_price = col("last_trade.yes_price")
    comparison = eligible.join(totals, "ticker", "left").select(
        "ticker",
        col("volume").alias("listed_volume"),
        when(summary_price.isNotNull(), col("total_volume")).alias("summary_volume"),
        coalesce("life_volume", lit(0)).alias("trajectory_volume"),
        summary_price.alias("summary_price"),
        coalesce("life_price", lit(NEUTRAL_PRICE)).alias("trajectory_price"),
    )
    status = (
        when(isnull("summary_price"), "not_in_summary")
        .when(col("summary_volume") != col("trajectory_volume"), "volume_differs")
        .when(col("summary_price") != col("trajectory_price"), "price_differs")
        .otherwise("equal")
    )
    volume_diff = col("listed_volume") - col("trajectory_volume")
    return comparison.withColumns(
        {"unexplained_volume": volume_diff, "verdict": status}
    )


def with_trajectory_splits(
    markets: DataFrame, cutoff: str = TRAJECTORY_CUTOFF, n_steps: int = N_STEPS
) -> DataFrame:
    """Add the split by actual close time and the splits used by prefix and sequence models."""
    return markets.withColumns(
        {
            "true_split": train_test_label(col("close_time"), cutoff, undated=NO_SIDE),
            "prefix_split": train_test_label(
                latest_grid_time(n_steps), cutoff, undated=NO_SIDE
            ),
            "sequence_split": train_test_label(
                final_grid_time(n_steps), cutoff, undated=TEST
            ),
        }
    )


def split_proxy_audit(markets: DataFrame, cutoff: str = TRAJECTORY_CUTOFF) -> DataFrame:
    """Count markets by actual split and by the splits using grid time as a proxy for close time."""
    return (
        with_trajectory_splits(labelled_markets(markets), cutoff)
        .groupBy("true_split", "prefix_split", "sequence_split")
        .agg(count("*").alias("n_markets"), F.sum("label").alias("n_yes"))
    )


def baseline_by_step(
    markets: DataFrame,
    trades: DataFrame,
    cutoff: str = TRAJECTORY_CUTOFF,
    n_steps: int = N_STEPS,
) -> DataFrame:
    """Evaluate the price baseline on the test markets at each trajectory step."""
    split_markets = with_trajectory_splits(labelled_markets(markets), cutoff, n_steps)
    test = split_markets.where(col("prefix_split") == TEST)
    steps = expand_runs(
        with_runs(test, step_bars(test, trades, n_steps), n_steps), n_steps
    )
    return price_metrics(steps, ["step_idx"], price="yes_price").select(
        "step_idx",
        col("n").alias("n_test"),
        "accuracy",
        "auc",
        "yes_precision",
        "yes_recall",
    )
