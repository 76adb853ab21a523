"""Resample each market's lifetime into equal steps of last price and cumulative volume.

Trades are first aggregated into sparse *bars*, at most one per step, so downstream groups and
windows are bounded by the step count regardless of skew. Bars are run-length encoded as *runs* of
steps with the same values, which are expanded only after the final shuffle.

``grid_time`` is the start of a step, while price and volume are as of its end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    inline_outer,
    last,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from settlecast.errors import InvalidSettingError, MalformedInputError
from settlecast.functions.arithmetic import total
from settlecast.functions.grid import grid_time, step_index
from settlecast.operators.skew import join_to_markets
from settlecast.session import get_shuffle_partitions
from settlecast.settings import N_STEPS, NEUTRAL_PRICE
from settlecast.sources import schemas

_BITS_PER_WORD = 64


def lifetime_trades(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Return trades within their market's ``[open_time, close_time)`` interval."""
    projected = trades.select(
        "ticker", "trade_id", "created_time", "yes_price", "count"
    )
    lifetimes = markets.select("ticker", "open_time", "close_time")
    time = col("created_time")
    return join_to_markets(projected, lifetimes).where(
        (time >= col("open_time")) & (time < col("close_time"))
    )


def last_priced_trade(condition: Column | bool = True) -> Column:
    """Aggregate to the latest priced trade matching ``condition``, by time then ``trade_id``."""
    is_candidate = col("yes_price").isNotNull() & condition
    return F.max(when(is_candidate, struct("created_time", "trade_id", "yes_price")))


def aggregate_steps(
    markets: DataFrame, trades: DataFrame, n_steps: int = N_STEPS
) -> DataFrame:
    """Aggregate like ``step_bars``, but keep the ``last_priced`` struct for incremental merges."""
    if n_steps < 1:
        raise InvalidSettingError(f"a lifetime needs at least one step, not {n_steps}")
    return (
        lifetime_trades(trades, markets)
        .groupBy("ticker", step_index("created_time", n_steps).alias("step_idx"))
        .agg(
            last_priced_trade().alias("last_priced"),
            total("count").alias("volume"),
            count("*").alias("n_trades"),
        )
    )


def merge_step_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from ``aggregate_steps`` into one record per market and step."""
    sums = [F.sum(name).alias(name) for name in ("volume", "n_trades")]
    last_priced = F.max("last_priced").alias("last_priced")
    return totals.groupBy("ticker", "step_idx").agg(last_priced, *sums)


def as_bars(totals: DataFrame) -> DataFrame:
    """Convert step aggregates to bars."""
    price = col("last_priced.yes_price").alias("price")
    return totals.select("ticker", "step_idx", price, "volume", "n_trades")


def step_bars(
    markets: DataFrame, trades: DataFrame, n_steps: int = N_STEPS
) -> DataFrame:
    """Return the last non-null price, volume and trade count for each step that has trades."""
    return as_bars(aggregate_steps(markets, trades, n_steps))


def with_runs(markets: DataFrame, bars: DataFrame, n_steps: int = N_STEPS) -> DataFrame:
    """Add ``runs``, which cover all of a market's steps in order, and its ``last_traded_step``."""
    step_window = Window.partitionBy("ticker").orderBy("step_idx")
    cumulative_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run = _run(
        first_step=col("step_idx"),
        next_step=lead("step_idx", default=n_steps).over(step_window),
        price=coalesce(
            last("price", ignorenulls=True).over(cumulative_window), lit(NEUTRAL_PRICE)
        ),
        cum_volume=F.sum("volume").over(cumulative_window),
    )
    # Runs are much smaller than the steps they expand into, so fix the partition count here and
    # preserve it through the join instead of letting AQE coalesce partitions by size.
    runs_by_ticker = (
        bars.repartition(get_shuffle_partitions(bars.sparkSession), "ticker")
        .select("ticker", "step_idx", run.alias("run"))
        .groupBy("ticker")
        .agg(
            sort_array(collect_list("run")).alias("runs"),
            F.min("step_idx").alias("first_traded_step"),
            F.max("step_idx").alias("last_traded_step"),
        )
    )
    first_traded = coalesce("first_traded_step", lit(n_steps))
    padding = array(_run(lit(0), first_traded, lit(NEUTRAL_PRICE), lit(0).cast("long")))
    runs = when(first_traded == 0, col("runs")).otherwise(
        coalesce(concat(padding, "runs"), padding)
    )
    joined = markets.join(runs_by_ticker.hint("merge"), "ticker", "left")
    return joined.withColumn("runs", runs).drop("first_traded_step")


def expand_runs(markets: DataFrame, n_steps: int = N_STEPS) -> DataFrame:
    """Explode each market's ``runs`` into one row per step, in order, keeping the other columns."""
    return (
        markets.select(*markets.drop("runs").columns, inline_outer("runs"))
        .withColumn("step_idx", explode(sequence("first_step", "last_step")))
        .withColumn("grid_time", grid_time(col("step_idx"), n_steps))
        .drop("first_step", "last_step")
    )


def market_trajectory(
    eligible: DataFrame,
    trades: DataFrame,
    n_steps: int = N_STEPS,
    ordered: bool = False,
) -> DataFrame:
    """Return ``n_steps`` rows for each eligible market, including markets with no trades.

    If ``ordered``, rows are sorted by close time, ticker and step. Markets are sorted before
    expansion, which shuffles one row per market instead of one per step.
    """
    markets = with_runs(eligible, step_bars(eligible, trades, n_steps), n_steps)
    if ordered:
        sort_keys = ("close_time", "ticker")
        partitioned = markets.repartitionByRange(
            get_shuffle_partitions(markets.sparkSession), *sort_keys
        )
        markets = partitioned.sortWithinPartitions(*sort_keys)
    return expand_runs(markets, n_steps).select(*schemas.TRAJECTORY.names)


def has_every_step_once(n_steps: int = N_STEPS) -> Column:
    """Return a per-market aggregate that checks whether each step occurs exactly once.

    Steps are tracked in bitmasks, which, unlike a distinct count, can be merged before the shuffle.
    """
    step = col("step_idx")
    one = lit(1).cast("long")
    distinct_steps = lit(0)
    for start in range(0, n_steps, _BITS_PER_WORD):
        in_word = step.between(start, min(start + _BITS_PER_WORD, n_steps) - 1)
        bit = when(in_word, call_function("shiftleft", one, step - start)).otherwise(0)
        distinct_steps += bit_count(bit_or(bit))
    return (count("*") == n_steps) & (distinct_steps == n_steps)


def require_complete(markets: DataFrame, n_steps: int = N_STEPS) -> DataFrame:
    """Raise if any ``complete`` flag from ``has_every_step_once`` is false; otherwise drop it."""
    incomplete = markets.where(~col("complete"))
    if not incomplete.isEmpty():
        n_incomplete, example = incomplete.agg(
            count_distinct("ticker"), F.min("ticker")
        ).first()
        raise MalformedInputError(
            f"incomplete trajectory: {n_incomplete} market(s), such as {example}, "
            f"do not have each of {n_steps} steps exactly once"
        )
    return markets.drop("complete")


def _run(
    first_step: Column, next_step: Column, price: Column, cum_volume: Column
) -> Column:
    return struct(
        first_step.alias("first_step"),
        (next_step - 1).alias("last_step"),
        price.alias("yes_price"),
        cum_volume.alias("cum_volume"),
    )
