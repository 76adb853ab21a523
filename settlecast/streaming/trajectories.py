"""Incrementally update the resampled trajectories of open markets as trades arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from settlecast.functions.outcomes import is_open
from settlecast.operators.trajectory import (
    as_bars,
    expand_runs,
    merge_step_totals,
    aggregate_steps,
    with_runs,
)
from settlecast.settings import N_STEPS
from settlecast.sources import raw, schemas
from settlecast.sources.revised import VersionedTable
from settlecast.sources.scratch import cached
from settlecast.sources.storage import child
from settlecast.streaming.feed import (
    TriggerConfig,
    read_file_stream,
    read_current_rows,
    follow,
)
from settlecast.streaming.lookups import prepare_static_lookup, tickers_of

STEP_KEY = ("ticker", "step_idx")


def stream_trajectories(
    spark: SparkSession,
    markets: str,
    trades: str,
    output: str,
    n_steps: int = N_STEPS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each open market's steps, up to its last traded step, in ``<output>/steps``.

    State is stored as sparse bars in ``<output>/bars``. Each batch reads all bars for its markets,
    because a late trade affects its own step and every later one.
    """
    open_markets = raw.MARKETS.read(spark, markets).where(is_open())
    lookup_lifetimes = prepare_static_lookup(
        open_markets.select("ticker", "open_time", "close_time")
    )
    bars_table = VersionedTable(spark, child(output, "bars"), STEP_KEY, in_buckets=True)
    steps_table = VersionedTable(spark, child(output, "steps"), STEP_KEY)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with tickers_of(batch) as ticker_filter:
            lifetimes = lookup_lifetimes(ticker_filter)
            with cached(aggregate_steps(lifetimes, batch, n_steps)) as batch_totals:
                updated_totals = batch_totals
                if batch_id > 0:
                    previous_totals = bars_table.read(batch_id - 1, ticker_filter)
                    matched_totals = previous_totals.join(
                        batch_totals, list(STEP_KEY), "left_semi"
                    )
                    updated_totals = merge_step_totals(
                        batch_totals.unionByName(matched_totals)
                    )
                bars_table.upsert(updated_totals, batch_id)
                market_bars = as_bars(bars_table.read(batch_id, ticker_filter))
                steps_table.upsert(
                    compute_changed_steps(
                        lifetimes, market_bars, batch_totals, n_steps
                    ),
                    batch_id,
                )

    stream = read_file_stream(spark, raw.TRADES, trades, pace).drop(
        "no_price", "taker_side"
    )
    follow(stream, upsert_batch, output, pace, stateful=False)
    return read_current_rows(steps_table, schemas.LIVE_STEPS)


def compute_changed_steps(
    markets: DataFrame, bars: DataFrame, changed_bars: DataFrame, n_steps: int
) -> DataFrame:
    """Return the steps that ``changed_bars``, a subset of ``bars``, may have updated or added.

    The result starts after the last bar preceding a market's first changed bar, because the
    forward-filled steps in between are new if the market had not traded beyond the earlier bar.
    """
    first_changed_steps = changed_bars.groupBy("ticker").agg(
        F.min("step_idx").alias("first_changed")
    )
    market_bars = bars.join(first_changed_steps, "ticker")
    step = col("step_idx")
    last_unchanged_steps = market_bars.groupBy("ticker").agg(
        F.max(when(step < col("first_changed"), step).otherwise(-1)).alias(
            "settled_step"
        )
    )
    resampled = with_runs(
        markets.join(last_unchanged_steps, "ticker"), market_bars, n_steps
    )
    return (
        expand_runs(resampled, n_steps)
        .where((step > col("settled_step")) & (step <= col("last_traded_step")))
        .select(*schemas.LIVE_STEPS.names)
    )
