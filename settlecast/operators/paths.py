"""Market *paths*: one row per trajectory, with per-step ``prices`` and ``cum_volumes`` arrays.

Each path also includes the market's ``split``, using the final grid time as a proxy for the close
time. Markets with a null final grid time are assigned to the test split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    array_repeat,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
    transform,
    when,
)

from settlecast.functions.clock import train_test_label
from settlecast.functions.grid import final_grid_time
from settlecast.operators.trajectory import has_every_step_once, step_bars, with_runs
from settlecast.settings import N_STEPS, TEST, TRAJECTORY_CUTOFF

_MARKET_ATTRIBUTES = ("label", "category", "market_duration_hours")


def paths_from_steps(
    trajectory: DataFrame, cutoff: str = TRAJECTORY_CUTOFF, n_steps: int = N_STEPS
) -> DataFrame:
    """Aggregate trajectory steps into paths in one pass and flag which markets are ``complete``.

    Only time-varying values are collected; market attributes are taken from the last step.
    """
    steps = sort_array(collect_list(struct("step_idx", "yes_price", "cum_volume")))
    last_step = when(
        col("step_idx") == n_steps - 1, struct(*_MARKET_ATTRIBUTES, "grid_time")
    )
    aggregated = trajectory.groupBy("ticker").agg(
        steps.alias("steps"),
        any_value(last_step, True).alias("ending"),
        has_every_step_once(n_steps).alias("complete"),
    )
    markets = aggregated.select("ticker", "ending.*", "steps", "complete")
    prices = col("steps.yes_price")
    cum_volumes = col("steps.cum_volume")
    return markets.select(
        *_path(col("grid_time"), cutoff, prices, cum_volumes), "complete"
    )


def paths_from_trades(
    eligible: DataFrame,
    trades: DataFrame,
    cutoff: str = TRAJECTORY_CUTOFF,
    n_steps: int = N_STEPS,
) -> DataFrame:
    """Build paths directly from raw trades, without exploding to one row per step."""

    def expand(field: str) -> Column:
        def repeat_run_value(run: Column) -> Column:
            return array_repeat(run[field], run["last_step"] - run["first_step"] + 1)

        return flatten(transform("runs", repeat_run_value))

    markets = with_runs(eligible, step_bars(eligible, trades, n_steps), n_steps)
    final_time = final_grid_time(n_steps)
    return markets.select(
        *_path(final_time, cutoff, expand("yes_price"), expand("cum_volume"))
    )


def _path(
    final_time: Column, cutoff: str, prices: Column, cum_volumes: Column
) -> list[Column]:
    return [
        *map(col, ("ticker", *_MARKET_ATTRIBUTES)),
        train_test_label(final_time, cutoff, undated=TEST).alias("split"),
        prices.alias("prices"),
        cum_volumes.alias("cum_volumes"),
    ]
