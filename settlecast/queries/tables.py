"""Queries for the training tables: market summary, trajectories and trajectory prefixes."""

from pyspark.sql import DataFrame, SparkSession

from settlecast.concurrency import run_concurrently
from settlecast.operators import audits, summary, trajectory
from settlecast.operators.markets import labelled_markets, with_split
from settlecast.plans import aggregate, encode, refresh, validate
from settlecast.plans.saved import load_summary, save_sides
from settlecast.queries.exports import Exports
from settlecast.sources.raw import CATEGORY_RULES, MARKET_UPDATES, MARKETS, TRADES


def pre_close_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pre-close trades of eligible markets, the only trades that features may use."""
    data = Exports(spark, folder)
    return summary.pre_close_trades(data.trades, labelled_markets(data.markets))


def market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build one row per settled market, with a label and eight features from pre-close trades."""
    data = Exports(spark, folder)
    inputs = data.paths(MARKETS, TRADES, CATEGORY_RULES)
    return aggregate.build_summary(spark, *inputs, data.output_path("summary"))


def summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the polled markets and return the saved summary with each row's refresh outcome."""
    data = Exports(spark, folder)
    inputs = data.paths(MARKETS, TRADES, CATEGORY_RULES, MARKET_UPDATES)
    return refresh.refresh_summary(spark, *inputs, data.output)


def trade_time_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each market's least-squares price slope with the summary's endpoint slope."""
    data = Exports(spark, folder)
    return summary.trade_time_slope(data.markets, data.trades)


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Add each market's split to the summary: train if it closed before 2025, otherwise test."""
    return with_split(Exports(spark, folder).summary())


def validate_and_split(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the summary, split it by close time, and profile the train and test splits."""
    data = Exports(spark, folder)
    return validate.validate_and_split(
        spark, data.save(data.summary(), "summary"), data.output
    )


def step_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last price and the volume of each step in which an eligible market traded."""
    data = Exports(spark, folder)
    return trajectory.step_bars(labelled_markets(data.markets), data.trades)


def market_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each eligible market to 100 steps of forward-filled price and cumulative volume."""
    data = Exports(spark, folder)
    inputs = data.paths(MARKETS, TRADES, CATEGORY_RULES)
    return aggregate.build_trajectory(spark, *inputs, data.output_path("trajectory"))


def prefix_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute features of each trajectory up to steps 50, 60, 70, 80 and 90."""
    data = Exports(spark, folder)
    return encode.build_prefix_features(
        spark, data.save_trajectory(), data.output_path("prefixes")
    )


def processed_table_check(spark: SparkSession, folder: str) -> DataFrame:
    """Save the summary, trajectory, train and test tables, then reload and validate them."""
    data = Exports(spark, folder)

    def save_summary_and_splits() -> tuple[str, str, str]:
        path = data.save(data.summary(), "summary")
        return path, *save_sides(load_summary(spark, path), data.output)

    (summary_path, *split_paths), trajectory_path = run_concurrently(
        spark, save_summary_and_splits, data.save_trajectory
    )
    return validate.check_tables(spark, summary_path, trajectory_path, *split_paths)


def summary_trajectory_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report mismatches between each market's summary, trajectory and listed volume."""
    data = Exports(spark, folder)
    return audits.reconcile_volumes(data.markets, data.trades)


def split_proxy_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the markets whose split changes because trajectory models split on a grid timestamp."""
    return audits.split_proxy_audit(Exports(spark, folder).markets)
