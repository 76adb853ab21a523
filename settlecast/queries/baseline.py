"""Queries that evaluate the market price as a baseline predictor of outcomes."""

from pyspark.sql import DataFrame, SparkSession

from settlecast.operators import audits, curves
from settlecast.plans.baseline import evaluate_baseline
from settlecast.plans.raw_to_report import raw_to_report
from settlecast.queries.exports import Exports
from settlecast.sources.raw import CATEGORY_RULES, MARKETS, TRADES


def raw_to_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from raw files to baseline accuracy and AUC per category."""
    exports = Exports(spark, folder)
    return raw_to_report(
        spark, *exports.paths(MARKETS, TRADES, CATEGORY_RULES), exports.output
    )


def baseline_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Return accuracy, AUC and confusion counts for the last-price baseline on the test markets."""
    exports = Exports(spark, folder)
    return evaluate_baseline(
        spark, exports.save(exports.test(), "test"), exports.output
    )


def baseline_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the last price's implied probability with the test markets' YES rate in 20 bins."""
    return curves.price_calibration(Exports(spark, folder).test())


def yes_rate_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test markets' YES rate per 5-cent bin of the last price."""
    return curves.yes_rate_by_price(Exports(spark, folder).test())


def baseline_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the price baseline at each time step of the test markets."""
    exports = Exports(spark, folder)
    return audits.baseline_by_step(exports.markets, exports.trades)
