"""Jobs to validate the saved training tables and create a time-based split of the summary."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from settlecast.concurrency import run_concurrently
from settlecast.operators import profiles
from settlecast.operators.curves import last_price_histogram
from settlecast.operators.markets import with_split
from settlecast.operators.stacking import union_with_key
from settlecast.operators.trajectory import has_every_step_once
from settlecast.plans.saved import JobOutput, load_summary, save_sides
from settlecast.settings import N_STEPS, SUMMARY_CUTOFF, TEST, TRAIN
from settlecast.sources.reports import ReportWriter
from settlecast.sources.tables import load_table

log = logging.getLogger(__name__)


def validate_and_split(
    spark: SparkSession, summary: str, output: str, cutoff: str = SUMMARY_CUTOFF
) -> DataFrame:
    """Profile a saved summary and overwrite ``<output>/train`` and ``<output>/test``.

    Failed data quality checks are reported and logged as warnings, but never block the split.
    Returns one overview row per written table.
    """
    summary_df = load_summary(spark, summary)
    reports = JobOutput(output).reports
    split_df = with_split(summary_df, cutoff)

    def save_and_profile_splits() -> DataFrame:
        paths = zip((TRAIN, TEST), save_sides(summary_df, output, cutoff))
        overviews = {
            split: profiles.summary_overview(load_summary(spark, path))
            for split, path in paths
        }
        return reports.publish("splits", union_with_key(overviews, "split"))

    split_overview_df, *_ = run_concurrently(
        spark,
        save_and_profile_splits,
        lambda: _check_nulls(summary_df, reports),
        lambda: _check_coverage(split_df, reports),
        lambda: reports.publish("overview", profiles.summary_overview(summary_df)),
        lambda: reports.publish(
            "category_yes_rates", profiles.category_yes_rates(summary_df)
        ),
        lambda: reports.publish(
            "feature_summary", profiles.feature_summary(summary_df)
        ),
        lambda: reports.publish(
            "last_price_histogram", last_price_histogram(summary_df)
        ),
    )
    return split_overview_df


def check_tables(
    spark: SparkSession,
    summary: str,
    trajectory: str,
    train: str,
    test: str,
    n_steps: int = N_STEPS,
) -> DataFrame:
    """Report the shape, market count and completeness of the four saved tables as stored."""
    has_one_row = count("*") == 1
    tables = {
        "summary": (summary, has_one_row),
        "trajectory": (trajectory, has_every_step_once(n_steps)),
        TRAIN: (train, has_one_row),
        TEST: (test, has_one_row),
    }
    shapes = {
        name: profiles.table_shape(load_table(spark, path), is_complete)
        for name, (path, is_complete) in tables.items()
    }
    return union_with_key(shapes, "table_name")


def _check_nulls(summary: DataFrame, reports: ReportWriter) -> None:
    null_counts_df = reports.publish("null_counts", profiles.null_counts(summary))
    for row in null_counts_df.where(~col("passed")).collect():
        log.warning("critical column %s has %d null(s)", row.column_name, row.n_null)


def _check_coverage(markets_df: DataFrame, reports: ReportWriter) -> None:
    coverage_df = reports.publish(
        "category_coverage", profiles.category_coverage(markets_df)
    )
    for row in coverage_df.where("missing_in_test").toLocalIterator():
        log.warning("category %s is in train but not in test", row.category)
