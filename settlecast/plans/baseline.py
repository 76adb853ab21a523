"""Evaluate the last-price baseline that every model is compared against."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from settlecast.concurrency import run_concurrently
from settlecast.operators.curves import price_calibration, yes_rate_by_price
from settlecast.operators.metrics import OUTCOMES, classification_report, price_metrics
from settlecast.plans.saved import JobOutput, load_summary
from settlecast.settings import BASELINE
from settlecast.sources.tables import save_table

BY_CATEGORY = "baseline_by_category"


def baseline_overall(test: DataFrame) -> DataFrame:
    """Return one row with the baseline's accuracy, AUC and confusion matrix counts."""
    return price_metrics(test).select(
        lit(BASELINE).alias("model"),
        col("n").alias("n_test"),
        "accuracy",
        "auc",
        *OUTCOMES
    )


def baseline_by_category(test: DataFrame) -> DataFrame:
    """Return the market count, baseline accuracy, AUC and YES rate per category, largest first."""
    metrics = price_metrics(test, ["category"]).orderBy(desc("n"), "category")
    return metrics.select("category", "n", "accuracy", "auc", "yes_rate")


def evaluate_baseline(spark: SparkSession, test: str, output: str) -> DataFrame:
    """Evaluate the baseline on the saved test table, overall and by class, category and price."""
    markets = load_summary(spark, test)
    out = JobOutput(output)

    def publish_overall() -> DataFrame:
        result = out.reports.publish("baseline_outcomes", baseline_overall(markets))
        out.reports.publish_all(
            baseline_results=result.select("model", "accuracy", "auc"),
            baseline_classes=classification_report(result),
        )
        return result

    def publish_by_category() -> None:
        report = out.reports.publish(BY_CATEGORY, baseline_by_category(markets))
        save_table(report.coalesce(1), out.path(BY_CATEGORY))

    def publish_by_price() -> None:
        out.reports.publish_all(
            baseline_calibration=price_calibration(markets).orderBy("bin"),
            yes_rate_by_price=yes_rate_by_price(markets).orderBy("price_bin"),
        )

    return run_concurrently(
        spark, publish_overall, publish_by_category, publish_by_price
    )[0]
