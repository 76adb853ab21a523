"""Jobs to evaluate and recalibrate the forecasts logged by earlier models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from settlecast.concurrency import run_concurrently
from settlecast.models.isotonic import IsotonicMaps
from settlecast.operators.curves import calibration_curves, roc_curves
from settlecast.operators.forecasts import (
    BY_MODEL,
    category_model_metrics,
    cv_leaderboard,
    model_comparison,
    join_forecasts_to_labels,
)
from settlecast.operators.markets import labelled_markets, filter_split, with_split
from settlecast.operators.metrics import (
    classification_report,
    confusion_matrices,
    score_metrics,
)
from settlecast.operators.stacking import union_with_key
from settlecast.plans.saved import JobOutput, load_summary
from settlecast.settings import SUMMARY_CUTOFF, TEST, TRAIN
from settlecast.sources import raw
from settlecast.sources.scratch import materialize
from settlecast.sources.tables import save_table


def evaluate_forecasts(
    spark: SparkSession, forecasts: str, train: str, test: str, output: str
) -> DataFrame:
    """Compare every logged model with the last-price baseline on the saved test table.

    Also writes per-category and per-class metrics, confusion matrices, ROC and calibration
    curves, and a cross-validation leaderboard over the train table.
    """
    forecasts_df = raw.FORECASTS.read(spark, forecasts)
    reports = JobOutput(output).reports
    train_df = load_summary(spark, train)
    test_df = load_summary(spark, test)
    scored_df = materialize(
        join_forecasts_to_labels(forecasts_df, test_df).select(
            *BY_MODEL, "label", "prob"
        )
    )
    confusion_df = confusion_matrices(scored_df, BY_MODEL)
    published, _ = run_concurrently(
        spark,
        lambda: reports.publish_all(
            comparison=model_comparison(forecasts_df, test_df),
            by_category=category_model_metrics(forecasts_df, test_df),
            outcomes=confusion_df,
            classes=classification_report(
                confusion_df.where("NOT inclusive"), BY_MODEL
            ),
            calibration=calibration_curves(scored_df, BY_MODEL).orderBy(
                *BY_MODEL, "bin"
            ),
            leaderboard=cv_leaderboard(forecasts_df, train_df),
        ),
        lambda: reports.write("roc", roc_curves(scored_df, BY_MODEL)),
    )
    return published["comparison"]


def recalibrate_forecasts(
    spark: SparkSession,
    forecasts: str,
    markets: str,
    output: str,
    cutoff: str = SUMMARY_CUTOFF,
) -> DataFrame:
    """Recalibrate each logged model with isotonic regression fitted on the train markets.

    This corrects the inflated YES probabilities caused by class balancing. The mappings are saved
    to ``<output>/mappings``, and the reports compare test results before and after recalibration.
    """
    job_output = JobOutput(output)
    labelled_df = labelled_markets(raw.MARKETS.read(spark, markets))
    scored_df = join_forecasts_to_labels(
        raw.FORECASTS.read(spark, forecasts), with_split(labelled_df, cutoff)
    )
    scored_df = materialize(
        scored_df.select("model", "ticker", "split", "label", "prob")
    )
    IsotonicMaps.fit(filter_split(scored_df, TRAIN)).save(job_output.path("mappings"))
    calibrator = IsotonicMaps.load(spark, job_output.path("mappings"))
    recalibrated_df = save_table(
        calibrator.apply(scored_df), job_output.path("recalibrated")
    )

    test_df = filter_split(recalibrated_df, TEST)
    group_cols = [*BY_MODEL, "recalibrated"]
    calibrated_test_df = test_df.withColumn("prob", col("calibrated_prob")).dropna(
        subset="prob"
    )
    combined_df = union_with_key(
        {False: test_df, True: calibrated_test_df}, "recalibrated"
    )
    job_output.reports.publish_all(
        comparison=score_metrics(combined_df, group_cols)
        .select(*group_cols, "n", "accuracy", "auc")
        .orderBy(*group_cols),
        calibration=calibration_curves(combined_df, group_cols).orderBy(
            *group_cols, "bin"
        ),
    )
    return recalibrated_df
