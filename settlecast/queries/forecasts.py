"""Queries that evaluate the forecasts logged by earlier models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from settlecast.functions.outcomes import predicts_yes
from settlecast.operators import curves, estimates, forecasts, metrics
from settlecast.operators.forecasts import BY_MODEL
from settlecast.operators.markets import filter_test_markets, labelled_markets
from settlecast.plans.forecasts import recalibrate_forecasts
from settlecast.queries.exports import Exports
from settlecast.sources.raw import FORECASTS, MARKETS
from settlecast.sources.reports import ReportWriter


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return test accuracy and AUC for the last-price baseline and every logged model."""
    exports = Exports(spark, folder)
    comparison_df = forecasts.model_comparison(exports.table(FORECASTS), exports.test())
    return ReportWriter(exports.output).publish("model_comparison", comparison_df)


def category_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each logged model with the last price per category, on the same test markets."""
    exports = Exports(spark, folder)
    metrics_df = forecasts.category_model_metrics(
        exports.table(FORECASTS), exports.test()
    )
    return ReportWriter(exports.output).publish("category_model_metrics", metrics_df)


def cv_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the logged models by mean AUC over the three train folds."""
    exports = Exports(spark, folder)
    return forecasts.cv_leaderboard(exports.table(FORECASTS), exports.train())


def confusion_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Return two confusion matrices per model, classifying exactly 0.5 as NO and as YES."""
    return metrics.confusion_matrices(_load_test_scores(spark, folder), BY_MODEL)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, plus their averages."""
    count_exprs = metrics.outcome_counts(predicts_yes(col("prob")))
    confusion_df = _load_test_scores(spark, folder).groupBy(*BY_MODEL).agg(*count_exprs)
    return metrics.classification_report(confusion_df, BY_MODEL)


def roc_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's exact ROC curve, without redundant points."""
    return curves.roc_curves(_load_test_scores(spark, folder), BY_MODEL)


def calibration_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's mean predicted probability with the observed YES rate in 20 bins."""
    return curves.calibration_curves(_load_test_scores(spark, folder), BY_MODEL)


def auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each model's AUC with guaranteed bounds, without ranking every score."""
    return estimates.bounded_auc(_load_test_scores(spark, folder), BY_MODEL)


def recalibrated_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Recalibrate each forecast with a per-model isotonic regression fitted on train markets."""
    exports = Exports(spark, folder)
    return recalibrate_forecasts(
        spark, *exports.paths(FORECASTS, MARKETS), exports.output
    )


def _load_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Load forecasts and labels for the eligible test markets, including those with no trades."""
    exports = Exports(spark, folder)
    test_df = filter_test_markets(labelled_markets(exports.markets))
    return forecasts.join_forecasts_to_labels(exports.table(FORECASTS), test_df)
