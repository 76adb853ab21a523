"""Evaluation of forecast probabilities logged by earlier models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rank, row_number

from settlecast.operators.folds import mean_fold_metrics, stratified_folds
from settlecast.operators.metrics import (
    metrics_against_price,
    price_metrics,
    score_metrics,
)
from settlecast.operators.ordering import global_window
from settlecast.settings import BASELINE

BY_MODEL = ("model",)

# Mean AUCs that agree to this many decimals share a rank.
RANK_DECIMALS = 9


def join_forecasts_to_labels(forecasts: DataFrame, markets: DataFrame) -> DataFrame:
    """Join forecasts with a probability in [0, 1] to the labelled markets on ``ticker``."""
    return forecasts.where(col("prob").between(0.0, 1.0)).join(markets, "ticker")


def model_comparison(forecasts: DataFrame, test: DataFrame) -> DataFrame:
    """Evaluate each model on the test markets it covers, listing the baseline at position 0."""
    baseline = price_metrics(test).withColumns(
        {"position": lit(0), "model": lit(BASELINE)}
    )
    models = score_metrics(
        join_forecasts_to_labels(forecasts, test), BY_MODEL
    ).withColumn("position", row_number().over(global_window("model")))
    comparison = baseline.unionByName(models)
    return comparison.select("position", "model", "n", "accuracy", "auc").orderBy(
        "position"
    )


def category_model_metrics(forecasts: DataFrame, test: DataFrame) -> DataFrame:
    """Compare each model with the last-price baseline per category, on the same markets."""
    by = ["model", "category"]
    return (
        metrics_against_price(join_forecasts_to_labels(forecasts, test), by)
        .select(
            *by, "n", "yes_rate", "accuracy", "auc", "baseline_accuracy", "baseline_auc"
        )
        .orderBy(*by)
    )


def cv_leaderboard(forecasts: DataFrame, train: DataFrame) -> DataFrame:
    """Rank the models by their mean AUC over the stratified folds of the train markets."""
    folds = stratified_folds(train.select("ticker", "label", "close_time"))
    rank_window = global_window(F.round("mean_auc", RANK_DECIMALS).desc())
    return mean_fold_metrics(
        join_forecasts_to_labels(forecasts, folds), BY_MODEL
    ).select(
        "model",
        "n_folds",
        "mean_auc",
        "std_auc",
        "mean_precision",
        "mean_recall",
        rank().over(rank_window).alias("auc_rank"),
    )
