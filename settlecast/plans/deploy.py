"""Jobs to publish boosted trees for batch and streaming scoring, backtest them and explain them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from settlecast.errors import MalformedInputError
from settlecast.functions.arithmetic import sigmoid
from settlecast.functions.outcomes import is_open
from settlecast.functions.vectors import feature_vector
from settlecast.models.attribution import tree_contributions
from settlecast.models.classical import Boosted
from settlecast.models.datasets import TrainingSet
from settlecast.models.stored import SCORE_DECIMALS, predict_with_trees
from settlecast.models.tree_tables import TreeEnsemble
from settlecast.operators.categories import CategoryRules
from settlecast.operators.markets import (
    filter_train_markets,
    filter_test_markets,
    eligible_markets,
    labelled_markets,
)
from settlecast.operators.metrics import metrics_against_price
from settlecast.operators.replay import point_in_time_features
from settlecast.operators.stacking import with_overall_group
from settlecast.operators.summary import market_features
from settlecast.plans.saved import JobOutput, load_summary
from settlecast.settings import ALL_CATEGORIES, SUMMARY_CUTOFF, SUMMARY_FEATURES
from settlecast.sources import raw
from settlecast.sources.scratch import new_scratch_path
from settlecast.sources.tables import save_table

TREES_TABLE = "model_trees"
PREDICTION_TOLERANCE = 1e-6
BACKTEST_PERCENTS = (50, 60, 70, 80, 90)


def publish_trees(
    spark: SparkSession,
    summary: str,
    output: str,
    learner: Boosted = Boosted(),
    cutoff: str = SUMMARY_CUTOFF,
) -> DataFrame:
    """Fit boosted trees on the unscaled summary features and write ``<output>/model_trees``.

    The table is staged first. It is published only if the reloaded trees reproduce the fitted
    model's probability for every market in the summary, within ``PREDICTION_TOLERANCE``.
    """
    job_output = JobOutput(output)
    features = feature_vector(array(*SUMMARY_FEATURES))
    examples = load_summary(spark, summary).withColumn("features", features)
    model = learner.fit(
        TrainingSet.of(filter_train_markets(examples, cutoff), SUMMARY_FEATURES)
    )
    model.save(spark, job_output.model(learner.name))

    staged_df = save_table(model.tree_table(spark), new_scratch_path(spark))
    staged_prob = sigmoid(TreeEnsemble.from_table(staged_df, SUMMARY_FEATURES).margin())
    is_mismatch = F.abs(staged_prob - col("prob")) > PREDICTION_TOLERANCE
    if n_mismatches := model.score(examples).where(is_mismatch).count():
        raise MalformedInputError(
            f"the exported trees misjudge {n_mismatches} market(s); not published"
        )
    return save_table(staged_df, job_output.path(TREES_TABLE))


def backtest_trees(
    spark: SparkSession,
    markets: str,
    trades: str,
    rules: str,
    trees: str,
    percents: Sequence[int] = BACKTEST_PERCENTS,
    cutoff: str = SUMMARY_CUTOFF,
) -> DataFrame:
    """Backtest published trees against the price at fixed percentages of test market lifetimes."""
    category_rules = CategoryRules(raw.CATEGORY_RULES.read(spark, rules))
    test_df = eligible_markets(
        filter_test_markets(raw.MARKETS.read(spark, markets), cutoff), category_rules
    )
    features_df = point_in_time_features(
        test_df, raw.TRADES.read(spark, trades), percents
    )
    scored_df = predict_with_trees(_load_trees(spark, trees), features_df)
    rounded_df = scored_df.withColumn("prob", F.round("prob", SCORE_DECIMALS))
    group_cols = ["pct", "category"]
    predicts_yes = col("prediction") == 1
    with_overall_df = with_overall_group(rounded_df, "category", ALL_CATEGORIES)
    return metrics_against_price(with_overall_df, group_cols, predicts_yes).select(
        *group_cols,
        *("n", "accuracy", "auc", "baseline_accuracy", "baseline_auc"),
        (col("mean_prob") - col("baseline_mean_prob")).alias("mean_delta"),
    )


def explain_trees(
    spark: SparkSession,
    markets: str,
    trades: str,
    trees: str,
    cutoff: str = SUMMARY_CUTOFF,
) -> DataFrame:
    """Attribute each open market's score to its features, with train markets as background data."""
    markets_df = raw.MARKETS.read(spark, markets)
    trades_df = raw.TRADES.read(spark, trades)
    train_df = market_features(
        labelled_markets(filter_train_markets(markets_df, cutoff)), trades_df
    )
    open_df = market_features(markets_df.where(is_open()), trades_df)
    return tree_contributions(_load_trees(spark, trees), train_df, open_df)


def _load_trees(spark: SparkSession, path: str) -> TreeEnsemble:
    return TreeEnsemble.from_table(raw.MODEL_TREES.read(spark, path), SUMMARY_FEATURES)
