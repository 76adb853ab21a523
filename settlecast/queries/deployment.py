"""Queries that cover model deployment, from training to scoring unseen markets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from settlecast.concurrency import run_concurrently
from settlecast.models.classical import Boosted, Logistic
from settlecast.operators.audits import with_trajectory_splits
from settlecast.operators.stacking import union_with_key
from settlecast.operators.trajectory import market_trajectory
from settlecast.plans import deploy, score, train
from settlecast.plans.saved import save_sides
from settlecast.queries.exports import Exports
from settlecast.settings import TEST, TRAIN, TRAJECTORY_CUTOFF
from settlecast.sources.raw import CATEGORY_RULES, MARKETS, MODEL_TREES, TRADES
from settlecast.sources.scratch import materialize
from settlecast.streaming.features import stream_model_deltas


def rescored_markets(
    spark: SparkSession, folder: str, cutoff: str = TRAJECTORY_CUTOFF
) -> DataFrame:
    """Train and save models on markets before ``cutoff``, then score those on or after it."""
    exports = Exports(spark, folder)
    output = exports.output

    def train_and_score_summary() -> DataFrame:
        train_path, test_path = save_sides(
            materialize(exports.summary()), output, cutoff
        )
        model_dir, scores_path = map(
            exports.output_path, ("summary_scorer", "summary_scores")
        )
        train.train_summary_scorer(spark, train_path, model_dir)
        return score.score_summary(
            spark, test_path, model_dir, Logistic.name, scores_path
        )

    def train_and_score_trajectory() -> DataFrame:
        split_df = with_trajectory_splits(exports.eligible(), cutoff)
        train_df, test_df = (
            market_trajectory(
                split_df.where(col("prefix_split") == split), exports.trades
            )
            for split in (TRAIN, TEST)
        )
        model_dir, scores_path = map(
            exports.output_path, ("trajectory_scorer", "trajectory_scores")
        )
        train.train_logistic(spark, train_df, model_dir, cutoff=cutoff)
        test_path = exports.save(test_df, "later_trajectory")
        return score.score_prefixes(
            spark, test_path, model_dir, Logistic.name, scores_path
        )

    scored_dfs = run_concurrently(
        spark, train_and_score_summary, train_and_score_trajectory
    )
    return union_with_key(dict(zip(("summary", "trajectory"), scored_dfs)), "source")


def deployable_trees(
    spark: SparkSession, folder: str, learner: Boosted = Boosted()
) -> DataFrame:
    """Train and publish boosted trees, score the open markets, and return the tree nodes."""
    exports = Exports(spark, folder)
    trees_df = deploy.publish_trees(
        spark, exports.save(exports.summary(), "summary"), exports.output, learner
    )
    trees_path, live_path = map(exports.output_path, (deploy.TREES_TABLE, "live"))
    stream_model_deltas(spark, *exports.paths(MARKETS, TRADES), trees_path, live_path)
    nodes_df = trees_df.select("tree_id", posexplode("nodes").alias("position", "node"))
    return nodes_df.select("tree_id", "position", "node.*")


def point_in_time_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the exported trees against the price at points when markets were still trading."""
    paths = Exports(spark, folder).paths(MARKETS, TRADES, CATEGORY_RULES, MODEL_TREES)
    return deploy.backtest_trees(spark, *paths)


def tree_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's contribution to the exported trees' score for every open market."""
    return deploy.explain_trees(
        spark, *Exports(spark, folder).paths(MARKETS, TRADES, MODEL_TREES)
    )
