"""Tests for model publishing, live scoring, point-in-time backtests and feature contributions."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, floor, unix_micros
from settlecast.functions.outcomes import is_open
from settlecast.functions.vectors import feature_vector
from settlecast.models.classical import Boosted
from settlecast.operators.replay import point_in_time_features
from settlecast.operators.summary import market_features
from settlecast.plans import deploy, score
from settlecast.queries import deployment
from settlecast.queries.exports import Exports
from settlecast.settings import SUMMARY_FEATURES
from settlecast.sources import raw, schemas
from settlecast.streaming.features import stream_model_deltas
from tests.support import (
    assert_same_rows,
    time_at,
    market,
    make_trade,
    write_raw_tables,
)

BOOSTED = Boosted(learning_rate=0.2, n_trees=4, max_depth=4)


def split(feature, threshold, below, above, missing):
    return dict(
        zip(schemas.TREE_NODE.names, (feature, threshold, below, above, missing))
    )


def leaves(*values):
    return [{"leaf": value} for value in values]


def test_streaming_scores_from_published_trees_match_fitted_model(
    spark, awkward, tmp_path
):
    exports = Exports(spark, awkward)
    deploy.publish_trees(
        spark, exports.save(exports.summary(), "summary"), tmp_path, BOOSTED
    )
    input_paths = *exports.paths(raw.MARKETS, raw.TRADES), tmp_path / deploy.TREES_TABLE
    deltas = stream_model_deltas(spark, *input_paths, tmp_path / "live")

    open_markets = market_features(exports.markets.where(is_open()), exports.trades)
    examples = open_markets.withColumn(
        "features", feature_vector(array(*SUMMARY_FEATURES))
    )
    batch_scores = BOOSTED.load(spark, tmp_path / "models" / "boosted_trees").score(
        examples
    )
    assert deltas.select("model_prob").distinct().count() > 1
    stream_scores = deltas.select("ticker", col("model_prob").alias("prob"))
    assert_same_rows(stream_scores, batch_scores.select("ticker", "prob"))


def test_published_child_nodes_are_ordered_after_their_parent(spark, small):
    nodes = deployment.deployable_trees(spark, small, BOOSTED).toPandas()
    assert set(nodes["tree_id"]) == set(range(BOOSTED.n_trees))
    assert (nodes["feature"].isna() == nodes["leaf"].notna()).all()
    splits = nodes.dropna(subset="feature")
    assert splits.eval(
        "position < below < above and (missing == below or missing == above)"
    ).all()


@pytest.mark.parametrize("pct", [50, 90])
def test_point_in_time_features_use_only_trades_before_cutoff(spark, awkward, pct):
    exports = Exports(spark, awkward)
    open_us, close_us = (
        unix_micros(f"{event}_time").cast("decimal(30)") for event in ("open", "close")
    )
    valid_markets = exports.markets.where(close_us > open_us)
    cutoff = floor(open_us + (close_us - open_us) * pct / 100)
    cutoffs = valid_markets.select("ticker", cutoff.alias("moment"))
    prior_trades = exports.trades.join(cutoffs, "ticker").where(
        "unix_micros(created_time) < moment"
    )
    expected = market_features(valid_markets, prior_trades)
    actual = point_in_time_features(
        exports.markets, exports.trades, (50, 70, 90)
    ).where(col("pct") == pct)
    assert_same_rows(actual.select(*expected.columns), expected)


def test_backtest_excludes_trades_at_or_after_cutoff(spark, tmp_path):
    def at_hour(hours):
        return time_at(days=400) + timedelta(hours=hours)

    times = {"open_time": at_hour(0), "close_time": at_hour(10)}
    nodes = [split("last_yes_price", 30, 1, 2, 1), *leaves(0, math.log(3))]
    exports_dir = write_raw_tables(
        tmp_path,
        markets=[
            market("yes", **times),
            market("no", result="no", **times),
            market("train"),
        ],
        trades=[
            make_trade("1", "yes", at_hour(1), 20),
            make_trade("2", "yes", at_hour(7), 80),
            make_trade("3", "no", at_hour(5), 40),
            make_trade("4", "no", at_hour(8.5), None),
            make_trade("5", "train", time_at(hours=1), 99),
        ],
        model_trees=[{"tree_id": 0, "nodes": nodes}],
    )
    overall = deployment.point_in_time_backtest(spark, exports_dir).where(
        "category = '(all)'"
    )
    assert sorted(overall.drop("category").collect()) == [
        pytest.approx(row)
        for row in [
            (50, 1, 0.0, None, 0.0, None, 0.3),
            (60, 2, 0.0, 0.0, 0.5, 0.0, 0.325),
            (70, 2, 0.0, 0.0, 0.5, 0.0, 0.325),
            (80, 2, 0.5, 0.5, 1.0, 1.0, 0.15),
            (90, 1, 1.0, None, 1.0, None, -0.05),
        ]
    ]


def test_contributions_equal_mean_leaf_value_changes_along_decision_path(
    spark, tmp_path
):
    # Training markets reach leaf values 1, 1 and 4 via node 1, so it and the root both have mean 2.
    # None of them reaches node 2, so its value falls back to (10 + 20) / 2.
    nodes = [
        split("last_yes_price", 50, 1, 2, 1),
        split("total_volume", 5, 3, 4, 3),
        split("price_slope", 0, 5, 6, 6),
        *leaves(1, 4, 10, 20),
    ]
    trade_args = {
        "a": (10, 1),
        "b": (10, 1),
        "c": (10, 9),
        "cheap": (10, 9),
        "dear": (90, 1),
    }
    open_markets = market("cheap", status="open"), market(
        "dear", status="open", open_time=None
    )
    exports_dir = write_raw_tables(
        tmp_path,
        markets=[*map(market, "abc"), *open_markets],
        trades=[
            make_trade(ticker, ticker, time_at(hours=1), *args)
            for ticker, args in trade_args.items()
        ],
        model_trees=[
            {"tree_id": 0, "nodes": nodes},
            {"tree_id": 1, "nodes": leaves(0.5)},
        ],
    )
    rows = deployment.tree_contributions(spark, exports_dir).collect()
    assert len(rows) == 2 * len(SUMMARY_FEATURES)
    assert sorted(row for row in rows if row.contribution) == [
        ("cheap", "total_volume", 9.0, 2.0, 2.5, 4.5),
        ("dear", "last_yes_price", 90.0, 13.0, 2.5, 20.5),
        ("dear", "price_slope", None, 5.0, 2.5, 20.5),
    ]
