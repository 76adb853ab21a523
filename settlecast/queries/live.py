"""Queries that run the streaming jobs over all available files and return the final tables."""

from pyspark.sql import DataFrame, SparkSession

from settlecast.queries.exports import Exports
from settlecast.sources.raw import (
    FORECASTS,
    MARKET_UPDATES,
    MARKETS,
    MODEL_TREES,
    SECOND_VENUE_FILLS,
    SECOND_VENUE_MARKETS,
    TRADES,
)
from settlecast.streaming.archive import stream_trade_archive
from settlecast.streaming.features import stream_features, stream_model_deltas
from settlecast.streaming.overlay import stream_overlay
from settlecast.streaming.scoreboard import stream_scoreboard
from settlecast.streaming.trajectories import stream_trajectories


def live_market_features(spark: SparkSession, folder: str) -> DataFrame:
    """Update the eight features of each traded market from the trade stream."""
    data = Exports(spark, folder)
    return stream_features(spark, *data.paths(MARKETS, TRADES), data.output)


def live_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Update each open market's partial trajectory from the trade stream."""
    data = Exports(spark, folder)
    return stream_trajectories(spark, *data.paths(MARKETS, TRADES), data.output)


def live_model_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Update the delta between the exported tree model's score and each open market's price."""
    data = Exports(spark, folder)
    return stream_model_deltas(
        spark, *data.paths(MARKETS, TRADES, MODEL_TREES), data.output
    )


def live_overlay_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Update tree model scores for both venues' open markets from trades and polled updates."""
    data = Exports(spark, folder)
    main_venue_paths = data.paths(MARKETS, TRADES, MARKET_UPDATES)
    second_venue_paths = data.paths(SECOND_VENUE_MARKETS, SECOND_VENUE_FILLS)
    model_paths = data.path(MODEL_TREES), data.save(data.train(), "train")
    return stream_overlay(
        spark, *main_venue_paths, *second_venue_paths, *model_paths, data.output
    )


def live_trade_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the trade stream and return daily counts of trades, markets and contracts."""
    data = Exports(spark, folder)
    return stream_trade_archive(spark, data.path(TRADES), data.output)


def live_settlement_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Update each logged model's accuracy from the stream of settlements and corrections."""
    data = Exports(spark, folder)
    return stream_scoreboard(spark, *data.paths(MARKET_UPDATES, FORECASTS), data.output)
