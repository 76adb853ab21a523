"""Incrementally update market features and model scores as trades arrive.

The stream uses the same aggregation as the batch summary, so their results always match.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from settlecast.functions.outcomes import is_open
from settlecast.models.stored import tree_deltas
from settlecast.models.tree_tables import TreeEnsemble
from settlecast.operators.summary import (
    LIFETIME_COLUMNS,
    merge_totals,
    pre_close_trades,
    aggregate_trades,
    with_features,
)
from settlecast.settings import SUMMARY_FEATURES
from settlecast.sources import raw
from settlecast.sources.revised import VersionedTable
from settlecast.sources.scratch import cached
from settlecast.sources.storage import child
from settlecast.streaming.feed import (
    TriggerConfig,
    read_file_stream,
    read_current_rows,
    follow,
)
from settlecast.streaming.lookups import prepare_static_lookup, tickers_of


def stream_features(
    spark: SparkSession,
    markets: str,
    trades: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the eight features of every traded market in ``<output>/features``."""

    def select_features(df: DataFrame) -> DataFrame:
        return df.select("ticker", "last_trade_time", *SUMMARY_FEATURES)

    all_markets = raw.MARKETS.read(spark, markets)
    return _run_feature_stream(
        all_markets, trades, select_features, output, "features", pace
    )


def stream_model_deltas(
    spark: SparkSession,
    markets: str,
    trades: str,
    trees: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Rescore open markets as they trade and upsert model-price deltas into ``<output>/deltas``."""
    model = TreeEnsemble.from_table(
        raw.MODEL_TREES.read(spark, trees), SUMMARY_FEATURES
    )
    open_markets = raw.MARKETS.read(spark, markets).where(is_open())
    return _run_feature_stream(
        open_markets, trades, partial(tree_deltas, model), output, "deltas", pace
    )


def _run_feature_stream(
    markets: DataFrame,
    trades: str,
    transform: Callable[[DataFrame], DataFrame],
    output: str,
    table_name: str,
    pace: TriggerConfig,
) -> DataFrame:
    """Apply ``transform`` to each batch's updated features and upsert the result.

    Each batch is joined to its markets separately, so skewed tickers are salted per batch. Its
    totals are merged into ``<output>/totals``. A market whose last trade has a null price is
    deleted from the output table.
    """
    spark = markets.sparkSession
    lifetimes = markets.select(*LIFETIME_COLUMNS)
    totals_table = VersionedTable(spark, child(output, "totals"), in_buckets=True)
    output_table = VersionedTable(spark, child(output, table_name))
    stream = read_file_stream(spark, raw.TRADES, trades, pace)
    lookup_lifetimes = prepare_static_lookup(lifetimes)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with tickers_of(batch) as ticker_filter:
            totals = aggregate_trades(
                pre_close_trades(batch, lookup_lifetimes(ticker_filter)),
                by=LIFETIME_COLUMNS,
            )
            if batch_id > 0:
                previous_totals = totals_table.read(batch_id - 1, ticker_filter)
                totals = merge_totals(
                    totals.unionByName(previous_totals), LIFETIME_COLUMNS
                )
            with cached(totals) as updated_totals:
                totals_table.upsert(updated_totals, batch_id)
                output_df = transform(with_features(updated_totals))
                output_table.upsert(
                    output_df, batch_id, delete_where=isnull("last_yes_price")
                )

    follow(stream.drop("no_price"), upsert_batch, output, pace, stateful=False)
    streaming_totals = aggregate_trades(
        stream.join(lifetimes, "ticker"), by=LIFETIME_COLUMNS
    )
    return read_current_rows(
        output_table, transform(with_features(streaming_totals)).schema
    )
