"""Incrementally score both venues' open markets as trades and market polls arrive.

A market's features depend on its close time. A poll can change that time, list a market after its
first trades, settle it or reopen it. The stream therefore maintains three state tables alongside
the output table, all keyed by venue and ticker:

- ``polls``: the latest poll for each market;
- ``totals``: the pre-close trade aggregates for each open market;
- ``history``: every trade, read only for markets that have just opened or changed close time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    isnull,
    lit,
    max_by,
    split,
    struct,
    when,
)

from settlecast.concurrency import run_concurrently
from settlecast.functions.arithmetic import sigmoid
from settlecast.functions.outcomes import implied_probability, is_open
from settlecast.models.attribution import contributions_column, compute_node_values
from settlecast.models.tree_tables import TreeEnsemble
from settlecast.operators.stacking import union_all
from settlecast.operators.summary import (
    LIFETIME_COLUMNS,
    merge_totals,
    pre_close_trades,
    aggregate_trades,
    with_features,
)
from settlecast.operators.updates import poll_sort_key
from settlecast.operators.venues import conform_markets, conform_trades
from settlecast.settings import SUMMARY_FEATURES
from settlecast.sources import raw, schemas
from settlecast.sources.revised import VersionedTable
from settlecast.sources.scratch import cached
from settlecast.sources.storage import child
from settlecast.sources.tables import load_table
from settlecast.streaming.feed import (
    TriggerConfig,
    read_file_stream,
    read_current_rows,
    follow,
)
from settlecast.streaming.lookups import LookupFilter, prepare_static_lookup, tickers_of

MAIN_VENUE = "main"
SECOND_VENUE = "second"

_STATE_COLUMNS = ("status", "open_time", "close_time")
_POLL_COLUMNS = ("fetched_at", "update_id", *_STATE_COLUMNS)
_TRADE_COLUMNS = ("trade_id", "created_time", "yes_price", "count", "taker_side")


def stream_overlay(
    spark: SparkSession,
    markets: str,
    trades: str,
    updates: str,
    second_markets: str,
    fills: str,
    trees: str,
    train: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain open markets' probabilities, price deltas and attributions in ``<output>/overlay``.

    ``trades``, ``updates`` and ``fills`` arrive as files, in any order and arbitrarily late. Fills
    and polls are deduplicated, but trades are not. Feature contributions use the markets in the
    summary table ``train`` as their baseline.
    """
    model = TreeEnsemble.from_table(
        raw.MODEL_TREES.read(spark, trees), SUMMARY_FEATURES
    )
    node_values = compute_node_values(model, load_table(spark, train, schemas.SUMMARY))
    second_venue_markets = conform_markets(
        raw.SECOND_VENUE_MARKETS.read(spark, second_markets)
    )
    main_venue_markets = _prefix_ticker_with_venue(
        MAIN_VENUE, raw.MARKETS.read(spark, markets), _STATE_COLUMNS
    )
    processor = _OverlayBatchProcessor(
        exported_of=prepare_static_lookup(
            main_venue_markets.union(
                _prefix_ticker_with_venue(
                    SECOND_VENUE, second_venue_markets, _STATE_COLUMNS
                )
            ).where(is_open())
        ),
        polls=VersionedTable(spark, child(output, "polls"), in_buckets=True),
        totals=VersionedTable(spark, child(output, "totals"), in_buckets=True),
        history=VersionedTable(
            spark, child(output, "history"), key=(), in_buckets=True
        ),
        published=VersionedTable(
            spark, child(output, "overlay"), key=("venue", "ticker")
        ),
        explained=contributions_column(model, node_values),
    )
    fill_stream = conform_trades(
        read_file_stream(spark, raw.SECOND_VENUE_FILLS, fills, pace)
    )
    trade_stream = _prefix_ticker_with_venue(
        MAIN_VENUE, read_file_stream(spark, raw.TRADES, trades, pace), _TRADE_COLUMNS
    )
    poll_stream = _prefix_ticker_with_venue(
        MAIN_VENUE,
        read_file_stream(spark, raw.MARKET_UPDATES, updates, pace),
        _POLL_COLUMNS,
    )
    all_trades = trade_stream.union(
        _prefix_ticker_with_venue(SECOND_VENUE, fill_stream, _TRADE_COLUMNS)
    )
    follow(
        all_trades.unionByName(poll_stream, allowMissingColumns=True),
        processor.apply,
        output,
        pace,
    )
    return read_current_rows(processor.published, schemas.OVERLAY)


@dataclass(frozen=True)
class _OverlayBatchProcessor:
    """Process micro-batches idempotently by reading state as of the previous batch."""

    exported_of: Callable[[LookupFilter], DataFrame]
    polls: VersionedTable
    totals: VersionedTable
    history: VersionedTable
    published: VersionedTable
    explained: Column

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch of trades and polls, and rescore the affected markets."""
        trades = batch.where(col("trade_id").isNotNull()).select(
            "ticker", *_TRADE_COLUMNS
        )
        with (
            tickers_of(batch) as ticker_filter,
            cached(self._markets(batch, batch_id, ticker_filter)) as markets,
            cached(self._totals(trades, markets, batch_id, ticker_filter)) as totals,
        ):
            new_polls = markets.where("is_new_poll").select("ticker", *_POLL_COLUMNS)
            aggregates = totals.drop("open_time", "close_time")
            scores = self._rescored(totals)
            run_concurrently(
                batch.sparkSession,
                lambda: self.history.upsert(trades, batch_id),
                lambda: self.polls.upsert(new_polls, batch_id),
                lambda: self.totals.upsert(aggregates, batch_id, isnull("trade_count")),
                lambda: self.published.upsert(
                    scores, batch_id, isnull("last_yes_price")
                ),
            )

    def _markets(
        self, batch: DataFrame, batch_id: int, ticker_filter: LookupFilter
    ) -> DataFrame:
        """Return each affected market's latest state, with its previous state in ``before``."""
        tickers = batch.select("ticker").distinct()
        states = self.exported_of(ticker_filter).join(tickers, "ticker", "left_semi")
        if batch_id > 0:
            states = states.unionByName(
                self.polls.read(batch_id - 1, ticker_filter), True
            )
        polls = batch.where(isnull("trade_id")).select("ticker", *_POLL_COLUMNS)
        states = states.unionByName(polls.withColumn("is_new_poll", lit(True)), True)
        # Rows from the static export have null poll columns, so they sort before all polled rows.
        previous_sort_key = when(isnull("is_new_poll"), poll_sort_key())
        latest_states = states.groupBy("ticker").agg(
            max_by(struct(*_POLL_COLUMNS, "is_new_poll"), poll_sort_key()).alias("now"),
            max_by(when(is_open(), struct("close_time")), previous_sort_key).alias(
                "before"
            ),
        )
        return latest_states.select("ticker", "now.*", "before")

    def _totals(
        self,
        trades: DataFrame,
        markets: DataFrame,
        batch_id: int,
        ticker_filter: LookupFilter,
    ) -> DataFrame:
        """Return the lifetime and updated totals of each affected market that is or was open."""
        open_markets = markets.where(is_open())
        partial_totals = [aggregate_trades(pre_close_trades(trades, open_markets))]
        if batch_id > 0:
            same_close_time = col("before").eqNullSafe(struct("close_time"))
            previous_totals = self.totals.read(batch_id - 1, ticker_filter)
            partial_totals.append(
                previous_totals.join(
                    open_markets.where(same_close_time), "ticker", "left_semi"
                )
            )
            with tickers_of(
                markets_to_recompute := open_markets.where(~same_close_time)
            ) as recompute_filter:
                historical_trades = self.history.read(batch_id - 1, recompute_filter)
                partial_totals.append(
                    aggregate_trades(
                        pre_close_trades(historical_trades, markets_to_recompute)
                    )
                )
        lifetimes = markets.where(is_open() | col("before").isNotNull()).select(
            *LIFETIME_COLUMNS
        )
        return lifetimes.join(
            merge_totals(union_all(partial_totals), ["ticker"]), "ticker", "left"
        )

    def _rescored(self, totals: DataFrame) -> DataFrame:
        key_parts = split("ticker", ":", 2)
        prob = sigmoid(element_at("parts", -1))
        output_columns = {
            "venue": key_parts[0],
            "ticker": key_parts[1],
            "model_prob": prob,
            "delta": prob - implied_probability(),
            "contributions": F.slice("parts", 1, len(SUMMARY_FEATURES)),
        }
        contributions_df = with_features(totals).withColumn("parts", self.explained)
        return contributions_df.withColumns(output_columns).select(
            *schemas.OVERLAY.names
        )


def _prefix_ticker_with_venue(
    venue: str, rows: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    return rows.select(concat(lit(f"{venue}:"), "ticker").alias("ticker"), *columns)
