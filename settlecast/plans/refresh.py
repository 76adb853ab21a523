"""Jobs to incrementally refresh the markets table and its summary from polled updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from settlecast.operators.categories import CategoryRules
from settlecast.operators.summary import market_summary
from settlecast.operators.updates import (
    get_market_upserts,
    classify_refresh_actions,
    with_tracking_columns,
)
from settlecast.sources import raw
from settlecast.sources.revised import VersionedTable
from settlecast.sources.scratch import materialize
from settlecast.sources.storage import child


def merge_updates(
    spark: SparkSession, markets: str, updates: str, output: str
) -> DataFrame:
    """Upsert polled market updates into ``<output>/markets``, a stored copy of the export.

    The export is read on the first run only. Updates that are not newer than the stored rows are
    ignored.
    """
    markets_table = _get_or_create_markets_table(spark, markets, output)
    _upsert_markets(markets_table, raw.MARKET_UPDATES.read(spark, updates))
    return markets_table.read()


def refresh_summary(
    spark: SparkSession,
    markets: str,
    trades: str,
    rules: str,
    updates: str,
    output: str,
) -> DataFrame:
    """Upsert updates into ``<output>/markets`` and recompute their tickers in ``<output>/summary``.

    The first run builds the full summary from the export. Each summary revision shares its number
    with the markets revision it reflects, so a restart picks up changes that were merged but not
    yet summarised. Returns the rows after the latest refresh with the action applied to each.
    """
    trades_df = raw.TRADES.read(spark, trades)
    category_rules = CategoryRules(raw.CATEGORY_RULES.read(spark, rules))
    markets_table = _get_or_create_markets_table(spark, markets, output)
    summary_table = VersionedTable(spark, child(output, "summary"))
    if summary_table.latest_revision() is None:
        initial_df = market_summary(markets_table.read(), trades_df, category_rules)
        summary_table.replace(initial_df, markets_table.latest_revision())

    _upsert_markets(markets_table, raw.MARKET_UPDATES.read(spark, updates))
    summary_rev = summary_table.latest_revision()
    markets_rev = markets_table.latest_revision()
    if summary_rev < markets_rev:
        changed_df = markets_table.upserted_since(summary_rev)
        recomputed_df = market_summary(changed_df, trades_df, category_rules)
        upserts_df = changed_df.select("ticker").join(recomputed_df, "ticker", "left")
        summary_table.upsert(upserts_df, markets_rev, delete_where=isnull("label"))

    previous_rev = summary_table.latest_revision(before=markets_rev)
    base_rev = markets_rev if previous_rev is None else previous_rev
    return classify_refresh_actions(
        summary_table.read(base_rev),
        summary_table.read(),
        markets_table.upserted_since(base_rev),
    )


def _get_or_create_markets_table(
    spark: SparkSession, export_path: str, output: str
) -> VersionedTable:
    markets_table = VersionedTable(spark, child(output, "markets"))
    if markets_table.latest_revision() is None:
        markets_table.replace(
            with_tracking_columns(raw.MARKETS.read(spark, export_path)), revision=0
        )
    return markets_table


def _upsert_markets(markets_table: VersionedTable, updates: DataFrame) -> None:
    upserts_df = materialize(get_market_upserts(markets_table.read(), updates))
    if not upserts_df.isEmpty():
        markets_table.upsert(upserts_df, markets_table.latest_revision() + 1)
