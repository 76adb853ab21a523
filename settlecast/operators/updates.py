"""Upsert logic for polled market updates.

Polls are ordered by fetch time, with the update ID as a tiebreaker. Each stored market records
its source poll, so upserts are idempotent and polls can be applied in any order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from settlecast.sources import schemas

INSERTED = "inserted"
REPLACED = "replaced"
DELETED = "deleted"
KEPT = "kept"

TRACKED_COLUMNS = (*schemas.MARKETS.names, "update_id", "fetched_at", "action")


def poll_sort_key() -> Column:
    """Return a sort key that orders polls from oldest to newest."""
    return struct("fetched_at", "update_id")


def with_tracking_columns(markets: DataFrame) -> DataFrame:
    """Add default tracking columns to exported markets for the initial load, before any polls."""
    return markets.withColumns(
        {
            "update_id": lit(None).cast("long"),
            "fetched_at": lit(None).cast("timestamp"),
            "action": lit(KEPT),
        }
    ).select(*TRACKED_COLUMNS)


def get_latest_polls(updates: DataFrame) -> DataFrame:
    """Return the latest poll per ticker. Skewed tickers are pre-aggregated before the shuffle."""
    payload = struct(*updates.drop("ticker").columns)
    latest = updates.groupBy("ticker").agg(
        max_by(payload, poll_sort_key()).alias("poll")
    )
    return latest.select("ticker", "poll.*")


def get_market_upserts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each ticker's latest poll for upsert, unless the target row is at least as recent."""
    current_versions = target.select(
        "ticker", poll_sort_key().alias("held"), col("action").alias("held_action")
    )
    was_exported = col("held_action") != INSERTED
    return (
        get_latest_polls(updates)
        .join(current_versions, "ticker", "left")
        .where(isnull("held.update_id") | (poll_sort_key() > col("held")))
        .withColumn("action", when(was_exported, REPLACED).otherwise(INSERTED))
        .select(*TRACKED_COLUMNS)
    )


def classify_refresh_actions(
    before: DataFrame, after: DataFrame, updated: DataFrame
) -> DataFrame:
    """Label each row with its refresh ``action``; deleted rows retain only their ticker."""
    previous_tickers = before.select("ticker", lit(True).alias("was_there"))
    action = (
        when(isnull("was_there"), INSERTED)
        .when(isnull("is_there"), DELETED)
        .when(col("was_touched"), REPLACED)
        .otherwise(KEPT)
    )
    return (
        previous_tickers.join(
            updated.select("ticker", lit(True).alias("was_touched")), "ticker", "left"
        )
        .join(after.withColumn("is_there", lit(True)), "ticker", "full")
        .select(*after.columns, action.alias("action"))
    )
