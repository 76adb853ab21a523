"""Point-in-time features at fixed percentages of each market's lifetime."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from settlecast.errors import InvalidSettingError
from settlecast.functions.arithmetic import integer_divide
from settlecast.functions.clock import micros_between
from settlecast.operators.summary import (
    merge_totals,
    pre_close_trades,
    aggregate_trades,
    with_features,
)


def point_in_time_features(
    markets: DataFrame, trades: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute summary features from the trades before each ``pct`` cutoff of a market's lifetime.

    A row is returned only if the last trade before the cutoff has a price. Markets without a
    positive duration are excluded. Trades are scanned once: each is aggregated into the earliest
    cutoff that includes it, and only the partial aggregates are propagated to later cutoffs.
    """
    cutoffs = sorted(set(percents))
    if not cutoffs or cutoffs[0] < 0 or cutoffs[-1] > 100:
        raise InvalidSettingError(
            f"moments are percentages of a lifetime, not {percents}"
        )
    valid_markets = markets.where(col("close_time") > col("open_time"))
    elapsed = micros_between("open_time", "created_time")
    first_cutoff = coalesce(
        *(when(elapsed < _lifetime_offset_micros(pct), pct) for pct in cutoffs)
    )
    binned_trades = (
        pre_close_trades(trades, valid_markets)
        .withColumn("since", first_cutoff)
        .dropna(subset="since")
    )
    applicable_cutoffs = explode(
        F.filter(lit(cutoffs), lambda pct: pct >= col("since"))
    )
    partial_totals = aggregate_trades(binned_trades, by=["ticker", "since"]).withColumn(
        "pct", applicable_cutoffs
    )
    totals = merge_totals(partial_totals.repartition("ticker"), ["ticker", "pct"])
    features = with_features(totals.join(valid_markets.hint("merge"), "ticker"))
    return features.where(col("last_yes_price").isNotNull())


def _lifetime_offset_micros(pct: int) -> Column:
    """Return ``pct`` percent of the lifetime in microseconds, rounded down, avoiding overflow."""
    lifetime = micros_between("open_time", "close_time")
    return integer_divide(lifetime, 100) * pct + integer_divide(
        lifetime % 100 * pct, 100
    )
