"""Approximate aggregations with known error, for tables too large to sort or count exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    log,
    percentile_approx,
    rint,
    try_divide,
    when,
    xxhash64,
)

from settlecast.functions.clock import utc_month
from settlecast.operators.categories import CategoryRules, market_categories
from settlecast.operators.metrics import aggregate_with_auc
from settlecast.operators.ordering import assign_range_slices
from settlecast.operators.profiles import QUARTILES, feature_values
from settlecast.operators.stacking import with_overall_group
from settlecast.settings import SUMMARY_FEATURES
from settlecast.sources.scratch import materialize

# The relative rank error of a quartile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2^14 registers give a relative standard error of 0.8 percent.
SKETCH_LOG_REGISTERS = 14

MAX_AUC_SPREAD = 0.002
ALL_MONTHS = "all"

_BINS_PER_LOG_ODDS = 256
_ODDS_FLOOR = 1e-18


def approximate_quartiles(
    df: DataFrame, by: Sequence[str], features: Sequence[str] = SUMMARY_FEATURES
) -> DataFrame:
    """Compute each feature's approximate quartiles and exact count, min and max in one pass."""
    quartiles = percentile_approx("value", list(QUARTILES.values()), QUANTILE_ACCURACY)
    return (
        feature_values(df, features, keep=by)
        .groupBy(*by, "feature")
        .agg(
            count("*").alias("n"),
            F.min("value").alias("min_value"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max("value").alias("max_value"),
        )
    )


def bounded_auc(
    scored: DataFrame, by: Sequence[str], max_spread: float = MAX_AUC_SPREAD
) -> DataFrame:
    """Estimate AUC per group from a histogram, with guaranteed bounds at most ``max_spread`` apart.

    Probabilities are grouped into about 20,000 log-odds bins. Pair order is unknown only within
    bins containing unequal scores; the lower bound treats those pairs as discordant and the upper
    bound as concordant. Groups whose bounds are too wide are recomputed exactly.
    """
    prob = col("prob")
    log_odds = log(prob + _ODDS_FLOOR) - log(1 - prob + _ODDS_FLOOR)
    binned = materialize(
        _compute_binned_auc(scored, by, floor(log_odds * _BINS_PER_LOG_ODDS))
    )
    exceeds_max_spread = (col("auc_high") - col("auc_low") > max_spread).eqNullSafe(
        True
    )
    groups_to_recompute = binned.where(exceeds_max_spread).select(*by)
    if groups_to_recompute.isEmpty():
        return binned
    exact = _compute_binned_auc(
        scored.join(groups_to_recompute, list(by), "left_semi"), by, prob
    )
    return binned.where(~exceeds_max_spread).unionByName(exact)


def traded_markets(
    markets: DataFrame, trades: DataFrame, rules: CategoryRules
) -> DataFrame:
    """Count trades and estimate distinct traded markets per category, by month and overall.

    Trades are pre-aggregated by ticker and month so that hot tickers do not skew the join.
    """
    monthly_counts = (
        trades.where(col("created_time").isNotNull())
        .groupBy("ticker", utc_month("created_time").alias("trade_month"))
        .count()
        .join(market_categories(markets, rules), "ticker")
    )
    sketch = hll_sketch_agg(xxhash64("ticker"), SKETCH_LOG_REGISTERS)
    return (
        with_overall_group(monthly_counts, "trade_month", ALL_MONTHS)
        .groupBy("category", "trade_month")
        .agg(
            F.sum("count").alias("n_trade_rows"),
            hll_sketch_estimate(sketch).alias("n_markets"),
        )
    )


def _compute_binned_auc(
    scored: DataFrame, by: Sequence[str], score_bin: Column
) -> DataFrame:
    n_yes = count_if(col("label") == 1)
    n_no = count_if(col("label") == 0)
    ambiguous_pairs = when(F.min("prob") < F.max("prob"), n_yes.cast("double") * n_no)
    bins = scored.groupBy(*by, score_bin.alias("bin")).agg(
        n_yes.alias("n_yes"), n_no.alias("n_no"), ambiguous_pairs.alias("undecided")
    )
    sliced = assign_range_slices(bins.withColumnRenamed("bin", "prob"), by, ["prob"])
    n_pairs = col("n_yes").cast("double") * col("n_no")
    auc = col("auc")
    # Counting in half pairs keeps the bounds exact where they coincide with the true AUC.
    half_pairs = rint(2 * auc * n_pairs)
    return aggregate_with_auc(sliced, by, ["undecided"]).select(
        *by,
        "n_yes",
        "n_no",
        auc,
        try_divide(half_pairs - col("undecided"), 2 * n_pairs).alias("auc_low"),
        try_divide(half_pairs + col("undecided"), 2 * n_pairs).alias("auc_high"),
    )
