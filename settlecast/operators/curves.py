"""Aggregations for ROC, calibration and price charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from settlecast.functions.arithmetic import right_closed_bin
from settlecast.functions.outcomes import PAYOUT_CENTS, implied_probability, price_bin
from settlecast.operators.ordering import OrderedGroups

CALIBRATION_BINS = 20


def roc_curves(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC curve for each group with both labels, indexed from the origin.

    Every distinct probability is a threshold. A threshold with the same label counts as the next
    lower one gives a collinear point and is dropped, unless it is the highest.
    """
    counts = scored.groupBy(*by, col("prob").alias("threshold")).agg(
        count_if(col("label") == 1).alias("n_yes"),
        count_if(col("label") == 0).alias("n_no"),
    )
    n_yes, n_no = col("n_yes"), col("n_no")
    step = struct(n_yes, n_no)
    is_highest = col("yes_so_far") + col("no_so_far") == n_yes + n_no
    points = (
        OrderedGroups.of(
            counts.withColumn("descent", -col("threshold")), by, ["descent"]
        )
        .with_next("next_step", step, position="descent")
        .with_running_totals({"yes": n_yes, "no": n_no})
        .where((col("yes_total") > 0) & (col("no_total") > 0))
        .where(is_highest | ~step.eqNullSafe(col("next_step")))
        .with_running_totals({"points": lit(1)})
        .rows
    )
    point = struct(
        col("points_so_far").alias("point_idx"),
        "threshold",
        (col("no_so_far") / col("no_total")).alias("fpr"),
        (col("yes_so_far") / col("yes_total")).alias("tpr"),
    )
    origin = expr(
        "struct(0L AS point_idx, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    )
    return points.select(
        *by, inline(when(is_highest, array(origin, point)).otherwise(array(point)))
    )


def calibration_curves(
    scored: DataFrame, by: Sequence[str] = (), n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute mean probability and YES rate in equal-width, right-closed bins from 0 to 1."""
    prob = col("prob")
    return (
        scored.where(prob.between(0.0, 1.0))
        .groupBy(*by, right_closed_bin(prob * n_bins).alias("bin"))
        .agg(
            count("*").alias("n"),
            avg(prob).alias("mean_prob"),
            avg("label").alias("yes_rate"),
        )
    )


def price_calibration(summary: DataFrame) -> DataFrame:
    """Compute the calibration curve for the last price's implied probability."""
    return calibration_curves(summary.withColumn("prob", implied_probability()))


def yes_rate_by_price(summary: DataFrame, bin_width: int = 5) -> DataFrame:
    """Compute the YES rate for each non-empty last-price bin."""
    return (
        summary.groupBy(price_bin(col("last_yes_price"), bin_width).alias("price_bin"))
        .agg(
            count("*").alias("n_markets"),
            avg("label").alias("yes_rate"),
            avg(implied_probability()).alias("mean_prob"),
        )
        .where(col("price_bin").isNotNull())
    )


def last_price_histogram(summary: DataFrame, bin_width: int = 10) -> DataFrame:
    """Return the count and share of markets per last-price bucket, including empty buckets."""
    bucket = col("bucket")
    buckets = [
        struct(
            lit(index).alias("bucket"),
            lit(f"{low}-{min(low + bin_width, PAYOUT_CENTS)}").alias("bucket_label"),
            count_if(bucket == index).alias("n_markets"),
        )
        for index, low in enumerate(range(0, PAYOUT_CENTS, bin_width))
    ]
    return (
        summary.select(price_bin(col("last_yes_price"), bin_width).alias("bucket"))
        .agg(array(*buckets).alias("buckets"), count(bucket).alias("n_bucketed"))
        .select(inline("buckets"), "n_bucketed")
        .withColumn("share", try_divide("n_markets", "n_bucketed"))
        .drop("n_bucketed")
    )
