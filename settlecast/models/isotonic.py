"""Isotonic calibration: map each model's probabilities monotonically to observed YES rates.

The pool adjacent violators algorithm (PAVA) merges adjacent probabilities until YES rates strictly
increase, giving the least-squares monotonic fit. Merge order does not matter, so each range slice
is pooled independently and adjacent slices are then merged hierarchically. ``n`` labels produce
at most about ``n ** (2 / 3)`` pools, and typically about ``n ** (1 / 3)``.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lead,
    least,
    lit,
    pmod,
    sequence,
)

from settlecast.functions.arithmetic import integer_divide
from settlecast.models import passes
from settlecast.operators.ordering import assign_range_slices
from settlecast.operators.skew import fits_broadcast
from settlecast.session import get_shuffle_partitions
from settlecast.sources.tables import load_table, save_table

# Bin the range join so that a forecast is compared only with the segments overlapping its bin.
N_BINS = 1024
N_SALTS = 16

_POOLS_SCHEMA = (
    "model string, slice_no int, low double, high double, n long, n_yes long"
)


@dataclass(frozen=True)
class IsotonicMaps:
    """Breakpoints of each model's calibration curve, as ``(model, prob, calibrated_prob)`` rows."""

    corners: DataFrame

    @classmethod
    def fit(cls, scored_df: DataFrame) -> "IsotonicMaps":
        """Fit on ``(model, prob, label)`` rows, using each distinct probability without binning."""
        n_yes = F.sum("label").alias("n_yes")
        prob = col("prob")
        counts = scored_df.groupBy("model", "prob").agg(count("*").alias("n"), n_yes)
        pools = assign_range_slices(counts, ["model"], ["prob"]).withColumns(
            {"low": prob, "high": prob}
        )
        pools = _pool_slices(pools)
        n_slices = get_shuffle_partitions(scored_df.sparkSession)
        while n_slices > 1:
            merged_slice_no = integer_divide(col("slice_no"), passes.MERGE_FAN_IN)
            pools = _pool_slices(pools.withColumn("slice_no", merged_slice_no))
            n_slices = math.ceil(n_slices / passes.MERGE_FAN_IN)
        endpoints = array_distinct(array("low", "high"))
        yes_rate = col("n_yes") / col("n")
        breakpoints = pools.select("model", explode(endpoints), yes_rate)
        return cls(breakpoints.toDF("model", "prob", "calibrated_prob"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsotonicMaps":
        """Load calibration mappings written by ``save``."""
        return cls(load_table(spark, path))

    def save(self, path: str) -> None:
        """Overwrite the breakpoint table at ``path``."""
        save_table(self.corners, path)

    def apply(self, forecasts: DataFrame) -> DataFrame:
        """Add ``calibrated_prob`` to rows with ``model``, ``ticker`` and a ``prob`` in [0, 1].

        Interpolates linearly between breakpoints and clamps outside them. Unknown models get null.
        """
        segments, join_keys = self._stretches(), ["model", "_cell"]
        df = forecasts.withColumn("_cell", _probability_bin(col("prob")))
        if fits_broadcast(segments):
            segments = broadcast(segments)
        else:
            # Salt the join to mitigate skew: a constant model puts all its forecasts in one bin.
            df = df.withColumn("_salt", pmod(F.hash("ticker"), N_SALTS))
            segments = segments.withColumn("_salt", explode(lit(list(range(N_SALTS)))))
            segments, join_keys = segments.hint("merge"), [*join_keys, "_salt"]
        prob = df["prob"]
        low = segments["_low"]
        high = segments["_high"]
        start, end = segments["_start"], segments["_end"]
        value = least(start + (end - start) * ((prob - low) / (high - low)), end)
        join_cond = [
            *(df[key] == segments[key] for key in join_keys),
            low <= prob,
            prob < high,
        ]
        input_cols = [df[name] for name in forecasts.columns]
        return df.join(segments, join_cond, "left").select(
            *input_cols, value.alias("calibrated_prob")
        )

    def _stretches(self) -> DataFrame:
        """Return the segments between breakpoints, plus flat ones at both ends, exploded by bin."""
        window = Window.partitionBy("model").orderBy("prob")
        prob = col("prob")
        value = col("calibrated_prob")
        next_value = coalesce(lead(value).over(window), value)
        segment_cols = lead(prob, 1, math.inf).over(window), value, next_value
        leading_cols = lit(0.0), F.min(prob), F.min(value), F.min(value)
        leading_segments = self.corners.groupBy("model").agg(*leading_cols)
        segments = self.corners.select("model", prob, *segment_cols).union(
            leading_segments
        )
        bins = explode(
            sequence(
                _probability_bin(col("_low")),
                _probability_bin(least("_high", lit(1.0))),
            )
        )
        return segments.toDF("model", "_low", "_high", "_start", "_end").withColumn(
            "_cell", bins
        )


def _probability_bin(prob: Column) -> Column:
    return floor(prob * N_BINS)


def _pool_slices(pools: DataFrame) -> DataFrame:
    return passes.map_groups(
        pools, ["model", "slice_no"], _pool_adjacent_violators, _POOLS_SCHEMA
    )


def _pool_adjacent_violators(table: pa.Table) -> passes.Columns:
    table = table.sort_by("low")
    cum_n, cum_yes = (
        np.r_[0, table[name].to_numpy().cumsum()] for name in ("n", "n_yes")
    )
    edges = np.arange(len(table) + 1)
    while True:
        n = np.diff(cum_n[edges])
        n_yes = np.diff(cum_yes[edges])
        is_increasing = np.diff(n_yes / n) > 0
        if is_increasing.all():
            start_cols = {
                name: table[name].take(edges[:-1])
                for name in ("model", "slice_no", "low")
            }
            return start_cols | {
                "high": table["high"].take(edges[1:] - 1),
                "n": n,
                "n_yes": n_yes,
            }
        edges = edges[np.r_[True, is_increasing, True]]
