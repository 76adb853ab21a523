"""Running totals over groups too large for one task.

A window partitioned by a low-cardinality key such as model, label or feature would sort each group
in a single task. Instead, rows are range-partitioned into balanced *slices*. Windows run within
each slice, and one summary row per slice provides the offsets across slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lead,
    lit,
    min_by,
    spark_partition_id,
    struct,
)

from settlecast.sources.scratch import materialize


def assign_range_slices(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` and add ``slice_no``, non-decreasing in ``order`` within each group.

    Each action resamples the range boundaries, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*by, *order).withColumn(
        "slice_no", spark_partition_id()
    )


def global_window(*order: Column | str) -> WindowSpec:
    """Return an unpartitioned window for ranking small results: models, candidates or a top-k."""
    return Window.orderBy(*order)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``by``, uniquely ordered by ``order`` and range-partitioned into slices."""

    sliced: DataFrame
    by: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Range-partition ``df`` into slices and checkpoint it to keep the boundaries stable."""
        partitioned = assign_range_slices(df, by, order)
        sliced = partitioned.withColumn("_slice", struct(*by, "slice_no")).drop(
            "slice_no"
        )
        return cls(materialize(sliced), by, order)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal slice key."""
        return self.sliced.drop("_slice")

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``, preserving their order."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_running_totals(self, measures: Mapping[str, Column]) -> "OrderedGroups":
        """Add each measure's running total ``<name>_so_far`` and group total ``<name>_total``."""
        per_slice = self.sliced.groupBy("_slice").agg(
            *[F.sum(expr).alias(name) for name, expr in measures.items()]
        )
        prior_window = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        group_window = prior_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offsets = per_slice.select(
            "_slice",
            struct(
                *[F.sum(name).over(prior_window).alias(name) for name in measures]
            ).alias("_before"),
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_totals = {
            f"{name}_so_far": F.sum(expr).over(running_window)
            + coalesce(f"_before.{name}", lit(0))
            for name, expr in measures.items()
        }
        joined = self.sliced.join(offsets, "_slice")
        return replace(self, sliced=joined.withColumns(running_totals).drop("_before"))

    def with_next(self, name: str, value: Column, position: str) -> "OrderedGroups":
        """Add the next row's non-null ``value`` as ``name``; null on a group's last row.

        ``position`` is any column that increases with the sort order.
        """
        first_values = self.sliced.groupBy("_slice").agg(
            min_by(value, position).alias("_head")
        )
        next_slice_values = first_values.select(
            "_slice", lead("_head").over(self._across_slices()).alias("_next_head")
        )
        next_value = coalesce(lead(value).over(self._within_slice()), "_next_head")
        joined = self.sliced.join(next_slice_values, "_slice")
        return replace(
            self, sliced=joined.withColumn(name, next_value).drop("_next_head")
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice").orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        group_cols = [f"_slice.{name}" for name in self.by]
        return Window.partitionBy(*group_cols).orderBy("_slice.slice_no")
