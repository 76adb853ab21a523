"""Access to a folder of raw exports and the tables that queries derive from it."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from settlecast.operators.categories import CategoryRules
from settlecast.operators.markets import (
    filter_train_markets,
    filter_test_markets,
    eligible_markets,
    with_split,
)
from settlecast.operators.paths import paths_from_trades
from settlecast.operators.summary import market_summary
from settlecast.operators.trajectory import market_trajectory
from settlecast.operators.venues import second_venue_summary
from settlecast.plans.saved import save_sides
from settlecast.sources import raw
from settlecast.sources.scratch import materialize, new_scratch_path
from settlecast.sources.storage import child
from settlecast.sources.tables import save_table


class Exports:
    """The raw exports in ``folder`` and their derived tables, scoped to a single query."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, export: raw.RawTable) -> str:
        """Return the path to an export."""
        return child(self.folder, f"{export.name}.parquet")

    def paths(self, *exports: raw.RawTable) -> list[str]:
        """Return the paths to the given exports."""
        return [self.path(export) for export in exports]

    def table(self, export: raw.RawTable) -> DataFrame:
        """Read an export and validate its schema."""
        return export.read(self.spark, self.path(export))

    @cached_property
    def output(self) -> str:
        """A new scratch folder for the output of this query's jobs."""
        return new_scratch_path(self.spark)

    def output_path(self, name: str) -> str:
        """Return the path for the table ``name`` in this query's output folder."""
        return child(self.output, name)

    @cached_property
    def markets(self) -> DataFrame:
        """The main venue's markets."""
        return self.table(raw.MARKETS)

    @cached_property
    def trades(self) -> DataFrame:
        """The main venue's trades."""
        return self.table(raw.TRADES)

    @cached_property
    def rules(self) -> CategoryRules:
        """The category rules."""
        return CategoryRules(self.table(raw.CATEGORY_RULES))

    def eligible(self) -> DataFrame:
        """Return the eligible markets."""
        return eligible_markets(self.markets, self.rules)

    def summary(self) -> DataFrame:
        """Build the market summary."""
        return market_summary(self.markets, self.trades, self.rules)

    def train(self) -> DataFrame:
        """Build the summary for the train markets, aggregating only their trades."""
        return market_summary(
            filter_train_markets(self.markets), self.trades, self.rules
        )

    def test(self) -> DataFrame:
        """Build the summary for the test markets, aggregating only their trades."""
        return market_summary(
            filter_test_markets(self.markets), self.trades, self.rules
        )

    def sides(self) -> DataFrame:
        """Build the summary with a ``split`` column, checkpointed for reuse."""
        return materialize(with_split(self.summary()))

    def second_summary(self) -> DataFrame:
        """Build the second venue's market summary."""
        markets = self.table(raw.SECOND_VENUE_MARKETS)
        fills = self.table(raw.SECOND_VENUE_FILLS)
        return second_venue_summary(markets, fills, self.rules)

    def trajectory(self) -> DataFrame:
        """Build the trajectory table."""
        return market_trajectory(self.eligible(), self.trades)

    def market_paths(self) -> DataFrame:
        """Build and checkpoint the trajectory as one row of arrays per market."""
        return materialize(paths_from_trades(self.eligible(), self.trades))

    def save(self, df: DataFrame, name: str) -> str:
        """Save a derived table for a job to read, and return its path."""
        save_table(df, self.output_path(name))
        return self.output_path(name)

    def save_sides(self) -> tuple[str, str]:
        """Save the train and test tables, and return their paths."""
        return save_sides(materialize(self.summary()), self.output)

    def save_trajectory(self) -> str:
        """Save the trajectory table, and return its path."""
        return self.save(self.trajectory(), "trajectory")
