"""A deduplicated archive of the trade feed, partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from settlecast.functions.arithmetic import total
from settlecast.functions.clock import utc_day
from settlecast.sources import raw, storage
from settlecast.sources.small import create_small_df
from settlecast.sources.tables import append_partitioned, filter_new_rows
from settlecast.streaming.feed import TriggerConfig, read_file_stream, follow


def stream_trade_archive(
    spark: SparkSession, trades: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Append new trades to ``<output>/archive`` and return the archive's daily totals.

    Duplicates can arrive arbitrarily late, so tracking every trade ID would need unbounded
    streaming state. A duplicate has the same trade day as its original, so each batch is instead
    deduplicated against the archive partitions for its days. This also makes replays idempotent.
    """
    archive_path = storage.child(output, "archive")
    stream = read_file_stream(spark, raw.TRADES, trades, pace)
    trades_with_day = stream.withColumn("trade_day", utc_day("created_time"))

    def append_new_trades(batch: DataFrame, _batch_id: int) -> None:
        new_trades = filter_new_rows(
            batch, [archive_path], "trade_id", "trade_day"
        ).distinct()
        append_partitioned(new_trades, archive_path, "trade_id", "trade_day")

    follow(trades_with_day, append_new_trades, output, pace, stateful=False)
    if not storage.exists(spark, archive_path):
        return daily_totals(create_small_df(spark, [], trades_with_day.schema))
    return daily_totals(spark.read.schema(trades_with_day.schema).parquet(archive_path))


def daily_totals(archived_trades: DataFrame) -> DataFrame:
    """Count the trades, distinct markets and contracts for each ``trade_day``."""
    return archived_trades.groupBy("trade_day").agg(
        count("*").alias("n_trades"),
        count_distinct("ticker").alias("n_markets"),
        total("count").alias("contracts"),
    )
