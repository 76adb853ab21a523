"""Incrementally update each logged model's accuracy as settlements and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, when

from settlecast.functions.outcomes import predicts_yes, is_eligible, outcome_label
from settlecast.operators.forecasts import join_forecasts_to_labels
from settlecast.operators.metrics import OUTCOMES, outcome_counts, with_accuracy
from settlecast.operators.stacking import union_all
from settlecast.operators.updates import poll_sort_key
from settlecast.sources import raw, schemas
from settlecast.sources.revised import VersionedTable
from settlecast.sources.storage import child
from settlecast.streaming.feed import (
    TriggerConfig,
    read_file_stream,
    read_current_rows,
    follow,
)
from settlecast.streaming.lookups import prepare_static_lookup, tickers_of


def stream_scoreboard(
    spark: SparkSession,
    updates: str,
    forecasts: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each model's confusion matrix over settled markets in ``<output>/scoreboard``.

    A market is included while its latest poll shows it as eligible. Each batch retracts the counts
    for its markets' previous labels, stored in ``<output>/outcomes``, and adds the new ones. A
    correction can therefore relabel or remove a market without recomputing the others.
    """
    lookup_forecasts = prepare_static_lookup(raw.FORECASTS.read(spark, forecasts))
    outcomes_table = VersionedTable(spark, child(output, "outcomes"), in_buckets=True)
    scoreboard_table = VersionedTable(
        spark, child(output, "scoreboard"), key=("model",)
    )
    latest_labels = (
        read_file_stream(spark, raw.MARKET_UPDATES, updates, pace)
        .groupBy("ticker")
        .agg(
            max_by(when(is_eligible(), outcome_label()), poll_sort_key()).alias("label")
        )
    )

    def update_scoreboard(batch: DataFrame, batch_id: int) -> None:
        with tickers_of(batch) as ticker_filter:
            signed_labels, previous_counts = batch.withColumn("sign", lit(1)), []
            if batch_id > 0:
                previous_labels = outcomes_table.read(batch_id - 1, ticker_filter)
                signed_labels = signed_labels.unionByName(
                    previous_labels.withColumn("sign", lit(-1))
                )
                previous_counts = [
                    scoreboard_table.read(batch_id - 1).select("model", *OUTCOMES)
                ]
            labeled_forecasts = join_forecasts_to_labels(
                lookup_forecasts(ticker_filter), signed_labels.dropna(subset="label")
            )
            count_exprs = outcome_counts(predicts_yes(col("prob")), col("sign"))
            counts = union_all(
                [*previous_counts, labeled_forecasts.groupBy("model").agg(*count_exprs)]
            )
            totals = counts.groupBy("model").agg(
                *[F.sum(name).alias(name) for name in OUTCOMES]
            )
            metrics = with_accuracy(totals).where(col("n") > 0)
            outcomes_table.upsert(batch, batch_id, delete_where=isnull("label"))
            scoreboard_table.replace(
                metrics.select(*schemas.SCOREBOARD.names), batch_id
            )

    follow(latest_labels, update_scoreboard, output, pace)
    return read_current_rows(scoreboard_table, schemas.SCOREBOARD)
