"""Read incoming files as a stream and process them in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from settlecast.errors import MissingInputError
from settlecast.sources import storage
from settlecast.sources.raw import RawTable
from settlecast.sources.revised import VersionedTable
from settlecast.sources.scratch import new_scratch_path
from settlecast.sources.small import create_small_df
from settlecast.sources.tables import load_table, save_table


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger interval for a file stream.

    Without ``poll_seconds``, the query processes the available files and terminates. With it, the
    query runs until stopped.
    """

    files_per_batch: int = 1_000
    poll_seconds: int | None = None


def read_file_stream(
    spark: SparkSession, raw_table: RawTable, path: str, trigger: TriggerConfig
) -> DataFrame:
    """Read a directory, glob or single file as a stream with the declared schema.

    The directory may initially be empty.
    """
    try:
        schema = raw_table.readable_schema(spark, path)
    except MissingInputError:
        if not storage.exists(spark, path):
            raise
        schema = raw_table.schema
    if storage.is_file(spark, path):
        # Spark only streams directories and globs, so wrap the file name in braces to form a glob.
        directory, separator, filename = str(path).rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", trigger.files_per_batch
    )
    # By default Spark skips files that are a week older than the newest one it has seen.
    return raw_table.conform(reader.option("maxFileAge", "36500d").parquet(str(path)))


def follow(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger: TriggerConfig,
    stateful: bool = True,
) -> None:
    """Run the stream, passing each micro-batch's new or updated rows and ID to ``process_batch``.

    ``process_batch`` must be idempotent because the last batch may be replayed after a restart.
    """
    spark = stream.sparkSession
    staging_path = new_scratch_path(spark)

    def stage_and_process_batch(batch: DataFrame, batch_id: int) -> None:
        # Staging evaluates the batch exactly once, which commits the streaming state even if
        # ``process_batch`` reads it repeatedly or skips it as already processed. Reading it back on
        # the caller's session provides size statistics and AQE, which stateful streams disable.
        save_table(batch, staging_path)
        process_batch(load_table(spark, staging_path, batch.schema), batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", storage.child(output, "checkpoint"))
        .foreachBatch(stage_and_process_batch if stateful else process_batch)
    )
    if trigger.poll_seconds is None:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_current_rows(table: VersionedTable, schema: StructType) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if it has no revisions yet."""
    if table.latest_revision() is None:
        return create_small_df(table.spark, [], schema)
    return table.read()
