"""Read and write the Parquet tables shared between jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from settlecast.errors import MalformedInputError, MissingInputError
from settlecast.session import get_shuffle_partitions
from settlecast.sources import storage
from settlecast.sources.revised import VersionedTable
from settlecast.sources.small import collect_if_small

# Beyond this many partitions, listing them in a pruning filter costs more than it saves.
MAX_LISTED_PARTITIONS = 2_000


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame backed by the written files."""
    storage.require_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def load_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a plain Parquet table or a versioned table written by an upstream job.

    Raise ``MissingInputError`` if the table is missing or partially written. If ``schema`` is
    omitted, it is inferred from the files.
    """
    if storage.is_committed(spark, path):
        return spark.read.load(str(path), "parquet", schema)
    versioned_table = VersionedTable(spark, path)
    if versioned_table.latest_revision() is not None:
        return versioned_table.read()
    reason = (
        "was not completely written"
        if storage.exists(spark, path)
        else "does not exist"
    )
    raise MissingInputError(
        f"the table at {path} {reason}; run the job that saves it first"
    )


def require_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise if a table is missing columns of ``schema``, which would otherwise read as nulls."""
    if missing := sorted(set(schema.names) - set(load_table(spark, path).columns)):
        raise MalformedInputError(f"the table at {path} lacks {', '.join(missing)}")


def filter_new_rows(
    df: DataFrame, table_paths: Sequence[str], key: str, partition_col: str
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not yet in any of the partitioned tables.

    Duplicates always share a partition, so only the partitions present in ``df`` are scanned.
    Finding those takes an extra pass over ``df``.
    """
    spark = df.sparkSession
    existing_paths = [str(path) for path in table_paths if storage.exists(spark, path)]
    if not existing_paths:
        return df
    partition_values = collect_if_small(
        df.select(partition_col).distinct(), MAX_LISTED_PARTITIONS
    )
    for path in existing_paths:
        existing_df = spark.read.schema(df.select(key, partition_col).schema).parquet(
            path
        )
        if partition_values is not None:
            existing_df = existing_df.where(
                col(partition_col).isin([value for (value,) in partition_values])
            )
        df = df.join(existing_df.select(key), key, "left_anti")
    return df


def append_partitioned(df: DataFrame, path: str, key: str, partition_col: str) -> None:
    """Append rows to a partitioned table.

    Range partitioning by partition column and key spreads a large partition across many tasks
    while writing a small one as a single file.
    """
    repartitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), partition_col, key
    )
    repartitioned.write.mode("append").partitionBy(partition_col).parquet(str(path))
