"""Hash-bucketed Parquet storage for ticker lookups without a full table scan.

A ticker's *bucket* is its 32-bit hash. Files are sorted by bucket and use small pages, whose
min/max values Parquet indexes. A lookup reads about one page per ticker, regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from settlecast.operators.stacking import union_all

BUCKET = "_bucket"
PAGE_ROWS = 128

# Buckets that differ only in these low bits go to the same file.
FILE_BITS = 20

# Parquet prunes pages by individual IN-list values only up to this threshold. The predicates are
# nested, so a list much longer than BUCKETS_PER_SCAN would overflow the stack.
IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"
BUCKETS_PER_SCAN = 400


def ticker_bucket() -> Column:
    """Return the hash bucket of each row's ticker."""
    return F.hash("ticker")


def write_bucketed(df: DataFrame, path: str) -> None:
    """Write a new table sorted by bucket for lookups. AQE, if enabled, splits skewed tickers."""
    bucketed_df = df.withColumn(BUCKET, ticker_bucket())
    partitioned_df = bucketed_df.withColumn("_file", shiftright(BUCKET, FILE_BITS))
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        partitioned_df = partitioned_df.hint("rebalance", "_file")
    else:
        partitioned_df = partitioned_df.repartition("_file")
    sorted_df = partitioned_df.sortWithinPartitions(BUCKET).drop("_file")
    sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(str(path))


def allow_lookups(spark: SparkSession) -> bool:
    """Set the IN-filter pushdown threshold if unset, and return whether it suffices for lookups."""
    if spark.conf.get(IN_FILTER_THRESHOLD_KEY, None) is None:
        spark.conf.set(IN_FILTER_THRESHOLD_KEY, BUCKETS_PER_SCAN)
    return int(spark.conf.get(IN_FILTER_THRESHOLD_KEY)) >= BUCKETS_PER_SCAN


def in_buckets(df: DataFrame, buckets: Sequence[int]) -> DataFrame:
    """Filter to ``buckets``, which must be distinct, using one scan per disjoint bucket range."""
    values = list(map(str, sorted(buckets)))
    batches = (
        values[i : i + BUCKETS_PER_SCAN]
        for i in range(0, len(values), BUCKETS_PER_SCAN)
    )
    conditions = [f"{BUCKET} IN ({', '.join(batch)})" for batch in batches]
    return union_all(map(df.where, conditions or ["false"]))
