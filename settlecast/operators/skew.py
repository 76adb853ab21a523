"""Skew-aware join of trades to markets, for when a few markets account for most trades."""

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from settlecast.functions.arithmetic import total
from settlecast.session import get_shuffle_partitions
from settlecast.settings import SEED
from settlecast.sources.small import create_small_df

BROADCAST_SETTING = "spark.settlecast.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Memory footprint of a row in Spark's hash table, excluding string data.
ROW_OVERHEAD_BYTES = 40
FIELD_BYTES = 8

# Sampling only determines the salt bucket count per ticker; all trades are still joined.
PROFILE_FRACTION = 0.01
MIN_SAMPLED_TRADES = 10


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame of numbers, timestamps and strings is small enough to broadcast.

    The size is computed from the data. Spark's own estimate uses compressed file sizes and ignores
    filters, so it can be far too high or too low.
    """
    conf = df.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    string_sizes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_bytes = sum(
        string_sizes, lit(ROW_OVERHEAD_BYTES + FIELD_BYTES * len(df.columns))
    )
    (total_bytes,) = df.agg(total(row_bytes)).first()
    return total_bytes <= int(conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def find_skewed_tickers(trades: DataFrame) -> dict[str, int]:
    """Return the salt bucket count for each ticker that would skew a shuffle partition.

    A bucket is half the size of an average partition, so there are at most twice as many skewed
    tickers as partitions, regardless of table size.
    """
    total_buckets = 2 * get_shuffle_partitions(trades.sparkSession)
    sample = (
        trades.select("ticker").dropna().sample(fraction=PROFILE_FRACTION, seed=SEED)
    )
    top_counts = (
        sample.rollup("ticker")
        .count()
        .orderBy(desc("count"), "ticker")
        .take(total_buckets + 1)
    )
    counts = dict(top_counts)
    sample_size = counts.pop(None, 0)
    return {
        ticker: math.ceil(count * total_buckets / sample_size)
        for ticker, count in counts.items()
        if count >= MIN_SAMPLED_TRADES and count * total_buckets > sample_size
    }


def join_to_markets(
    trades: DataFrame,
    markets: DataFrame,
    how: str = "inner",
    history: DataFrame | None = None,
) -> DataFrame:
    """Join trades to markets on ``ticker``; ``how`` must be inner or left.

    If the markets table is small enough, it is broadcast to avoid shuffling the trades.
    Otherwise both sides are shuffled: trades of skewed tickers are salted across several tasks,
    and only those tickers' market rows are replicated. Pass ``history`` to use it for skew
    detection when ``trades`` is too expensive to compute twice.
    """
    if fits_broadcast(markets):
        return trades.join(broadcast(markets), "ticker", how)
    skewed_tickers = find_skewed_tickers(trades if history is None else history)
    if not skewed_tickers:
        return trades.join(markets.hint("merge"), "ticker", how)

    records = [
        {"ticker": ticker, "_parts": n_buckets}
        for ticker, n_buckets in skewed_tickers.items()
    ]
    bucket_counts = broadcast(
        create_small_df(trades.sparkSession, records, "ticker string, _parts int")
    )
    salt = when(isnull("_parts"), 0).otherwise(pmod("_place", "_parts").cast("int"))
    all_salts = explode(sequence(lit(0), coalesce(col("_parts") - 1, lit(0))))
    salted_trades = (
        _with_deterministic_salt(trades)
        .join(bucket_counts, "ticker", "left")
        .withColumn("_salt", salt)
    )
    replicated_markets = markets.join(bucket_counts, "ticker", "left").withColumn(
        "_salt", all_salts
    )
    joined = salted_trades.join(
        replicated_markets.hint("merge"), ["ticker", "_salt"], how
    )
    return joined.drop("_place", "_parts", "_salt")


def _with_deterministic_salt(df: DataFrame) -> DataFrame:
    """Add ``_place``, a deterministic salt source that differs even between duplicate rows.

    A random value is unsafe because a retried task must send its rows to the same partitions.
    File-backed rows use their row index in the file; other rows are sorted and then numbered.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        sorted_df = df.sortWithinPartitions(xxhash64(*df.columns))
        return sorted_df.withColumn("_place", monotonically_increasing_id())
    return df.withColumn(
        "_place", xxhash64(file_metadata["file_size"], file_metadata["row_index"])
    )
