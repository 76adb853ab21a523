"""Prune reads of large tables to the tickers in a micro-batch."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame

from settlecast.operators.skew import fits_broadcast
from settlecast.sources import buckets
from settlecast.sources.scratch import cached, new_scratch_path
from settlecast.sources.small import collect_if_small

# A batch with more tickers than this is a backfill, where a full scan is cheaper than lookups.
MAX_LOOKUPS = 20_000

LookupFilter = Callable[[DataFrame], DataFrame]


@contextmanager
def tickers_of(batch: DataFrame) -> Iterator[LookupFilter]:
    """Yield a function that filters any bucketed table to the tickers in ``batch``.

    Only the Parquet pages for those tickers are read. If the tickers fit in a broadcast, the table
    is not shuffled either.
    """
    with cached(batch.select("ticker").distinct()) as tickers:

        @cache
        def plan_lookup() -> tuple[list | None, DataFrame]:
            bucket_rows = collect_if_small(
                tickers.select(buckets.ticker_bucket()).distinct(), MAX_LOOKUPS
            )
            return bucket_rows, tickers.hint(
                "broadcast" if fits_broadcast(tickers) else "merge"
            )

        def filter_by_tickers(df: DataFrame) -> DataFrame:
            bucket_rows, hinted_tickers = plan_lookup()
            sessions = df.sparkSession, batch.sparkSession
            if bucket_rows is not None and all(map(buckets.allow_lookups, sessions)):
                df = buckets.in_buckets(df, [bucket for (bucket,) in bucket_rows])
            return df.join(hinted_tickers, "ticker", "left_semi")

        yield filter_by_tickers


def prepare_static_lookup(df: DataFrame) -> Callable[[LookupFilter], DataFrame]:
    """Build a lookup function for a static table that returns at least the rows a batch needs.

    A table too large to broadcast is copied into buckets once, when the stream starts.
    """
    if fits_broadcast(df):
        return lambda _ticker_filter: df
    path = new_scratch_path(df.sparkSession)
    buckets.write_bucketed(df, path)
    bucketed_df = df.sparkSession.read.parquet(path)
    return lambda ticker_filter: ticker_filter(bucketed_df).drop(buckets.BUCKET)
