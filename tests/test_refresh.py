import pytest

from settlecast.plans import refresh
from settlecast.sources import raw, schemas
from tests.support import (
    assert_same_rows,
    append_parquet_file,
    raw_table_path,
    get_file_stats,
    read_raw_table,
    run_reference_query,
)


@pytest.fixture
def newest_first(awkward, tmp_path):
    """Split the market updates into two directories and return their paths, newer half first."""
    updates = (
        read_raw_table(awkward, raw.MARKET_UPDATES).sort_by("fetched_at").to_pylist()
    )
    batches = updates[len(updates) // 2 :], updates[: len(updates) // 2]
    return [
        append_parquet_file(tmp_path / f"{i}", schemas.MARKET_UPDATES, batch)
        for i, batch in enumerate(batches)
    ]


def test_merge_updates_is_order_independent_and_idempotent(
    spark, awkward, newest_first, tmp_path
):
    def merge(updates_path):
        return refresh.merge_updates(
            spark, raw_table_path(awkward, raw.MARKETS), updates_path, tmp_path
        )

    for updates_path in newest_first:
        merge(updates_path)
    stats_before = get_file_stats(tmp_path / "markets")

    assert_same_rows(
        merge(newest_first[0]), run_reference_query("market_updates_merge", awkward)
    )
    assert get_file_stats(tmp_path / "markets") == stats_before
