"""Tests that the overlay stream matches the reference for any arrival order of its three feeds."""

import pytest
from pyspark.errors import StreamingQueryException

from settlecast.queries.exports import Exports
from settlecast.sources import raw, schemas
from settlecast.streaming import overlay
from settlecast.streaming.feed import TriggerConfig, follow
from tests.support import (
    assert_same_rows,
    time_at,
    append_parquet_file,
    market,
    read_raw_table,
    run_reference_query,
    make_trade,
)

STREAMED_TABLES = (raw.TRADES, raw.MARKET_UPDATES, raw.SECOND_VENUE_FILLS)
INPUTS = (
    raw.MARKETS,
    *STREAMED_TABLES[:2],
    raw.SECOND_VENUE_MARKETS,
    STREAMED_TABLES[2],
    raw.MODEL_TREES,
)


def make_stream_runner(spark, exports_dir, tmp_path, **path_overrides):
    """Return a callable that runs the overlay stream on source directories under ``tmp_path``."""
    exports = Exports(spark, exports_dir)
    for export in STREAMED_TABLES:
        (tmp_path / export.name).mkdir()
        path_overrides[export.name] = str(tmp_path / export.name)
    paths = [path_overrides.get(export.name, exports.path(export)) for export in INPUTS]
    paths += [exports.save(exports.train(), "train"), str(tmp_path / "out")]
    return lambda: overlay.stream_overlay(
        spark, *paths, TriggerConfig(files_per_batch=1)
    )


def test_stream_matches_batch_after_out_of_order_files_and_crash(
    spark, awkward, tmp_path, monkeypatch
):
    def follow_and_crash(stream_df, process_batch, *args):
        def process_batch_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            assert batch_id != 1, "made-up crash"

        follow(stream_df, process_batch_and_crash, *args)

    run_stream = make_stream_runner(spark, awkward, tmp_path)
    for part in range(3):
        for export in STREAMED_TABLES:
            rows = read_raw_table(awkward, export).to_pylist()[::-1]
            append_parquet_file(tmp_path / export.name, export.schema, rows[part::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(overlay, "follow", follow_and_crash)
        run_stream()
    expected = run_reference_query("live_overlay_feed", awkward)
    assert set(expected["venue"].to_pylist()) == {"main", "second"}
    assert_same_rows(run_stream(), expected)


def test_overlay_tracks_market_listing_rescheduling_settlement_and_reopening(
    spread_out, tiny, tmp_path
):
    empty_markets_path = append_parquet_file(tmp_path / "markets", schemas.MARKETS, [])
    run_stream = make_stream_runner(
        spread_out, tiny, tmp_path, markets=empty_markets_path
    )

    def append_and_run(export, *records):
        append_parquet_file(tmp_path / export.name, export.schema, records)
        return run_stream().select("ticker", "last_yes_price", "trade_count").collect()

    def apply_market_update(day, status, close_hour):
        state = market("a:b", status=status, close_time=time_at(hours=close_hour))
        return append_and_run(
            raw.MARKET_UPDATES,
            {"update_id": day, "fetched_at": time_at(days=day), **state},
        )

    trades = [
        make_trade(str(hour), "a:b", time_at(hours=hour), 10 * hour)
        for hour in (1, 1, 3, 5)
    ]
    assert append_and_run(raw.TRADES, *trades) == []
    assert apply_market_update(1, "open", 4) == [("a:b", 30, 3)]
    assert apply_market_update(2, "open", 2) == [("a:b", 10, 2)]
    assert apply_market_update(4, "finalized", 2) == []
    assert apply_market_update(3, "open", 9) == []
    assert apply_market_update(5, "open", 6) == [("a:b", 50, 4)]
