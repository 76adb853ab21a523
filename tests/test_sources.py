import time
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull, unix_micros, unix_seconds
from pyspark.sql.pandas.types import to_arrow_schema

from settlecast.concurrency import map_concurrently
from settlecast.errors import (
    MalformedInputError,
    MissingInputError,
    OutputPathConflictError,
    SettlecastError,
)
from settlecast.sources import raw, schemas
from settlecast.sources.reports import MAX_SINGLE_FILE_ROWS, ReportWriter
from settlecast.sources.revised import VersionedTable
from settlecast.sources.scratch import ensure_checkpoint_dir
from settlecast.sources.small import collect_small
from settlecast.sources.tables import load_table, save_table
from tests.support import (
    START,
    assert_same_rows,
    append_parquet_file,
    get_file_stats,
    frame,
    market,
    read_report,
)


def write_market_file(path, drop=(), **overrides):
    """Write a single-market Parquet file, optionally dropping or overriding columns."""
    table = pa.Table.from_pylist([market("a")], to_arrow_schema(schemas.MARKETS))
    for name, column in overrides.items():
        table = table.drop_columns(name).append_column(name, column)
    pq.write_table(table.drop_columns(list(drop)), path)
    return str(path)


def make_prices_df(spark, *rows):
    return frame(spark, "ticker string, price int", *rows)


def make_stub_session(master, **settings):
    """Return a minimal session stub and a list recording the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_read_normalizes_int_widths_column_order_and_naive_timestamps(spark, tmp_path):
    path = write_market_file(
        tmp_path / "m.parquet",
        last_price=pa.array([7], pa.int64()),
        volume=pa.array([500], pa.int16()),
        open_time=pa.array([datetime(2024, 1, 1)], pa.timestamp("ms")),
    )
    markets = raw.MARKETS.read(spark, path)
    assert markets.schema == schemas.MARKETS
    actual = markets.select("last_price", "volume", unix_seconds("open_time")).first()
    assert actual == (7, 500, START.timestamp())


def test_timestamp_column_accepts_nanosecond_precision_but_rejects_bigint(
    spark, tmp_path
):
    nanos = pa.array([1_700_000_000_123_456_789])
    path = write_market_file(
        tmp_path / "a.parquet", close_time=nanos.cast(pa.timestamp("ns", "UTC"))
    )
    actual = raw.MARKETS.read(spark, path).select(unix_micros("close_time")).first()
    assert actual == (1_700_000_000_123_456,)
    with pytest.raises(
        MalformedInputError, match="close_time is bigint, expected timestamp"
    ):
        raw.MARKETS.read(
            spark, write_market_file(tmp_path / "b.parquet", close_time=nanos)
        )


def test_schema_error_lists_all_missing_columns_and_type_mismatches(spark, tmp_path):
    path = write_market_file(
        tmp_path / "m.parquet", drop=["status"], volume=pa.array(["many"])
    )
    with pytest.raises(
        MalformedInputError, match="missing column status; column volume is string"
    ):
        raw.MARKETS.read(spark, path)


def test_strict_read_reports_file_with_missing_column(spark, tmp_path):
    write_market_file(tmp_path / "a first.parquet")
    write_market_file(tmp_path / "c.parquet")
    assert raw.MARKETS.read_strictly(spark, f"{tmp_path}/*.parquet").count() == 2
    write_market_file(tmp_path / "b later.parquet", drop=["result"])
    with pytest.raises(
        MalformedInputError, match="b later.parquet: missing column result"
    ):
        raw.MARKETS.read_strictly(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["", "nowhere"], ids=["empty folder", "no folder"])
def test_missing_exports_raise_missing_input_error(spark, tmp_path, name):
    with pytest.raises(MissingInputError, match="no trades files"):
        raw.TRADES.read(spark, str(tmp_path / name))


def test_only_committed_tables_are_loaded(spark, tmp_path):
    with pytest.raises(MissingInputError, match="does not exist"):
        load_table(spark, str(tmp_path / "table"))
    table_path = append_parquet_file(tmp_path / "table", schemas.MARKETS, [market("a")])
    with pytest.raises(MissingInputError, match="not completely written"):
        load_table(spark, table_path)
    save_table(make_prices_df(spark, ("b", 1)), table_path)
    assert load_table(spark, table_path).collect() == [("b", 1)]


def test_save_table_does_not_overwrite_non_table_paths(spark, tmp_path):
    save_table(make_prices_df(spark, ("a", 1)), tmp_path / "train")
    (tmp_path / "notes.txt").write_text("keep")
    stats_before = get_file_stats(tmp_path)
    for non_table_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(OutputPathConflictError, match="not overwriting"):
            save_table(make_prices_df(spark, ("b", 2)), non_table_path)
    assert get_file_stats(tmp_path) == stats_before


def test_upserts_insert_update_and_delete_across_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), compact_after=2)
    revisions = [
        [("a", 1), ("b", 1), ("never", None)],
        [("a", 2), ("c", 2)],
        [("b", None), ("c", 3)],
        [("b", 4), ("a", None)],
    ]
    for revision, rows in enumerate(revisions):
        table.upsert(
            make_prices_df(spark, *rows), revision, delete_where=isnull("price")
        )
    table.upsert(make_prices_df(spark, ("replayed", 9)), 3)

    assert len(list(tmp_path.glob("*-snapshot-*"))) == 2
    assert sorted(load_table(spark, str(tmp_path)).collect()) == [("b", 4), ("c", 3)]
    assert sorted(table.read(as_of=1).collect()) == [("a", 2), ("b", 1), ("c", 2)]
    assert table.upserted_since(2).collect() == [("b", 4)]


@pytest.mark.parametrize("key", [("ticker",), ()], ids=["keyed", "only added to"])
def test_small_upserts_are_merged_without_rewriting_a_large_table(spark, tmp_path, key):
    table = VersionedTable(spark, str(tmp_path), key, compact_after=3, in_buckets=True)
    table.replace(
        spark.range(50_000).selectExpr("string(id) AS ticker", "int(-1) AS price"), 0
    )
    revisions = [[(str(i), i), (str(i + 1), None), ("again", i)] for i in range(1, 9)]
    for revision, rows in enumerate(revisions, start=1):
        table.upsert(
            make_prices_df(spark, *rows), revision, delete_where=isnull("price")
        )

    assert (
        len(list(tmp_path.glob("*-snapshot-*")))
        == 1
        < len(list(tmp_path.glob("*-merged-*")))
    )
    for as_of in (6, 8):
        written_rows = [row for rows in revisions[:as_of] for row in rows]
        expected = [
            row
            for row in (dict(written_rows).items() if key else written_rows)
            if row[1]
        ]
        assert sorted(table.read(as_of).where("price > 0").collect()) == sorted(
            expected
        )
    assert table.read().where("price < 0").count() == 50_000 - 9 * len(key)
    with pytest.raises(MissingInputError):
        table.read(as_of=2)


def test_writer_removes_only_its_own_superseded_directories(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(
        make_prices_df(spark, ("earlier run", 0)), 0
    )
    table = VersionedTable(spark, str(tmp_path), compact_after=2)
    for revision in range(1, 7):
        table.upsert(make_prices_df(spark, ("a", revision)), revision)
    assert {int(path.name.split("-")[0]) for path in tmp_path.iterdir()} == {0, 4, 5, 6}
    assert sorted(table.read(as_of=5).collect()) == [("a", 5), ("earlier run", 0)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(make_prices_df(spark, ("a", 1)), 0)
    failing_df = spark.range(8).selectExpr(
        "string(id) AS ticker", "int(7 / (7 - id)) AS price"
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df, 1)
    append_parquet_file(
        tmp_path / "00000001-changes-abc",
        failing_df.schema,
        [{"ticker": "a", "price": 5}],
    )
    assert table.read().collect() == [("a", 1)]
    table.upsert(make_prices_df(spark, ("a", 2)), 1)
    assert table.read().collect() == [("a", 2)]


def test_report_preserves_row_order_and_quotes(spark, tmp_path):
    rows = [('say "b", twice', 2), ("a", 1)]
    assert (
        ReportWriter(str(tmp_path)).publish("r", make_prices_df(spark, *rows)).collect()
        == rows
    )
    assert [
        (row["ticker"], int(row["price"])) for row in read_report(tmp_path / "r")
    ] == rows


def test_large_report_is_not_truncated(spark, tmp_path):
    large_report = spark.range(MAX_SINGLE_FILE_ROWS + 5)
    assert (
        ReportWriter(str(tmp_path)).publish("r", large_report).count()
        == large_report.count()
    )
    assert len(read_report(tmp_path / "r")) == large_report.count()


def test_report_timestamps_are_independent_of_system_timezone(spark, monkeypatch):
    timestamps = frame(spark, "time timestamp", (START,))
    with monkeypatch.context() as patch:
        patch.setenv("TZ", "EST5EDT")
        time.tzset()
        published = ReportWriter().publish("times", timestamps)
    time.tzset()
    assert_same_rows(published, timestamps)


def test_collect_small_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(MalformedInputError, match="at most 3 things"):
        collect_small(spark.range(4), 3, "things")


def test_checkpoint_dir_is_read_from_spark_config():
    session, checkpoint_dirs = make_stub_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [ensure_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(ensure_checkpoint_dir(make_stub_session("local[2]")[0])).is_dir()
    with pytest.raises(SettlecastError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_stub_session("yarn")[0])


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
