"""Query plan and partition size checks that ensure the jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, repeat, spark_partition_id, when
from settlecast.operators.ordering import OrderedGroups
from settlecast.operators.skew import (
    BROADCAST_SETTING,
    find_skewed_tickers,
    join_to_markets,
)
from settlecast.queries.exports import Exports
from settlecast.sources.scratch import materialize
from settlecast.sources.tables import save_table

N_TRADES = 120_000


@pytest.fixture(scope="module")
def wide(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def skewed_trades(spark):
    """Return trades with a third of the rows on ticker 0. Tickers >= 900 match no market."""
    ticker = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000).cast("string")
    return spark.range(N_TRADES, numPartitions=4).select(ticker.alias("ticker"), "id")


def listed_markets(spark):
    return spark.range(900).selectExpr("string(id) AS ticker", "id AS number")


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_only_skewed_ticker_is_salted(wide):
    salt_counts = find_skewed_tickers(skewed_trades(wide))
    assert list(salt_counts) == ["0"]
    assert salt_counts["0"] > 32 / 3


def test_salting_spreads_skewed_ticker_across_partitions(wide):
    trades = skewed_trades(wide)
    markets = listed_markets(wide)
    assert max_partition_rows(trades.join(markets, "ticker")) > N_TRADES / 3
    assert max_partition_rows(join_to_markets(trades, markets)) < N_TRADES / 10


def test_salting_spreads_duplicate_trades_across_partitions(wide, tmp_path):
    duplicates = skewed_trades(wide).withColumn(
        "id", when(col("ticker") != "0", col("id"))
    )
    for trades in (duplicates, save_table(duplicates, tmp_path)):
        assert (
            max_partition_rows(join_to_markets(trades, listed_markets(wide)))
            < N_TRADES / 10
        )


def test_salts_are_independent_of_row_order_within_partitions(wide):
    def get_partition_ids(sort_order):
        trades = materialize(skewed_trades(wide).sortWithinPartitions(sort_order))
        joined = join_to_markets(
            trades, listed_markets(wide), history=skewed_trades(wide)
        )
        return joined.select("id", spark_partition_id()).toArrow().sort_by("id")

    assert get_partition_ids(asc("id")).equals(get_partition_ids(desc("id")))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(wide, how):
    trades = skewed_trades(wide)
    markets = listed_markets(wide)
    salted = join_to_markets(trades, markets, how)
    plain = trades.join(markets, "ticker", how)
    assert (
        salted.toArrow().sort_by("id").to_pydict()
        == plain.toArrow().sort_by("id").to_pydict()
    )


def test_broadcast_threshold_uses_uncompressed_size_not_file_size(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, str(2**20))
    padded = listed_markets(session).withColumn("title", repeat(lit("x"), 10_000))
    trades = skewed_trades(session)
    markets = save_table(padded, tmp_path)
    assert "SortMergeJoin" in get_query_plan(join_to_markets(trades, markets), capsys)
    market_subset = markets.where("number < 50")
    assert "SortMergeJoin" not in get_query_plan(
        join_to_markets(trades, market_subset), capsys
    )


def test_large_group_is_ordered_in_balanced_slices(wide):
    df = wide.range(N_TRADES).selectExpr("'one' AS model", "exp(-id / 200) AS prob")
    slice_counts = (
        OrderedGroups.of(df, ["model"], ["prob"]).sliced.groupBy("_slice").count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < N_TRADES / 10


def test_summary_scans_trades_once_and_pushes_down_filters(spark, tiny, capsys):
    plan = get_query_plan(Exports(spark, tiny).test(), capsys)
    assert len(re.findall(r"ReadSchema: struct<trade_id", plan)) == 1
    assert not re.search(r"ReadSchema: .*(no_price|last_price)", plan)
    for predicate in (
        "EqualTo(status,finalized)",
        "Equal(volume,100)",
        "Equal(close_time,2025-01-01",
    ):
        assert predicate in plan
