from datetime import timedelta

import pytest

from settlecast.operators.markets import (
    filter_train_markets,
    filter_test_markets,
    with_split,
)
from settlecast.operators.summary import market_summary, trade_time_slope
from settlecast.settings import SUMMARY_FEATURES
from tests.support import (
    assert_same_rows,
    time_at,
    collect_by_key,
    market,
    make_markets_df,
    make_category_rules,
    make_trade,
    make_trades_df,
)
from tests.worked_example import MARKETS, RULES, TRADES


def summarise(spark, markets=MARKETS, trades=TRADES, **options):
    inputs = (
        make_markets_df(spark, markets),
        make_trades_df(spark, trades),
        make_category_rules(spark, *RULES),
    )
    return market_summary(*inputs, **options)


def test_summary_features_match_worked_example(spark):
    actual = collect_by_key(
        summarise(spark).select("ticker", "category", "label", *SUMMARY_FEATURES)
    )
    assert {ticker: row[1:] for ticker, row in actual.items()} == {
        "plain": pytest.approx(("Crypto", 1, 90, 50, 850**0.5, 20, 100, 4, 0.8, 4)),
        "short": pytest.approx(("Other", 0, 50, 40, 10, 0, 20, 2, 0.75, 0.5)),
        "seconds": pytest.approx(("Other", 1, 70, 70, 0, 0, 0, 1, 0.5, 10 / 3600)),
    }


def test_summary_ignores_row_order_and_trades_at_or_after_close(spark, spread_out):
    late_trades = [
        make_trade(f"leak {m['ticker']}", m["ticker"], m["close_time"], 99, 999)
        for m in MARKETS
    ]
    assert_same_rows(
        summarise(spread_out, trades=late_trades + TRADES[::-1]), summarise(spark)
    )


def test_min_volume_is_configurable(spark):
    assert "thin" in collect_by_key(summarise(spark, min_volume=99))


def test_price_slope_is_null_when_open_time_or_first_price_is_null(spark):
    markets = [market("no open", open_time=None), market("no first price")]
    trades = [
        make_trade("1", "no open", time_at(hours=1), 30),
        make_trade("2", "no first price", time_at(hours=1), None),
        make_trade("3", "no first price", time_at(hours=2), 30),
    ]
    actual = summarise(spark, markets, trades).select("price_slope", "avg_yes_price")
    assert actual.collect() == [(None, 30.0)] * 2


@pytest.mark.parametrize("years_to_close", [0, 1, 100])
def test_time_slope_keeps_microsecond_precision_regardless_of_close_time(
    spark, years_to_close
):
    close_time = time_at(hours=4) + timedelta(days=365 * years_to_close)
    points = [(0, 10), (1, 12), (3, 13)]
    trades = [
        make_trade(str(us), "a", time_at(microseconds=us), price)
        for us, price in points
    ]
    markets = make_markets_df(spark, [market("a", close_time=close_time)])
    slope = trade_time_slope(markets, make_trades_df(spark, trades)).first()
    assert slope.n_points == 3
    assert slope.time_slope == pytest.approx(13 / 14 * 3.6e9, rel=1e-12)


def test_time_slope_handles_overflow_in_exact_sums(spark):
    markets = make_markets_df(
        spark, [market("a", close_time=time_at(days=365 * 7_900))]
    )
    trades = [
        make_trade(str(n), "a", time_at(days=n % 2), 10 + 48 * (n % 2))
        for n in range(3_000)
    ]
    assert trade_time_slope(
        markets, make_trades_df(spark, trades)
    ).first().time_slope == (pytest.approx(2.0))


def test_split_assigns_cutoff_to_test_set_and_drops_null_close_times(spark):
    close_times = {
        "before": time_at(days=1, microseconds=-1),
        "at": time_at(days=1),
        "never": None,
    }
    markets = make_markets_df(
        spark, [market(name, close_time=time) for name, time in close_times.items()]
    )
    assert list(collect_by_key(filter_train_markets(markets, "2024-01-02"))) == [
        "before"
    ]
    assert list(collect_by_key(filter_test_markets(markets, "2024-01-02"))) == ["at"]
    splits = with_split(markets, "2024-01-02").select("ticker", "split")
    assert dict(splits.collect()) == {"before": "train", "at": "test"}
