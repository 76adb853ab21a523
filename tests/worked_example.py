"""Synthetic markets, each covering one edge case, whose expected results were computed by hand."""

from tests.support import START, time_at, market, make_trade

MARKETS = [
    market("plain", event_ticker="QZCOIN-24", volume=100),
    market("short", result="no", close_time=time_at(minutes=30)),
    market("untraded", event_ticker="", result="no"),
    market("seconds", event_ticker="misc-1", close_time=time_at(seconds=10)),
    market("thin", volume=99),
    market("running", status="open"),
    market("void", result=""),
    market("instant", result="no", close_time=START),
    market("tied", result="no"),
]

TRADES = [
    make_trade("t01", "plain", time_at(hours=-1), 10, 10),
    make_trade("t02", "plain", time_at(hours=1), 40, 20, "no"),
    make_trade("t03", "plain", time_at(hours=1.5), 60, 30),
    make_trade("t04", "plain", time_at(hours=3.25), 90, 40),
    make_trade("t05", "plain", time_at(hours=4), 99, 50),
    make_trade("t06", "short", time_at(minutes=5), 30, 5, "no"),
    make_trade("t07", "short", time_at(minutes=20), 50, 15),
    make_trade("t08", "seconds", time_at(seconds=6), 70, 0),
    make_trade("t09", "unlisted", time_at(hours=1), 20, 1, "no"),
    make_trade("t11", "tied", time_at(minutes=10), 25, 2, "no"),
    make_trade("t10", "tied", time_at(minutes=10), 20, 1, "no"),
    make_trade("t12", "tied", time_at(minutes=20), None, 3, "no"),
    make_trade("t13", "thin", time_at(hours=1), 20),
    make_trade("t14", "running", time_at(hours=1), 20),
    make_trade("t15", "void", time_at(hours=1), 20),
]

RULES = [("COIN", "Crypto")]
