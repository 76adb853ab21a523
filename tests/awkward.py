"""Synthetic source tables with a high proportion of edge cases. All values are test data."""

import random
import shutil
from datetime import datetime, timedelta, timezone

from settlecast.sources import raw
from tests.support import append_parquet_file, raw_table_path

N_MARKETS = 240
N_TRADES = 6_000
N_FILES = 3
ONE_MICROSECOND = timedelta(microseconds=1)

USUAL_STATUSES = ["finalized"] * 4 + ["open"]
SERIES = [
    "ABALL-1",
    "ABALLCUP-2",
    "XCOIN7",
    "CUP",
    "A.B-1",
    "ZZ9",
    "aball",
    " CUP",
    "",
    None,
]
RULES = [
    (40, "BALL", "Sports", "Ball", None),
    (20, "CUP", "Cups/Trophies", None, None),
    (30, "CUP", "Sports", "Ball", "Cup"),
    (10, "A_A", "Never", "No", "Wildcards"),
    (11, "A.A", "Never", "No", "Patterns"),
    (-5, "COIN", "Ærø `coins`.v2", "Coin", "Daily"),
    (50, "depend", "\U0001f3af", None, "Unnamed"),
    (60, "ZZ9", "Ａ wide", None, None),
]
TITLES = [
    "Will rain fall, fall and FALL on day_1?",
    "Über 20°C in Ærø 予測 市場 \U0001d400\U0001d401 \U0001d400",
    "café or café\nsecond line ½½ x",
    "long " * 2_000 + "tail",
    "a b c ?!",
    "",
    None,
]
OPEN_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc),
    datetime(2024, 3, 10, 9, 30, tzinfo=timezone.utc),
    datetime(2024, 12, 31, 23, tzinfo=timezone.utc),
    datetime(2025, 9, 30, 23, tzinfo=timezone.utc),
    datetime(2025, 10, 1, 0, 0, 1, 7, timezone.utc),
]
LIFETIMES = [
    *(
        timedelta(seconds=seconds)
        for seconds in (-150, 0, 10, 50, 250, 3_600, 3_636, 86_400)
    ),
    timedelta(hours=1) - ONE_MICROSECOND,
    timedelta(days=400, microseconds=1),
    timedelta(days=365 * 7_000),
    7 * ONE_MICROSECOND,
]
DATE_STRINGS = [
    "2024-03-10T02:30:00",
    "2024-12-31T23:59:59Z",
    "2025-01-01T05:30:00+05:30",
    "2025-06-01T00:00:00-18:00",
    "2024-02-29T12:00:00-00:00",
]
MALFORMED_DATE_STRINGS = [
    *(
        "2025-06-01T00:00:00" + zone
        for zone in ("+18:01", "+05:60", "+0530", "z", "Z\n", ".5Z")
    ),
    *(
        "2025-02-29T12:00:00Z",
        "2025-06-01T24:00:00",
        "2025-06-01T23:59:60Z",
        "0000-01-01T00:00:00",
    ),
    *(
        " 2025-06-01T00:00:00",
        "2025-06-01 00:00:00",
        "2025-06-01",
        "２０２５-06-01T00:00:00",
    ),
    *("TBD", "", None),
]


def write_edge_case_tables(folder, models_from, bias_prices=False):
    """Write all source tables to ``folder`` and copy the saved models from ``models_from``.

    If ``bias_prices`` is set, shift prices towards each market's outcome to add a learnable signal.
    """
    rng = random.Random(7)
    prefixes = ["M", "m", "é", "Ａ", "\U0001f3af"]
    markets = [
        _random_market(rng, f"{rng.choice(prefixes)}{index}")
        for index in range(N_MARKETS)
    ]
    markets[0].update(
        status="finalized", result="yes", volume=100, open_time=OPEN_TIMES[1]
    )
    markets[0].update(close_time=OPEN_TIMES[2])
    tickers = [market["ticker"] for market in markets] + ["UNLISTED", "NEW"]
    tables = {
        raw.MARKETS: markets,
        raw.TRADES: _shuffle_with_duplicates(
            rng, [_random_trade(rng, n, markets) for n in range(N_TRADES)]
        ),
        raw.CATEGORY_RULES: [
            dict(zip(raw.CATEGORY_RULES.schema.names, rule)) for rule in RULES
        ],
        raw.MARKET_UPDATES: _shuffle_with_duplicates(
            rng, [_random_market_update(rng, n, tickers) for n in range(300)]
        ),
        raw.FORECASTS: list(_random_forecasts(rng, markets)),
        raw.SECOND_VENUE_MARKETS: [
            _random_second_venue_market(rng, n) for n in range(-3, 150)
        ],
        raw.SECOND_VENUE_FILLS: _shuffle_with_duplicates(
            rng, [_random_fill(rng, n) for n in range(-5, 1_500)]
        ),
    }
    if bias_prices:
        _bias_prices_towards_outcomes(tables)
    for table, records in tables.items():
        for part in range(N_FILES):
            append_parquet_file(
                raw_table_path(folder, table), table.schema, records[part::N_FILES]
            )
    for table in (raw.MODEL_WEIGHTS, raw.MODEL_TREES, raw.TITLE_ENCODER):
        shutil.copyfile(
            raw_table_path(models_from, table), raw_table_path(folder, table)
        )
    return str(folder)


def _bias_prices_towards_outcomes(tables):
    def bias_price(record, price_col, is_winning, payout):
        if record[price_col] is None:
            return record
        return record | {
            price_col: int(0.6 * record[price_col] + 0.4 * payout * is_winning)
        }

    results = {market["ticker"]: market["result"] for market in tables[raw.MARKETS]}
    tables[raw.TRADES] = [
        bias_price(trade, "yes_price", results.get(trade["ticker"]) == "yes", 100)
        for trade in tables[raw.TRADES]
    ]
    winners = {
        market["market_id"]: market["winner"]
        for market in tables[raw.SECOND_VENUE_MARKETS]
    }
    tables[raw.SECOND_VENUE_FILLS] = [
        bias_price(
            fill,
            "price_mills",
            winners.get(fill["market_id"]) == fill["outcome"],
            1_000,
        )
        for fill in tables[raw.SECOND_VENUE_FILLS]
    ]


def _sample_with_edge_cases(rng, typical_value, *edge_cases):
    return typical_value if rng.random() < 0.88 else rng.choice(edge_cases)


def _shuffle_with_duplicates(rng, records):
    with_duplicates = (
        records + rng.choices(records, k=len(records) // 10) + records[:1] * 20
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_market(rng, ticker):
    open_time = rng.choice(OPEN_TIMES)
    return {
        "ticker": ticker,
        "event_ticker": rng.choice(SERIES),
        "title": rng.choice(TITLES),
        "status": _sample_with_edge_cases(
            rng, rng.choice(USUAL_STATUSES), "Finalized", "closed", None
        ),
        "result": _sample_with_edge_cases(
            rng, rng.choice(["yes", "no"]), "", "YES", "no ", None
        ),
        "volume": _sample_with_edge_cases(rng, rng.choice([100, 5_000]), 99, -1, None),
        "last_price": rng.choice([0, 1, 99, 100, None]),
        "created_time": _sample_with_edge_cases(rng, open_time, None),
        "open_time": _sample_with_edge_cases(rng, open_time, open_time, None),
        "close_time": _sample_with_edge_cases(
            rng, open_time + rng.choice(LIFETIMES), open_time, None
        ),
    }


def _random_trade(rng, index, markets):
    market = markets[0] if index % 3 == 0 else rng.choice(markets[:-20])
    open_time = market["open_time"] or OPEN_TIMES[1]
    lifetime = (market["close_time"] or OPEN_TIMES[2]) - open_time
    boundary_time = (
        open_time
        + lifetime * rng.choice([-2, 0, 1, 25, 50, 51, 89, 90, 99, 100]) // 100
    )
    price = _sample_with_edge_cases(
        rng, rng.choice([50, rng.randint(1, 99)]), 0, 100, 101, -3, None, None
    )
    return {
        "trade_id": f"{rng.choice(['T', 't', chr(0xFF21), chr(0x1F3AF)])}{index}",
        "ticker": _sample_with_edge_cases(
            rng, market["ticker"], market["ticker"], "UNLISTED", "NEW"
        ),
        "count": _sample_with_edge_cases(
            rng, rng.randint(1, 5), 0, -5, -400, 10**11, None
        ),
        "yes_price": price,
        "no_price": _sample_with_edge_cases(
            rng, None if price is None else 100 - price, 7, None
        ),
        "taker_side": _sample_with_edge_cases(
            rng, rng.choice(["yes", "no"]), "YES", " yes", "", None
        ),
        "created_time": _sample_with_edge_cases(
            rng, boundary_time + rng.choice([-1, 0, 0, 1]) * ONE_MICROSECOND, None
        ),
    }


def _random_market_update(rng, update_id, tickers):
    fetched_at = datetime(2025, 12, rng.randint(23, 25), tzinfo=timezone.utc)
    ticker = tickers[0] if update_id % 3 == 0 else rng.choice(tickers[::-2])
    return {
        "update_id": update_id,
        "fetched_at": fetched_at,
        **_random_market(rng, ticker),
    }


def _random_forecasts(rng, markets):
    for market in [*markets, {"ticker": "UNLISTED", "result": None}]:
        probs = {
            "coin": 0.5,
            "Tied": rng.choice([0.0, -0.0, 0.05, 0.35, 0.5, 0.55, 1.0]),
            "smooth": _sample_with_edge_cases(
                rng, rng.random(), float("nan"), float("inf"), -0.1, 1.5, None
            ),
            "crowded": 0.5 + rng.randint(-20, 20) * 1e-12,
            "one-sided": 0.9 if market["result"] == "yes" else None,
            "useless": float("nan"),
        }
        for model, prob in probs.items():
            yield {"ticker": market["ticker"], "model": model, "prob": prob}


def _random_second_venue_market(rng, market_id):
    malformed_date = MALFORMED_DATE_STRINGS[market_id % len(MALFORMED_DATE_STRINGS)]
    return {
        "market_id": market_id,
        "slug": rng.choice(["aball-1", "straße-ı", "xcoin7", "", None]),
        "question": rng.choice(TITLES),
        "winner": _sample_with_edge_cases(
            rng, rng.choice(["Yes", "No"]), "Split", "yes", "", None
        ),
        "shares_traded": _sample_with_edge_cases(rng, 100, 99, None),
        "start_date": (
            malformed_date if market_id % 3 == 0 else rng.choice(DATE_STRINGS)
        ),
        "end_date": _sample_with_edge_cases(
            rng, rng.choice(DATE_STRINGS), malformed_date
        ),
    }


def _random_fill(rng, fill_id):
    seconds = rng.choice([1_700_000_000, 1_735_689_599, 1_735_689_600])
    mills = rng.choice([4, 15, 505, rng.randint(1, 999)])
    return {
        "fill_id": fill_id,
        "market_id": 1 if fill_id % 3 == 0 else rng.randint(-3, 160),
        "outcome": _sample_with_edge_cases(
            rng, rng.choice(["Yes", "No"]), "YES", "Draw", None
        ),
        "side": _sample_with_edge_cases(
            rng, rng.choice(["BUY", "SELL"]), "buy", "", None
        ),
        "price_mills": _sample_with_edge_cases(rng, mills, -20, 1_200, None),
        "shares": _sample_with_edge_cases(rng, rng.randint(1, 9), 0, -3, None),
        "epoch_seconds": _sample_with_edge_cases(
            rng, seconds, -1, 0, 4_102_444_799, 4_102_444_800, 2**62, None
        ),
    }
