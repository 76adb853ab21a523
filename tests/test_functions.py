import statistics
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, timestamp_micros, unix_seconds
from settlecast.functions.arithmetic import stddev_from_sums, sigmoid
from settlecast.functions.clock import (
    timestamp_literal,
    parse_iso_time,
    utc_day,
    utc_month,
)
from settlecast.functions.grid import grid_time, step_index
from settlecast.functions.outcomes import price_bin
from settlecast.functions.text import event_prefix, title_terms
from settlecast.functions.vectors import pack_sequence, unpack_static, unpack_steps
from tests.support import frame

LONGEST_LIFETIME = 7_000 * 365 * 86_400 * 10**6
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate(spark, column, schema, rows):
    return [value for (value,) in frame(spark, schema, *rows).select(column).collect()]


def evaluate_over_lifetimes(spark, column, cases):
    """Evaluate ``column`` for ``(lifetime, x)`` cases, on markets that open at the epoch."""
    times = {
        "open_time": timestamp_micros(lit(0)),
        "close_time": timestamp_micros("life"),
    }
    markets = frame(spark, "life long, x long", *cases).withColumns(times)
    return [value for (value,) in markets.select(column).collect()]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(1, LONGEST_LIFETIME), st.integers(0, 99)), min_size=30
    )
)
@example([(LONGEST_LIFETIME, 99), (7, 57), (100, 29)])
def test_step_index_is_exact_on_both_sides_of_boundary(spark, boundaries):
    cases = [
        (lifetime, lifetime * step // 100 + offset)
        for lifetime, step in boundaries
        for offset in (0, 1)
    ]
    actual = evaluate_over_lifetimes(
        spark, step_index(timestamp_micros("x"), 100), cases
    )
    assert actual == [100 * elapsed // lifetime for lifetime, elapsed in cases]


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(-LONGEST_LIFETIME // 4, LONGEST_LIFETIME), st.integers(0, 99)
        ),
        min_size=30,
    )
)
@example(
    [
        (half_seconds * 50_000_000 + offset, 1)
        for half_seconds in (-3, -1, 1, 3, 5)
        for offset in (-1, 0, 1)
    ]
)
@example([(LONGEST_LIFETIME + 50_000_000 + offset, 99) for offset in (-1, 0, 1)])
def test_grid_time_rounds_exact_offset_half_to_even(spark, cases):
    actual = evaluate_over_lifetimes(
        spark, unix_seconds(grid_time(col("x"), 100)), cases
    )
    assert actual == [
        round(Fraction(lifetime * step, 10**8)) for lifetime, step in cases
    ]


def test_step_index_is_null_for_zero_duration_market(spark):
    assert evaluate_over_lifetimes(spark, step_index("open_time", 100), [(0, 0)]) == [
        None
    ]


@few_examples
@given(st.lists(st.lists(st.integers(-5, 105), min_size=1), min_size=10))
def test_stddev_from_sums_matches_population_stddev(spark, samples):
    sums = [
        (len(prices), sum(prices), sum(price**2 for price in prices))
        for prices in samples
    ]
    stddev = stddev_from_sums(col("n"), col("total"), col("squares"))
    actual = evaluate(spark, stddev, "n long, total double, squares double", sums)
    assert actual == pytest.approx(
        [statistics.pstdev(prices) for prices in samples], abs=1e-12
    )


def test_stddev_from_sums_is_numerically_stable_for_large_counts(spark):
    n = 30_000_000_000
    sums = [(n, 99 * n, 99**2 * n), (n, 99 * n - 1, 99**2 * (n - 1) + 98**2)]
    stddev = stddev_from_sums(col("n"), col("total"), col("squares"))
    actual = evaluate(spark, stddev, "n long, total double, squares double", sums)
    assert actual == [0.0, pytest.approx((n - 1) ** 0.5 / n, rel=1e-9)]


def test_price_bins_are_closed_on_the_right(spark):
    prices = [(price,) for price in (-1, 0, 10, 11, 100, 101, None)]
    actual = evaluate(spark, price_bin(col("price"), 10), "price int", prices)
    assert actual == [None, 0, 0, 1, 9, None, None]


def test_sigmoid_handles_extreme_margins(spark):
    margins = [(-1e308,), (0.0,), (1e308,)]
    assert evaluate(spark, sigmoid(col("margin")), "margin double", margins) == [
        0.0,
        0.5,
        1.0,
    ]


def test_cutoffs_and_dates_use_utc_regardless_of_session_timezone(spark):
    new_year = timestamp_literal("2025-01-01")
    before_epoch = timestamp_literal("1969-12-31T23:59:59.999999")
    actual = spark.range(1).select(
        unix_seconds(new_year),
        unix_seconds(timestamp_literal("2025-01-01T02:00:00+02:00")),
        utc_month(new_year),
        utc_day(before_epoch),
        utc_day(lit(None).cast("timestamp")),
    )
    assert actual.first() == (
        1_735_689_600,
        1_735_689_600,
        "2025-01",
        "1969-12-31",
        "unknown",
    )


def test_parse_iso_time_accepts_only_complete_valid_timestamps(spark):
    cases = {
        "1970-01-01T00:00:10": 10,
        "1970-01-01T00:00:10Z": 10,
        "1970-01-01T18:00:00+18:00": 0,
        "1970-01-01T00:00:00-05:30": 19_800,
        "1970-01-01T00:00:00+18:01": None,
        "1970-02-30T00:00:00Z": None,
        "1970-01-01T00:00:00Z\n": None,
        "1970-01-01": None,
    }
    seconds = unix_seconds(parse_iso_time(col("text")))
    assert evaluate(spark, seconds, "text string", zip(cases)) == list(cases.values())


def test_event_prefix_extracts_leading_uppercase_letters_and_digits(spark):
    tickers = ["QZ12AB-24X", "QZab", "ÄB", " QZ", "", None]
    actual = evaluate(spark, event_prefix(), "event_ticker string", zip(tickers))
    assert actual == ["QZ12AB", "QZ", *["independent"] * 4]


def test_title_tokenization_is_unicode_aware(spark):
    cases = {
        "Will X beat x_1, at 20°C?": ["will", "beat", "x_1", "at", "20"],
        "CAFÉ cafés": ["café", "cafe"],
        "ΟΔΟΣ İzmir": ["οδος", "zmir"],
        "予測 \U0001d400 \U0001d400\U0001d401": ["予測", "\U0001d400\U0001d401"],
        None: [],
    }
    assert evaluate(spark, title_terms(), "title string", zip(cases)) == list(
        cases.values()
    )


def test_pack_unpack_round_trip_preserves_values_and_nulls(spark):
    seq = [[0.1, None], [0.3, 0.4], [0.5, 0.6]]
    static = [None, 2.0]
    packed_df = frame(
        spark, "seq array<array<double>>, static array<double>", (seq, static)
    ).select(pack_sequence().alias("packed"))
    row = packed_df.select(
        "packed", unpack_steps("packed", 2), unpack_static("packed")
    ).first()
    assert row == ([0.1, None, 0.3, 0.4, 0.5, 0.6, None, 2.0], seq[:2], static)
