import logging
import random

import pytest

from settlecast.operators.categories import event_prefix_coverage, market_categories
from settlecast.plans.ingest import check_categories
from settlecast.sources import schemas
from tests.support import (
    collect_by_key,
    append_parquet_file,
    market,
    make_markets_df,
    read_report,
    make_rule_records,
    make_category_rules,
)

parametrize_inline_and_joined = pytest.mark.parametrize(
    "max_inline", [1_000, 0], ids=["inline", "joined"]
)


def categories(spark, event_tickers, rules, max_inline):
    markets = make_markets_df(
        spark, [market(str(i), event_ticker=t) for i, t in enumerate(event_tickers)]
    )
    by_ticker = collect_by_key(
        market_categories(
            markets, make_category_rules(spark, *rules, max_inline=max_inline)
        )
    )
    return [by_ticker[str(i)].category for i in range(len(event_tickers))]


@parametrize_inline_and_joined
def test_first_matching_substring_rule_takes_precedence(spark, max_inline):
    rng = random.Random(1)

    def random_name(max_length):
        return "".join(rng.choices("ABC1", k=rng.randint(2, max_length)))

    rules = [(random_name(6), f"category {i}") for i in range(40)]
    prefixes = [random_name(12) for _ in range(300)] + ["A"]
    expected = [
        next((c for pattern, c in rules if pattern in p), "Other") for p in prefixes
    ]
    assert "Other" in expected
    assert categories(spark, prefixes, rules, max_inline) == expected


@parametrize_inline_and_joined
def test_rules_match_literally_on_event_prefix_only(spark, max_inline):
    rules = [
        ("A.C", "dot"),
        ("A_C", "one"),
        ("A%", "any"),
        ("abc", "lower"),
        ("XY", "suffix"),
    ]
    assert categories(spark, ["ABC-XY"], rules, max_inline) == ["Other"]


@parametrize_inline_and_joined
def test_empty_pattern_matches_everything(spark, max_inline):
    rules = [("AB", "first"), ("", "rest"), ("CD", "hidden")]
    assert categories(spark, ["XAB", "CD", None], rules, max_inline) == [
        "first",
        "rest",
        "rest",
    ]


def test_category_defaults_to_other_without_rules(spark):
    assert categories(spark, ["AB"], [], 1_000) == ["Other"]


def test_coverage_counts_duplicate_rules_and_flags_conflicts(spark):
    rules = make_category_rules(
        spark, ("RAIN", "Weather"), ("CUP", "Sports"), ("CUP", "Sports")
    )
    prefixes = ["CUPCUP", "RAINCUP", "ELSE"]
    markets = make_markets_df(
        spark, [market(prefix, event_ticker=prefix) for prefix in prefixes]
    )
    coverage = collect_by_key(event_prefix_coverage(markets, rules), "event_prefix")
    assert [coverage[prefix][4:] for prefix in prefixes] == [
        (2, 1, False),
        (3, 0, True),
        (0, None, False),
    ]


def test_mismatched_example_is_reported_without_failing(spark, tmp_path, caplog):
    markets_path = append_parquet_file(
        tmp_path / "markets", schemas.MARKETS, [market("a", event_ticker="CUP")]
    )
    rules_path = append_parquet_file(
        tmp_path / "rules", schemas.CATEGORY_RULES, make_rule_records(("CUP", "Sports"))
    )
    examples = {"QZCUP-25": "Sports", "QZRAIN": "Weather"}

    distribution = check_categories(
        spark, markets_path, rules_path, examples, str(tmp_path)
    )

    assert distribution.collect() == [("Sports", 1, 1.0, 100.0, 1.0)]
    warnings = [
        record.message for record in caplog.records if record.levelno == logging.WARNING
    ]
    assert warnings == ["QZRAIN is Other, not Weather"]
    assert [row["as_expected"] for row in read_report(tmp_path / "examples")] == [
        "true",
        "false",
    ]
