"""Market categorization using a prioritized rule table.

A rule matches when its text is a literal, case-sensitive substring of the series name.
The match with the lowest priority value is applied; unmatched series default to ``Other``.
"""

import json
import zlib
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    desc,
    explode,
    flatten,
    from_json,
    lit,
    min_by,
    sequence,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from settlecast.functions.outcomes import is_eligible, outcome_label
from settlecast.functions.text import event_prefix
from settlecast.operators.ordering import global_window
from settlecast.sources import schemas
from settlecast.sources.small import collect_if_small

FALLBACK_CATEGORY = "Other"
MAX_INLINE_RULES = 5_000


class CategoryRules:
    """Applies a rule table to any DataFrame with an ``event_prefix`` column.

    Up to ``max_inline`` rules are inlined in the query plan, which avoids a shuffle and any skew
    from a dominant series. Larger rule tables are joined against the distinct series.
    """

    def __init__(self, rules: DataFrame, max_inline: int = MAX_INLINE_RULES) -> None:
        self._rules = rules
        self._max_inline = max_inline

    def categorize(self, df: DataFrame) -> DataFrame:
        """Add ``category``, ``topic`` and ``subtopic`` from the best matching rule."""
        if self._inline_winner is not None:
            with_rule = df.withColumn("_rule", self._inline_winner)
        else:
            best_rules = (
                self.matches(df.select("event_prefix").distinct())
                .groupBy("event_prefix")
                .agg(min_by(struct(*self._rules.columns), "priority").alias("_rule"))
            )
            with_rule = df.join(best_rules, "event_prefix", "left")
        category = coalesce("_rule.group_label", lit(FALLBACK_CATEGORY)).alias(
            "category"
        )
        return with_rule.select(*df.columns, category, "_rule.topic", "_rule.subtopic")

    def matches(self, series: DataFrame) -> DataFrame:
        """Return all matching rules for the distinct ``event_prefix`` values in ``series``.

        Each name is exploded into substrings of every length found in the rules, which turns the
        substring search into an equi-join.
        """
        (lengths,) = self._rules.agg(collect_set(F.length("prefix"))).first()
        name = col("event_prefix")
        substrings = transform(
            lit(lengths).cast("array<int>"),
            lambda length: transform(
                sequence(lit(1), F.length(name)),
                lambda start: name.substr(start, length),
            ),
        )
        candidates = series.select(
            name, explode(array_distinct(flatten(substrings))).alias("prefix")
        )
        return candidates.join(self._rules, "prefix")

    @cached_property
    def _inline_winner(self) -> Column | None:
        rules = collect_if_small(self._rules, self._max_inline)
        return None if rules is None else _best_matching_rule(rules)


def _best_matching_rule(rules: Sequence[Row]) -> Column:
    """Look up the best matching rule for ``event_prefix`` in an inlined hash index.

    Rules are bucketed by the CRC32 of their leading characters, so each position in a name is
    checked against one small bucket instead of every rule.
    """
    key_len = min((len(rule.prefix) for rule in rules), default=0)
    buckets = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        buckets[zlib.crc32(rule.prefix[:key_len].encode()) % len(buckets)].append(
            rule.asDict()
        )
    index = from_json(
        lit(json.dumps(buckets)), ArrayType(ArrayType(schemas.CATEGORY_RULES))
    )

    def find_best_match(name: Column) -> Column:
        hits = transform(
            sequence(lit(1), F.length(name)),
            lambda start: index[crc32(name.substr(start, lit(key_len))) % len(buckets)],
        )
        # Rule structs are ordered by their first field, which is the priority.
        return array_min(
            F.filter(flatten(hits), lambda rule: name.contains(rule["prefix"]))
        )

    # Bind the name through a single-element array so it is evaluated once, not once per use.
    return transform(array("event_prefix"), find_best_match)[0]


def market_categories(markets: DataFrame, rules: CategoryRules) -> DataFrame:
    """Return each market's series, category, topic and subtopic."""
    return rules.categorize(
        markets.select("ticker", event_prefix().alias("event_prefix"))
    )


def category_distribution(markets: DataFrame, rules: CategoryRules) -> DataFrame:
    """Return the count, share and YES rate of eligible markets per category, largest first."""
    per_category = (
        rules.categorize(_eligible_series(markets))
        .groupBy("category")
        .agg(F.sum("n_markets").alias("n_markets"), F.sum("n_yes").alias("n_yes"))
    )
    total_markets = F.sum("n_markets").over(global_window())
    return per_category.select(
        "category",
        "n_markets",
        (col("n_yes") / col("n_markets")).alias("yes_rate"),
        (100 * col("n_markets") / total_markets).alias("pct"),
        (F.sum("n_yes").over(global_window()) / total_markets).alias(
            "overall_yes_rate"
        ),
    ).orderBy(desc("n_markets"), "category")


def event_prefix_coverage(markets: DataFrame, rules: CategoryRules) -> DataFrame:
    """Report the applied rule and any category conflict for each series with eligible markets."""
    series = _eligible_series(markets)
    match_summary = (
        rules.matches(series)
        .groupBy("event_prefix")
        .agg(
            min_by("group_label", "priority").alias("category"),
            count("*").alias("n_rules"),
            F.min("priority").alias("winning_priority"),
            (F.min("group_label") != F.max("group_label")).alias("conflicting"),
        )
    )
    return series.join(match_summary, "event_prefix", "left").select(
        "event_prefix",
        coalesce("category", lit(FALLBACK_CATEGORY)).alias("category"),
        "n_markets",
        (col("n_yes") / col("n_markets")).alias("yes_rate"),
        coalesce("n_rules", lit(0)).alias("n_rules"),
        "winning_priority",
        coalesce("conflicting", lit(False)).alias("conflicting"),
    )


def check_examples(examples: DataFrame, rules: CategoryRules) -> DataFrame:
    """Categorize ``(event_ticker, expected)`` examples and flag those that match ``expected``."""
    actual = rules.categorize(examples.withColumn("event_prefix", event_prefix()))
    return actual.withColumn("as_expected", col("category").eqNullSafe(col("expected")))


def _eligible_series(markets: DataFrame) -> DataFrame:
    return (
        markets.where(is_eligible())
        .groupBy(event_prefix().alias("event_prefix"))
        .agg(count("*").alias("n_markets"), F.sum(outcome_label()).alias("n_yes"))
    )
