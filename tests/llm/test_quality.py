import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, lit, when, xxhash64

from settlecast.llm import quality, queries
from settlecast.llm.binomial import binomial_cdf
from settlecast.sources.small import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    collect_by_doc_id,
    generate_text,
)


def compute_reference_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_indices = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_indices),
        "base_failed": len(words) < 20 or 100 * len(repeat_indices) > 30 * len(words),
    }


def make_labels_df(spark, rows):
    records = [{"doc_id": doc_id, "quality": label} for doc_id, label in rows]
    return create_small_df(spark, records, "doc_id long, quality int")


def test_quality_metrics_match_reference(spark, sample_texts):
    repeated_phrase = " ".join(f"r{n}" for n in range(15))
    fillers = [
        " ".join(f"w{n}" for n in range(n_words)) for n_words in (19, 20, 69, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        *fillers,
        "a " * 8,
        "a " * 9,
        "a\n \n \na\na \n\xa0\n\xa0",
    ]
    texts += [f"{repeated_phrase} {filler} {repeated_phrase}" for filler in fillers]
    rows = sorted(quality.add_quality_metrics(documents(spark, texts)).collect())
    for row, text in zip(rows, texts, strict=True):
        assert compute_reference_metrics(text or "").items() <= row.asDict().items()


@pytest.mark.parametrize(("n_trials", "chance"), [(0, 0.3), (7, 0.5), (200, 0.05)])
def test_binomial_cdf_matches_cumulative_pmf(n_trials, chance):
    pmf = [
        math.comb(n_trials, k) * chance**k * (1 - chance) ** (n_trials - k)
        for k in range(21)
    ]
    assert binomial_cdf(20, n_trials, chance) == pytest.approx(np.cumsum(pmf), rel=1e-9)


def test_cleared_level_requires_enough_positive_labels():
    for n_good, expected_level in [(58, 0), (59, quality.N_LEVELS)]:
        counts = Counter({(True, quality.N_LEVELS + 1): n_good, (False, 3): 10})
        assert quality.choose_level(counts, 0.05, 0.05).cleared_level == expected_level


def test_false_rejection_bound_holds_when_labels_favor_stricter_levels():
    rng = np.random.default_rng(7)
    level_prob = 0.0102
    n_violations = 0
    chosen_levels = []
    probabilities = [level_prob] * quality.N_LEVELS + [
        1 - level_prob * quality.N_LEVELS
    ]
    for holdout in rng.multinomial(600, probabilities, size=2000):
        counts = Counter({(True, level): n for level, n in enumerate(holdout, 1)})
        counts.update({(False, level): 100 for level in range(1, quality.N_LEVELS + 1)})
        chosen_levels.append(quality.choose_level(counts, 0.05, 0.05).level)
        n_violations += chosen_levels[-1] * level_prob > 0.05
    assert n_violations <= 0.05 * 2000 and np.median(chosen_levels) >= 2


@pytest.mark.parametrize("session", ["spark", "spread_out"])
def test_calibrates_thresholds_per_stratum(request, session):
    spark = request.getfixturevalue(session)
    with_symbols = [
        generate_text(seed, 40).replace(" ", " # ", 12) for seed in range(180)
    ]
    rows = [("code", text, 1) for text in with_symbols[:150]]
    rows += [("news", text, 0) for text in with_symbols[150:]]
    rows += [("news", generate_text(seed, 40), 1) for seed in range(150)]
    rows += [("rare", generate_text(1, 40), 1), (None, generate_text(2, 40), 1)]
    strata, texts, label_values = zip(*rows)
    docs = documents(spark, texts).withColumn("kind", lit(list(strata))[col("doc_id")])
    labels = make_labels_df(
        spark,
        [*enumerate(label_values), (0, 1), (1, 0), (2, None), (None, 0), (9999, 0)],
    )

    thresholds = quality.calibrate(docs, labels, stratum="kind")
    sizes = {
        name: calibration.n_good for name, calibration in thresholds.by_stratum.items()
    }
    assert sizes == {"code": 150, "news": 150}
    assert collect_by_doc_id(
        quality.evaluate_quality(docs, thresholds), "kept"
    ) == list(map(bool, label_values))


def test_calibrates_smallest_of_many_sufficiently_labeled_strata(spark):
    plain, with_symbols = generate_text(0, 25), generate_text(0, 25).replace(
        " ", " # ", 8
    )
    source_id = expr("id div 200")
    position = col("id") % 200
    is_code = source_id == 600
    docs = spark.range(600 * 200 + 190).select(
        col("id").alias("doc_id"),
        when(is_code, "code").otherwise(source_id.cast("string")).alias("source"),
        when(is_code | (position < 5), with_symbols).otherwise(plain).alias("text"),
        (is_code | (position >= 5)).cast("int").alias("quality"),
    )
    thresholds = quality.calibrate(
        docs, docs.select("doc_id", "quality"), stratum="source"
    )
    result = quality.evaluate_quality(docs, thresholds)
    assert result.where(col("kept") != (col("quality") == 1)).count() == 0
    assert len(thresholds.by_stratum) == 601


def test_skips_strata_with_insufficient_error_budget(spark):
    sizes = {"d": 100, "a": 86, "b": 86, "c": 86, "e": 80}
    strata = [name for name, size in sizes.items() for _ in range(size)]
    docs = documents(spark, [generate_text(0, 25)] * len(strata))
    docs = docs.withColumn("lang", lit(strata)[col("doc_id")])
    thresholds = quality.calibrate(
        docs, make_labels_df(spark, enumerate([1] * len(strata)))
    )
    assert sorted(thresholds.by_stratum) == ["a", "b", "c", "d"]


def test_small_stratum_does_not_use_labels_from_other_strata(spark):
    plain, with_symbols = generate_text(0, 25), generate_text(0, 25).replace(
        " ", " # ", 8
    )
    source_id = expr("id div 50")
    position = col("id") % 50
    docs = spark.range(101 * 50).select(
        col("id").alias("doc_id"),
        source_id.alias("source"),
        when((source_id == 100) | (position < 5), with_symbols)
        .otherwise(plain)
        .alias("text"),
        ((source_id == 100) | (position >= 5)).cast("int").alias("quality"),
    )
    thresholds = quality.calibrate(
        docs, docs.select("doc_id", "quality"), stratum="source"
    )
    assert (
        quality.evaluate_quality(docs, thresholds)
        .where("quality = 1 AND NOT kept")
        .isEmpty()
    )


def test_kept_flag_matches_manually_applied_thresholds(spark, data_root):
    data_dir = data_root / "sf0.1"
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    thresholds = quality.calibrate(docs, labels)
    levels = {
        name: calibration.level
        for name, calibration in thresholds.by_stratum.items()
        if calibration.level
    }
    for row in quality.evaluate_quality(docs, thresholds).drop("text").collect():
        rules = quality.RULES if row.lang in levels else ()
        exceeds_cutoff = any(
            row[rule.measure] > rule.cutoff(levels[row.lang]) * row[rule.per]
            for rule in rules
        )
        assert row.kept == (not row.base_failed and not exceeds_cutoff)


def test_applies_only_base_rules_without_labels(spark):
    docs = documents(spark, [None, "short", generate_text(1, 40).upper()]).withColumn(
        "lang", lit("en")
    )
    thresholds = quality.calibrate(docs, make_labels_df(spark, []))
    assert collect_by_doc_id(quality.evaluate_quality(docs, thresholds), "kept") == [
        False,
        False,
        True,
    ]


def test_thresholds_generalize_to_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.1"
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = xxhash64("doc_id") % 2 == 0
    result = quality.evaluate_quality(
        docs, quality.calibrate(docs, labels.where(~is_held_out))
    )
    holdout = result.where(~col("base_failed")).join(
        labels.where(is_held_out), "doc_id"
    )
    pass_rates = holdout.groupBy("lang", "quality").agg(avg(col("kept").cast("int")))
    for _, label, pass_rate in pass_rates.collect():
        assert pass_rate > 0.98 if label else pass_rate < 0.1


def test_quality_filter_is_stricter_than_base_rules(spark, small):
    outcomes = (
        queries.quality_filter_results(spark, small)
        .select("base_failed", "kept")
        .distinct()
    )
    assert set(outcomes.collect()) == {(True, False), (False, False), (False, True)}
