"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Two fixed rules reject texts that are too short or too repetitive. The other rules have cutoffs that
tighten together over a sequence of levels. A labelled holdout set selects a level for each stratum,
following Learn then Test (Angelopoulos et al., 2021):

1. For each level, an exact binomial test checks whether it rejects more than the allowed fraction
   of the stratum's good documents.
2. Levels are tested from loosest to strictest, stopping at the first that fails, and the error
   probability is split equally across strata (Bonferroni correction). With the stated confidence,
   the bound therefore holds simultaneously for all passing levels in all strata.
3. Among the passing levels, the one that misclassifies the fewest labelled documents is selected.

The guarantee covers good documents that pass the fixed rules, and assumes that the labelled
documents were sampled independently from their stratum.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from settlecast.errors import InvalidSettingError
from settlecast.llm.binomial import binomial_cdf
from settlecast.llm.joins import approx_semi_join
from settlecast.llm.tasks import sanitize_text, with_computed_columns
from settlecast.llm.words import Words, hash_columns, sliding_windows
from settlecast.operators.skew import fits_broadcast
from settlecast.session import get_shuffle_partitions
from settlecast.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Level 0 applies no cutoff, level 1 the loosest and the last level the strictest.
N_LEVELS = 24

MAX_SALTS = 256

# Character classes counted within the words of a text.
CHAR_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_upper": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}]",
}
REPETITION_METRICS = ("n_dup_lines", "n_repeat_words", "n_doubled_words")
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    *CHAR_COUNT_PATTERNS,
    "n_lines",
    *REPETITION_METRICS,
)


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a text when ``measure / per`` exceeds the selected level's cutoff."""

    name: str
    measure: str
    per: str
    loosest: float
    strictest: float

    def cutoff(self, level: int) -> float:
        """Return the cutoff at ``level``, decreasing geometrically from level 1 to the last."""
        return self.loosest * (self.strictest / self.loosest) ** (
            (level - 1) / (N_LEVELS - 1)
        )

    def first_rejecting_level(self) -> Column:
        """Return the loosest level that rejects a row's metrics, or ``N_LEVELS + 1`` if none."""
        ratio = zeroifnull(try_divide(self.measure, self.per))
        cutoffs = lit([self.cutoff(level) for level in range(1, N_LEVELS + 1)])
        return F.size(F.filter(cutoffs, lambda cutoff: ratio <= cutoff)) + 1


RULES = (
    Rule("symbols", "n_symbols", "n_words", 2.0, 0.01),
    Rule("capitals", "n_upper", "word_chars", 0.9, 0.05),
    Rule("non_letters", "n_non_letters", "word_chars", 0.9, 0.15),
    Rule("long_words", "word_chars", "n_words", 30.0, 8.0),
    Rule("short_words", "n_words", "word_chars", 0.75, 0.3),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.9, 0.25),
    Rule("doubled_words", "n_doubled_words", "n_words", 0.8, 0.05),
)


@dataclass(frozen=True)
class Calibration:
    """A stratum's selected level, strictest passing level, and selected level's holdout counts."""

    level: int
    cleared_level: int
    n_good: int
    n_good_rejected: int
    n_bad: int
    n_bad_rejected: int


@dataclass(frozen=True)
class Thresholds:
    """Calibrated levels for strata with enough labels. Other strata use only the fixed rules.

    ``strata`` is checkpointed, with a ``stratum`` column followed by the ``Calibration`` fields.
    """

    stratum: str
    rules: Sequence[Rule]
    strata: DataFrame

    @property
    def by_stratum(self) -> Mapping[str, Calibration]:
        """The calibration of each stratum, collected to the driver for inspection."""
        return {name: Calibration(*values) for name, *values in self.strata.collect()}


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``QUALITY_METRICS`` columns and a ``base_failed`` flag for the two fixed rules.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored; ``n_dup_lines`` counts duplicates of earlier lines. ``n_repeat_words`` counts words
    in 8-grams that repeat within the text, and ``n_doubled_words`` counts words equal to the
    previous word. Null or empty texts get zero for every metric and fail.
    """
    schema = ", ".join(f"{name} long" for name in QUALITY_METRICS)
    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeats > MAX_REPEAT_PERCENT * n_words)
    return with_computed_columns(
        docs, sanitize_text(), schema, _compute_metrics
    ).withColumn("base_failed", failed)


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> Thresholds:
    """Calibrate levels on all documents marked good (1) or bad (0) in ``labels (doc_id, quality)``.

    Null labels are ignored, and a document with both labels counts as good. The null stratum and
    strata with too few good documents for any level to pass get no cutoffs, because reusing another
    stratum's cutoffs could reject all their good documents.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise InvalidSettingError(
            "the false rejection rate and the confidence lie inside (0, 1)"
        )
    valid_labels = labels.where(col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good")
    )
    projected = docs.select(
        "doc_id", "text", col(stratum).cast("string").alias("stratum")
    )
    doc_id = col("doc_id").cast("string")
    likely_labelled = approx_semi_join(projected, doc_id, valid_labels.select(doc_id))
    passing = add_quality_metrics(likely_labelled).where(~col("base_failed"))
    first_level = array_min(array(*(rule.first_rejecting_level() for rule in rules)))
    holdout = passing.select("doc_id", "stratum", first_level.alias("level")).distinct()
    labelled = holdout.join(doc_labels, "doc_id")
    counts = materialize(labelled.groupBy("stratum", "good", "level").count())

    testable, n_testable = _testable_strata(counts, max_false_rejection, confidence)
    alpha = (1 - confidence) / max(n_testable, 1)
    calibrations = _choose_levels(
        counts.join(testable, "stratum"), max_false_rejection, alpha
    )
    return Thresholds(stratum, rules, materialize(calibrations))


def choose_level(
    counts: Counter, max_false_rejection: float, alpha: float
) -> Calibration:
    """Calibrate one stratum from document counts keyed by ``(good, first rejecting level)``.

    Ties are broken by taking the middle level, which leaves a margin on both sides.
    """
    good, bad = (
        np.cumsum([counts[label, level] for level in range(N_LEVELS + 2)]).tolist()
        for label in (True, False)
    )
    p_values = binomial_cdf(good[N_LEVELS], good[-1], max_false_rejection)
    max_level = 0
    while max_level < N_LEVELS and p_values[good[max_level + 1]] <= alpha:
        max_level += 1
    losses = [good[level] - bad[level] for level in range(max_level + 1)]
    best_levels = [level for level, loss in enumerate(losses) if loss == min(losses)]
    level = best_levels[(len(best_levels) - 1) // 2]
    return Calibration(level, max_level, good[-1], good[level], bad[-1], bad[level])


def evaluate_quality(docs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add quality metrics, ``failed_rules`` (the calibrated rules a text fails) and ``kept``."""
    levels = thresholds.strata.select(
        col("stratum").alias("name"), col("level").alias("chosen")
    )
    metrics = add_quality_metrics(docs)
    joined, levels = _join_strata(
        metrics, levels, metrics[thresholds.stratum].cast("string")
    )
    level = zeroifnull(levels["chosen"])
    failed = [
        when(rule.first_rejecting_level() <= level, rule.name)
        for rule in thresholds.rules
    ]
    evaluated = joined.withColumn("failed_rules", array_compact(array(*failed)))
    evaluated = evaluated.drop(*(levels[name] for name in levels.columns))
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (F.size("failed_rules") == 0)
    )


def drop_low_quality(docs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    packed = docs.select(struct("*").alias("unchanged_row"), "text", thresholds.stratum)
    return evaluate_quality(packed, thresholds).where("kept").select("unchanged_row.*")


def _join_strata(
    docs: DataFrame, levels: DataFrame, stratum: Column
) -> tuple[DataFrame, DataFrame]:
    """Left join ``levels`` on stratum; return the result and the possibly salted ``levels``.

    Broadcast ``levels`` when it fits, to avoid shuffling the texts. Otherwise use a salted join.
    """
    if fits_broadcast(levels):
        return docs.join(broadcast(levels), stratum == levels["name"], "left"), levels
    n_salts = min(get_shuffle_partitions(docs.sparkSession), MAX_SALTS)
    levels = levels.withColumn("salt", explode(sequence(lit(0), lit(n_salts - 1))))
    condition = (stratum == levels["name"]) & (
        pmod(F.hash(docs["text"]), n_salts) == levels["salt"]
    )
    return docs.join(levels.hint("merge"), condition, "left"), levels


def _testable_strata(
    counts: DataFrame, max_false_rejection: float, confidence: float
) -> tuple[DataFrame, int]:
    """Return the strata large enough to pass the test with no false rejections, and their count.

    Strata are added largest first, since each one lowers the per-stratum significance level. Only
    distinct sizes are collected, and ``n`` labels produce fewer than ``sqrt(2 * n)`` of those.
    """
    sizes = (
        counts.where("good")
        .dropna()
        .groupBy("stratum")
        .agg(F.sum("count").alias("n_good"))
    )
    histogram = sorted(sizes.groupBy("n_good").count().collect(), reverse=True)
    n_testable = 0
    for n_good in (size for size, n_strata in histogram for _ in range(n_strata)):
        if (1 - max_false_rejection) ** n_good > (1 - confidence) / (n_testable + 1):
            break
        n_testable += 1
    largest = sizes.orderBy(desc("n_good"), "stratum").limit(n_testable)
    return largest.select("stratum"), n_testable


def _choose_levels(
    counts: DataFrame, max_false_rejection: float, alpha: float
) -> DataFrame:
    """Return one calibration row per stratum in ``counts (stratum, good, level, count)``."""

    def calibrate_batch(histograms: pa.Array) -> list[tuple[int, ...]]:
        calibrations = []
        for histogram in histograms:
            level_counts = Counter(
                {(row["good"], row["level"]): row["count"] for row in histogram.as_py()}
            )
            calibrations.append(
                astuple(choose_level(level_counts, max_false_rejection, alpha))
            )
        return list(zip(*calibrations))

    histogram_col = collect_list(struct("good", "level", "count")).alias("cells")
    schema = ", ".join(f"{name} long" for name in Calibration.__dataclass_fields__)
    by_stratum = counts.groupBy("stratum").agg(histogram_col)
    return with_computed_columns(
        by_stratum, col("cells"), schema, calibrate_batch
    ).drop("cells")


def _compute_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    matches = [
        pc.count_substring_regex(words.spellings, pattern)
        for pattern in CHAR_COUNT_PATTERNS.values()
    ]
    per_word_counts = [pc.utf8_length(words.spellings), *matches]
    char_counts = [
        words.sum_by_text(count.to_numpy()).astype(np.int64)
        for count in per_word_counts
    ]
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    n_lines, n_distinct = np.array(
        [(len(lines), len(set(lines))) for lines in lines_by_text]
    ).T
    is_doubled = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    n_doubled = np.bincount(words.owners[1:][is_doubled], minlength=len(texts))
    repetition_counts = [n_lines - n_distinct, _count_repeated_words(words), n_doubled]
    return [words.counts(), *char_counts, n_lines, *repetition_counts]


def _count_repeated_words(words: Words) -> np.ndarray:
    first_text_ids, *_, last_text_ids = sliding_windows(words.owners, REPEAT_WINDOW)
    starts = np.flatnonzero(first_text_ids == last_text_ids)
    hashes = hash_columns(
        [first_text_ids, *sliding_windows(words.codes, REPEAT_WINDOW)]
    )[starts]
    repeated_starts = starts[pd.Series(hashes).duplicated(keep=False).to_numpy()]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(words.owners[is_repeated], minlength=words.n_texts)
