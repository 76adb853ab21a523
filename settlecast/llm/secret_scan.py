"""Detect credentials in text using known patterns and a randomness model.

Two first-order character Markov models are trained on labelled samples, one on random strings and
one on ordinary identifiers. A long run of key characters is flagged as a secret if its
log-likelihood ratio favours the first model. This detects keys in unknown formats while avoiding
an entropy threshold's false positives on long names, paths and numbers.

Training and scanning use only DataFrame expressions, and scanning requires no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    elt,
    exists,
    explode,
    get,
    initcap,
    isnotnull,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sha2,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from settlecast.llm.expressions import constant_array, let, cumulative_sum
from settlecast.llm.sampling import bounded_sample

# Patterns for assignments to secret-like names, cloud access keys and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
LONG_HEX_PATTERN = r"[0-9a-f]{24,}"

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

# The models score maximal runs of these characters. State 0 is the start or any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
CANDIDATE_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}"
MIN_CANDIDATE_CHARS = 16
N_STATES = len(ALPHABET) + 1

# Uniform smoothing weight for each transition; caps one character's contribution to the score.
SMOOTHING_WEIGHT = 0.05

# In nats: odds of about 3,000 to 1.
MIN_LOG_RATIO = 8.0


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios, indexed by ``previous * N_STATES + next``."""

    log_ratios: Sequence[float]

    def log_ratio(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio of random string to identifier, in nats."""
        table = constant_array(self.log_ratios, "double")
        return aggregate(
            _transition_indices(token), lit(0.0), lambda acc, index: acc + table[index]
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train on the transition counts of all ``samples (token, is_secret)``, ignoring nulls.

    If either class is missing, return a neutral model that flags nothing.
    """
    transitions = samples.dropna(subset=["token", "is_secret"]).select(
        "is_secret", explode(_transition_indices(col("token"))).alias("cell")
    )
    transition_counts = transitions.groupBy("is_secret", "cell").count().collect()
    secret_counts, identifier_counts = (
        Counter(
            {
                index: n
                for is_secret, index, n in transition_counts
                if is_secret == label
            }
        )
        for label in (True, False)
    )
    if not (secret_counts and identifier_counts):
        return RandomnessModel([0.0] * N_STATES**2)
    prob_pairs = zip(
        _transition_probabilities(secret_counts),
        _transition_probabilities(identifier_counts),
    )
    return RandomnessModel(
        [
            round(math.log(p_secret / p_identifier), 4)
            for p_secret, p_identifier in prob_pairs
        ]
    )


def samples_from_corpus(docs: DataFrame, max_documents: int = 300) -> DataFrame:
    """Generate synthetic labelled samples from at most ``max_documents`` full texts.

    Use this when no labelled data is available. Each phrase of up to three words yields an
    identifier in a common naming style, and a random string in a common key encoding derived from
    the phrase's digest.
    """
    texts = bounded_sample(docs.select("text"), max_documents)
    phrases = regexp_extract_all(
        "text", lit(r"\b[A-Za-z]{1,30}(?: [A-Za-z]{1,30}){0,2}\b"), 0
    )
    phrase = col("phrase")
    words = lower(phrase)
    checksum = crc32(phrase).cast("string")
    identifiers = [
        *(translate(words, " ", separator) for separator in ("", "_", "-", "/")),
        translate(initcap(phrase), " ", ""),
        translate(upper(phrase), " ", "_"),
        concat_ws("_", translate(words, " ", "_"), right(checksum, lit(2))),
        concat_ws("-", checksum, right(checksum, lit(4))),
    ]
    digest = sha2(phrase, 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/", "")
    keys = [
        digest,
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    ]

    def choose_variant(variants: Sequence[Column]) -> Column:
        return elt(pmod(F.hash(phrase), len(variants)) + 1, *variants)

    key = left(choose_variant(keys), lit(24))
    sample_pair = stack(lit(2), choose_variant(identifiers), lit(False), key, lit(True))
    distinct_phrases = texts.select(explode(phrases).alias("phrase")).distinct()
    return distinct_phrases.select(sample_pair.alias("token", "is_secret"))


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_chars: int = MIN_CANDIDATE_CHARS,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end, value)`` sorted by start and then kind.

    Offsets are zero-based code points with an exclusive end. The patterns and the model run
    independently, so findings of different kinds can overlap. Null and empty texts have no
    findings. The model only scores runs of at least ``min_chars`` characters.
    """
    text = coalesce("text", lit(""))
    candidate_pattern = CANDIDATE_PATTERN % max(min_chars, 1)

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_CHARS
        )

    spans = concat(
        _match_spans(text, 0, ASSIGNMENT_PATTERN, has_long_value),
        _match_spans(text, 1, ACCESS_KEY_PATTERN, isnotnull),
        _match_spans(text, 2, LONG_HEX_PATTERN, isnotnull),
        _match_spans(
            text,
            3,
            candidate_pattern,
            lambda token: model.log_ratio(token) >= min_log_ratio,
        ),
    )
    kinds = lit([*PATTERN_KINDS, MODEL_KIND])

    def label_span(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "value"))
        return struct(kinds[span.rank].alias("kind"), *fields)

    return docs.withColumn("secrets", transform(sort_array(spans), label_span))


def _match_spans(
    text: Column, rank: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the regex matches that satisfy ``predicate`` as ``(start, rank, end, value)``.

    Spark does not return offsets with the matches, so they are recovered by splitting the text on
    the pattern and taking a cumulative sum of the gap and match lengths.
    """
    schema = "array<struct<start: int, rank: int, end: int, value: string>>"

    def evaluate_match(match: Column) -> Column:
        return struct(match.alias("value"), predicate(match).alias("passed"))

    def segment_length(gap: Column, match: Column) -> Column:
        return length(gap) + length(match.value)

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match.value)
        return when(match.passed, struct(start, lit(rank), end, match.value))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_sum(zip_with(gaps, matches, segment_length))
        spans = array_compact(zip_with(matches, ends, build_span)).cast(schema)
        any_passed = exists(matches, lambda match: match.passed)
        return when(any_passed, spans).otherwise(array().cast(schema))

    return let(
        transform(regexp_extract_all(text, lit(pattern), 0), evaluate_match),
        locate_matches,
    )


def _transition_indices(token: Column) -> Column:
    """Return the transition table index of each (previous, current) character pair."""
    state_lookup = constant_array(
        (ALPHABET.find(chr(code)) + 1 for code in range(128)), "int"
    )

    def to_state(character: Column) -> Column:
        return zeroifnull(get(state_lookup, F.ascii(character)))

    def to_indices(states: Column) -> Column:
        prev_states = F.slice(array_prepend(states, 0), 1, size(states))
        return zip_with(
            prev_states, states, lambda prev, current: prev * N_STATES + current
        )

    return let(transform(split(token, ""), to_state), to_indices)


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return the smoothed probability of each transition, conditioned on its source state."""
    probs = []
    for row_start in range(0, N_STATES**2, N_STATES):
        row = [counts[row_start + state] + 1 / N_STATES for state in range(N_STATES)]
        probs += [
            (1 - SMOOTHING_WEIGHT) * n / sum(row) + SMOOTHING_WEIGHT / N_STATES
            for n in row
        ]
    return probs
