"""All keys and passwords in this file are synthetic test data."""

import hashlib
import itertools
import math
import random
import re
import string

import pytest
from pyspark.sql.functions import col, lit, sequence

from settlecast.llm import queries, secret_scan
from settlecast.llm.expressions import cumulative_sum
from settlecast.sources.small import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
FRAGMENTS = [
    *("password", "PassWd", "secret", "TOKEN", "api_key", "apikey", "toKen", "ſecret"),
    *(
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "é🙂",
        "abc",
        "x.y",
        "AKIA",
        "Q7" * 4,
        "0a1b2c3d4e5f",
    ),
]


def make_samples_df(spark, rows):
    records = [{"token": token, "is_secret": label} for token, label in rows]
    return create_small_df(spark, records, "token string, is_secret boolean")


def test_pattern_spans_match_reference_regexes(spark, sample_texts, folder_of):
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *sample_texts, "é token=abcdef1 " * 2000]
    texts += ["".join(rng.choices(FRAGMENTS, k=200)) for _ in range(300)]
    texts += ["AKIA" + "A" * 15, "AKIA" + "A" * 16, "f" * 23, "f" * 24, "token=abcde"]
    rows = sorted(queries.secret_spans(spark, folder_of(texts)).collect())
    for row, text in zip(rows, texts, strict=True):
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, min_length)) in enumerate(
                REFERENCE_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        spans = [span for *_, span in matches]
        assert row[1:4] == tuple(
            sum(rank == match_rank for _, match_rank, _ in matches) for rank in range(3)
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span and "random" not in span
        ] == spans


def test_model_distinguishes_unseen_keys_from_identifiers(spark):
    corpus = documents(spark, [generate_text(seed, 300) for seed in range(100)])
    model = secret_scan.train_randomness_model(secret_scan.samples_from_corpus(corpus))
    rng, digits = random.Random(6), string.digits
    alphabets = [
        string.ascii_letters + digits,
        string.ascii_uppercase + digits,
        "abcdef" + digits,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 40)))
        for _ in range(300)
    ]
    phrases = [generate_text(seed, 6) for seed in range(1000, 1100)]
    identifiers = [
        *(phrase.replace(" ", "_") for phrase in phrases),
        *(phrase.title().replace(" ", "") for phrase in phrases),
        *(str(rng.getrandbits(64)) for _ in range(100)),
    ]
    docs = documents(spark, [f"née {token}." for token in keys + identifiers])
    detected = collect_by_doc_id(secret_scan.scan_secrets(docs, model), "secrets")
    flagged = [
        ("random", 4, 4 + len(x), x) in spans
        for x, spans in zip(keys + identifiers, detected)
    ]
    assert sum(flagged[:300]) >= 294 and sum(flagged[300:]) <= 3


@pytest.mark.parametrize(
    "rows", [[], [("abc", True), (None, False), ("", True), ("x", None)]]
)
def test_model_flags_nothing_unless_trained_on_both_classes(spark, rows):
    model = secret_scan.train_randomness_model(make_samples_df(spark, rows))
    docs = documents(spark, ["q8Zr2LxV0pWm7KdT5nYb"])
    assert collect_by_doc_id(secret_scan.scan_secrets(docs, model), "secrets") == [[]]


@pytest.mark.parametrize("n_amounts", [1, 255, 256, 257, 700])
def test_cumulative_sum_returns_running_totals(spark, n_amounts):
    amounts = sequence(lit(1), lit(n_amounts))
    (totals,) = spark.range(1).select(cumulative_sum(amounts)).first()
    assert totals == list(itertools.accumulate(range(1, n_amounts + 1)))


def test_log_likelihood_ratio_matches_reference_markov_chains(spark):
    rng = random.Random(5)
    n_states = secret_scan.N_STATES
    keys = ["".join(rng.choices(secret_scan.ALPHABET, k=24)) for _ in range(320)]
    identifiers = [generate_text(seed, 4).replace(" ", "_") for seed in range(320)]

    def log_likelihood(token, train_tokens):
        bigrams = [
            bigram
            for sample in train_tokens
            for bigram in itertools.pairwise(f"^{sample}")
        ]
        transition_probs = (
            (bigrams.count(bigram) + 1 / n_states)
            / (sum(other[0] == bigram[0] for other in bigrams) + 1)
            for bigram in itertools.pairwise(f"^{token}")
        )
        return sum(math.log(0.95 * prob + 0.05 / n_states) for prob in transition_probs)

    samples = [
        {"token": token, "is_secret": token in keys}
        for token in keys[20:] + identifiers[20:]
    ]
    model = secret_scan.train_randomness_model(
        create_small_df(spark, samples, "token string, is_secret boolean")
    )
    holdout = keys[:20] + identifiers[:20]
    result = documents(spark, holdout).withColumn("ratio", model.log_ratio(col("text")))
    expected = [
        log_likelihood(token, keys[20:]) - log_likelihood(token, identifiers[20:])
        for token in holdout
    ]
    assert collect_by_doc_id(result, "ratio") == pytest.approx(expected, abs=0.005)


def test_minimum_candidate_length_is_configurable(spark):
    flag_all_model = secret_scan.RandomnessModel([1.0] * secret_scan.N_STATES**2)
    docs = documents(spark, [f"{'Zq' * 5} and {'Zq' * 8}"])
    for settings, lengths in [
        ({}, [16]),
        ({"min_chars": 10}, [10, 16]),
        ({"min_chars": 17}, []),
    ]:
        (spans,) = collect_by_doc_id(
            secret_scan.scan_secrets(docs, flag_all_model, **settings), "secrets"
        )
        assert [len(span.value) for span in spans] == lengths
