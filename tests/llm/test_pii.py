"""All names, addresses and numbers in this file are synthetic test data."""

import hashlib
import math
import random
import re

import numpy as np
import pytest

from settlecast.llm import pii, queries
from settlecast.llm.pii_gazetteers import Gazetteers
from settlecast.llm.pii_labelers import candidates, is_well_formed
from settlecast.llm.weak_supervision import LabelModel, fit_soft_logistic
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
)


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 12 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda x: max(map(int, x.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *"..@+-  ()\né🙂",
    "a",
    "b.c",
    "0",
    "1.",
    "25",
    "255.",
    "256.",
    "0007.",
    "4111",
    "9034",
]


def generate_labeled_sentence(rng):
    """Return a sentence with one candidate span and its PII kind, or None if it is not PII."""
    gazetteers = Gazetteers()
    fake_name = generate_text(rng.random(), 2).title()
    name = f"{rng.choice(sorted(gazetteers.given_names))} {rng.choice(sorted(gazetteers.surnames))}".title()
    phone = f"{rng.randint(200, 999)}-555-{rng.randint(1000, 9999)}"
    ssn = f"{rng.randint(100, 600)}-{rng.randint(10, 99)}-{rng.randint(1000, 9999)}"
    return rng.choice(
        [
            (f"it was signed by {name} today", "name"),
            (f"we met {name} there", "name"),
            (f"we met {name.split()[0]} {fake_name.split()[0]} there", "name"),
            (f"they sell {fake_name} now", None),
            (f"see the article {fake_name} too", None),
            ("it is under the Apache License now", None),
            (f"please call {phone} soon", "phone"),
            (f"the ssn is {ssn} here", "national_id"),
            (f"your order 9{ssn[1:]} left", None),
            (
                f"who lives at {rng.randint(1, 999)} {fake_name.split()[0]} Street still",
                "address",
            ),
            (f"mail {name.split()[1].lower()} [at] gmail [dot] com please", "email"),
        ]
    )


def test_rule_based_spans_match_reference_regexes(spark, sample_texts, folder_of):
    rng = random.Random(9)
    fuzz_texts = ["".join(rng.choices(FRAGMENTS, k=900)) for _ in range(400)]
    texts = [*EDGE_CASE_TEXTS, *sample_texts, *fuzz_texts]
    rows = sorted(queries.personal_data_spans(spark, folder_of(texts)).collect())
    for row, text in zip(rows, texts, strict=True):
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        spans = [span for *_, span in matches]
        assert row[1:5] == tuple(
            sum(rank == match_rank for _, match_rank, _ in matches) for rank in range(4)
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
    assert all(sum(row[column] for row in rows[-400:]) for column in range(1, 5))


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(10)
    accuracies = np.array([0.95, 0.8, 0.65, 0.55, 0.9])
    true_labels = np.where(rng.random((30_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((30_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(np.zeros(len(counts), int), patterns, counts, n_groups=1)
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.priors == pytest.approx([0.3], abs=0.015)


def test_classifier_is_accurate_on_held_out_sentences(spark):
    rng = random.Random(11)
    model = pii.train_pii_model(
        documents(spark, [generate_labeled_sentence(rng)[0] for _ in range(1500)])
    )
    texts, kinds = zip(*(generate_labeled_sentence(rng) for _ in range(500)))
    detected = collect_by_doc_id(pii.find_pii(documents(spark, texts), model), "pii")
    correct = [
        [span.kind for span in spans] == [kind] * bool(kind)
        for spans, kind in zip(detected, kinds)
    ]
    assert sum(correct) >= 0.97 * len(texts)


def test_detects_out_of_gazetteer_names_from_context(spark):
    rng, gazetteers = random.Random(13), Gazetteers()

    def fill_templates(templates, n_texts):
        names = (generate_text(rng.random(), 2).lower().split() for _ in range(n_texts))
        known_words = (
            gazetteers.given_names | gazetteers.surnames | gazetteers.not_names
        )
        unknown_names = (name for name in names if len(set(name) - known_words) == 2)
        return [
            rng.choice(templates).format(" ".join(name).title())
            for name in unknown_names
        ]

    context_texts = fill_templates(
        ["ask Dr {} now", "it was signed by {} today", "so my name is {} here"], 300
    )
    train_texts = [
        *context_texts,
        *(generate_labeled_sentence(rng)[0] for _ in range(1200)),
    ]
    model = pii.train_pii_model(documents(spark, train_texts))

    def detection_rate(templates):
        return np.mean(
            [bool(model.spans(text, 0.5)) for text in fill_templates(templates, 300)]
        )

    assert (
        detection_rate(
            ["thanks to Mrs. {} for it", "hola, me llamo {} y", "regards, {}"]
        )
        >= 0.9
    )
    assert (
        detection_rate(["the town of {} grew", "a {} was sold", "call the {} desk"])
        <= 0.02
    )


def test_soft_logistic_fit_matches_reference_gradient_descent():
    rng = np.random.default_rng(14)
    features = rng.integers(4, size=(60, 3)) + [0, 4, 8]
    targets = rng.random(60)
    weights = [0.0] * 12
    for _ in range(2_000):
        gradients = [0.3 * weight for weight in weights]
        for row, target in zip(features.tolist(), targets.tolist()):
            error = 1 / (1 + math.exp(-sum(weights[i] for i in row))) - target
            for i in row:
                gradients[i] += error
        weights = [
            weight - 0.1 * gradient for weight, gradient in zip(weights, gradients)
        ]
    assert fit_soft_logistic(features, targets, 12) == pytest.approx(weights, abs=1e-4)


def test_flags_card_numbers_only_with_valid_luhn_checksum(spark):
    rng = random.Random(12)
    numbers = [str(rng.randrange(4 * 10**15, 5 * 10**15)) for _ in range(300)]
    docs = documents(spark, [f"{number} and Of The rest" for number in numbers])
    detected = collect_by_doc_id(pii.find_pii(docs, pii.train_pii_model(docs)), "pii")
    assert list(map(bool, detected)) == list(map(is_card, numbers))


def test_masks_rule_based_spans_without_training_data(spark):
    model = pii.train_pii_model(documents(spark, []))
    docs = documents(
        spark, ["é 10.0.0.1@host.example or +1 202 555 0143, John Smith", None]
    )
    assert collect_by_doc_id(pii.find_pii(docs, model), "masked") == [
        "é [EMAIL] or [PHONE], John Smith",
        "",
    ]


def test_validates_checksums_and_formats():
    assert is_well_formed("iban", "GB82 WEST 1234 5698 7654 32")
    assert not is_well_formed("iban", "GB83 WEST 1234 5698 7654 32")
    assert is_well_formed("ip", f"{'0' * 5000}1.2.3.4")
    assert not is_well_formed("national_id", "666-12-3456")


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "Aa", "+1 ", "a.", "-"])
def test_long_non_matching_input_avoids_catastrophic_backtracking(unit):
    assert not any(span.is_certain for span in candidates(f"[at] {unit * 200_000} @ 1"))
