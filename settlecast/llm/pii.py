"""PII detection and masking with a weakly supervised classifier.

Regexes generate candidate spans, and labeling functions vote on each based on format, gazetteers
and context. Spark counts the vote combinations over the whole corpus, and expectation-maximisation
estimates each labeler's accuracy from those counts. The resulting soft labels train the final
classifier, which also uses a span's shape, its words and the preceding word as features.
"""

import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from settlecast.llm.pii_gazetteers import Gazetteers
from settlecast.llm.pii_labelers import KINDS, LABELERS, Candidate, candidates
from settlecast.llm.sampling import bounded_sample
from settlecast.llm.tasks import sanitize_text, with_computed_columns
from settlecast.llm.weak_supervision import LabelModel, fit_soft_logistic, sigmoid
from settlecast.models.tasks import broadcast_per_worker
from settlecast.sources.scratch import materialize

N_FEATURES = 2**16

_SPAN_SCHEMA = (
    "struct<kind: string, start: int, end: int, certain: boolean, probability: double>"
)
_LETTER_RUN = regex.compile(r"\p{L}+")
_DIGIT_SHAPE_TABLE = str.maketrans("012345678", "9" * 9)


@dataclass(frozen=True)
class PiiModel:
    """A trained PII detector: gazetteers, label model and span classifier weights."""

    lists: Gazetteers
    label_model: LabelModel
    weights: np.ndarray

    @property
    def reliabilities(self) -> Mapping[str, float]:
        """The estimated accuracy of each labeler."""
        names = (labeler.__name__ for labeler in LABELERS)
        return dict(zip(names, self.label_model.accuracies.tolist()))

    def spans(self, text: str, threshold: float) -> list[dict[str, Any]]:
        """Return spans that are certain or score above ``threshold``, sorted by start and kind."""
        detections = []
        for span in candidates(text):
            _, features = _featurize_span(span, self.lists)
            probability = sigmoid(self.weights.take(features).sum())
            is_certain = span.is_certain
            if is_certain or probability > threshold:
                span_fields = {"kind": span.kind, "start": span.start, "end": span.end}
                detections.append(
                    {**span_fields, "certain": is_certain, "probability": probability}
                )
        return sorted(
            detections, key=lambda span: (span["start"], KINDS.index(span["kind"]))
        )


def train_pii_model(
    docs: DataFrame, lists: Gazetteers = Gazetteers(), max_examples: int = 100_000
) -> PiiModel:
    """Fit the label model on all candidate spans and the classifier on up to ``max_examples``.

    If there are no spans to train on, the classifier accepts nothing.
    """

    def featurize_text(text: str) -> list[tuple]:
        return [
            (KINDS.index(span.kind), *_featurize_span(span, lists))
            for span in candidates(text)
        ]

    def featurize_batch(texts: pa.Array) -> list[list]:
        return [list(map(featurize_text, texts.to_pylist()))]

    schema = "spans array<struct<kind: int, votes: array<int>, features: array<int>>>"
    featurized_df = with_computed_columns(
        docs.select("text"), sanitize_text(), schema, featurize_batch
    )
    spans_df = materialize(featurized_df.select(inline("spans")))

    # There are at most 3 ** len(LABELERS) vote combinations per kind.
    vote_counts = spans_df.groupBy("kind", "votes").count().toArrow()
    label_model = LabelModel.fit(
        *_kinds_and_votes(vote_counts), vote_counts["count"].to_numpy(), len(KINDS)
    )

    sample = bounded_sample(spans_df, max_examples).toArrow()
    if not len(sample):
        return PiiModel(lists, label_model, np.zeros(N_FEATURES))
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    soft_labels = label_model.posterior(*_kinds_and_votes(sample))
    return PiiModel(
        lists, label_model, fit_soft_logistic(features, soft_labels, N_FEATURES)
    )


def find_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Add ``pii`` (detected spans) and ``masked`` (the text with spans replaced by ``[KIND]``).

    Each span is ``(kind, start, end, certain, probability)``, with end-exclusive code point
    offsets. Well-formed email addresses, IP addresses, card numbers and international phone numbers
    are marked certain and reported regardless of probability. Spans of different kinds can overlap
    and are then masked together. Null and empty texts yield no spans and an empty ``masked``.
    """
    get_model = broadcast_per_worker(docs.sparkSession, model)

    def detect_and_mask(batch: pa.Array) -> list[list]:
        texts = batch.to_pylist()
        detections = [get_model().spans(text, threshold) for text in texts]
        return [detections, list(map(_masked, texts, detections))]

    return with_computed_columns(
        docs,
        sanitize_text(),
        f"pii array<{_SPAN_SCHEMA}>, masked string",
        detect_and_mask,
    )


def _featurize_span(span: Candidate, lists: Gazetteers) -> tuple[list[int], list[int]]:
    """Return a span's labeler votes and hashed feature indices."""
    votes = [labeler(span, lists) for labeler in LABELERS]
    words = span.words or [""]
    raw_features = [
        span.kind,
        span.kind + _LETTER_RUN.sub("a", span.value).translate(_DIGIT_SHAPE_TABLE),
        span.kind + words[0],
        span.kind + words[-1],
        span.kind + "".join(span.before[-1:]),
        sum(votes),
        *votes,
    ]
    feature_keys = (f"{i}={feature}".encode() for i, feature in enumerate(raw_features))
    return votes, [zlib.crc32(key) % N_FEATURES for key in feature_keys]


def _kinds_and_votes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    votes = table["votes"].combine_chunks().flatten().to_numpy()
    return table["kind"].to_numpy(), votes.reshape(-1, len(LABELERS))


def _masked(text: str, spans: list[dict[str, Any]]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
