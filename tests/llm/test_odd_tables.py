"""Contract tests for all operators and stages: empty input, edge cases and passthrough columns."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from settlecast.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    language_model,
    line_dedup,
    pii,
    quality,
    secret_scan,
    sharding,
    token_counts,
)
from settlecast.llm.queries import SHARD_TREE, read_table
from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_TEXTS, documents, generate_text

ROW_LEVEL_OUTPUTS = (
    "bpe counts scores leaks shards secrets quality lines personal_data".split()
)


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 150_000),
        *[generate_text(1, 40)] * 4,
        generate_text(2, 40),
        None,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 50, 50, None, None, 50, None]
    extra_columns = {name: lit(f"own {name}") for name in CLASHING_NAMES}
    null_columns = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    return documents(spark, texts, ids).withColumns({**null_columns, **extra_columns})


@pytest.fixture
def operators(spark, tiny, codec, word_tokenizer, tmp_path):
    labels, benchmark = (
        read_table(spark, tiny, name) for name in ("labels", "benchmark")
    )

    def train_and_score(docs):
        return language_model.score_texts(
            docs, language_model.train_model(docs, str(tmp_path))
        )

    def train_and_scan_secrets(docs):
        model = secret_scan.train_randomness_model(
            secret_scan.samples_from_corpus(docs)
        )
        return secret_scan.scan_secrets(docs, model)

    return {
        "bpe": lambda docs: byte_bpe.round_trip(docs, codec),
        "counts": lambda docs: token_counts.count_tokens(docs, word_tokenizer),
        "scores": train_and_score,
        "leaks": lambda docs: decontamination.find_leaks(docs, benchmark),
        "shards": lambda docs: sharding.assign_shards(docs, SHARD_TREE),
        "secrets": train_and_scan_secrets,
        "quality": lambda docs: quality.evaluate_quality(
            docs, quality.calibrate(docs, labels)
        ),
        "lines": line_dedup.dedup_lines,
        "personal_data": lambda docs: pii.find_pii(docs, pii.train_pii_model(docs)),
    }


def has_its_own_columns(row):
    return all(row[name] == f"own {name}" for name in CLASHING_NAMES)


@pytest.mark.parametrize("name", ROW_LEVEL_OUTPUTS)
def test_operators_populate_every_row_and_preserve_input_columns(
    operators, odd_docs, name
):
    empty_result = operators[name](odd_docs.limit(0))
    assert empty_result.collect() == []
    added_columns = [
        column for column in empty_result.columns if column not in odd_docs.columns
    ]

    result = operators[name](
        odd_docs.withColumns(dict.fromkeys(added_columns, lit("stale")))
    )
    assert sorted(result.columns) == sorted(empty_result.columns)
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in odd_docs.collect()
    )
    assert all(map(has_its_own_columns, rows))
    assert not any(
        row[column] in (None, "stale") for row in rows for column in added_columns
    )


def test_similarity_classes_handle_duplicate_and_null_ids(odd_docs):
    assert jaccard_join.similarity_classes(odd_docs.limit(0)).collect() == []
    singletons = [
        (doc_id, doc_id, 0) for doc_id in [*range(len(EDGE_CASE_TEXTS) + 1), 50, None]
    ]
    duplicates = [(50, 50, 3), (None, 50, 3)] * 2
    assert Counter(jaccard_join.similarity_classes(odd_docs).collect()) == Counter(
        singletons + duplicates
    )


@pytest.mark.parametrize(
    ("name", "n_kept"),
    {
        "quality_rules": 6,
        "line_dedup": 15,
        "jaccard_join": 14,
        "decontamination": 17,
    }.items(),
)
def test_filter_stages_preserve_input_columns(spark, tiny, odd_docs, name, n_kept):
    conflicting_columns = [
        "kept",
        "n_words",
        "n_lines",
        "n_removed",
        "leaks",
        "class_id",
    ]
    docs = odd_docs.withColumns(dict.fromkeys(conflicting_columns, lit("own")))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, tiny)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert len(rows) == n_kept and all(map(has_its_own_columns, rows))
    assert {row[column] for row in rows for column in conflicting_columns} == {"own"}


def test_tokenization_round_trips_edge_case_rows(spark, tiny, odd_docs):
    rows = (
        corpus_pipeline.tokenize(spark, odd_docs, tiny).select("round_trips").collect()
    )
    assert rows == [(True,)] * odd_docs.count()
