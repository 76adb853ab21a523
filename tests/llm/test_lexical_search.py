import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from settlecast.llm import norm_buckets
from settlecast.llm.lexical_search import Bm25, rank_documents
from settlecast.llm.norm_buckets import Bucket, SparseRows
from settlecast.llm.queries import benchmark_rankings, read_table
from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_TEXTS, documents, generate_text

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def tokenize(text):
    return [term.encode().lower() for term in TERM.findall(text or "")]


def search_by_brute_force(docs, items, n_results=10, k1=8, b=75):
    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_docs = len(term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    length_norms = [
        k1 * (100 - b + b * tf.total() * n_docs // n_terms) for _, tf in term_freqs
    ]
    rows = []
    for item_id, text in set(items):
        idf_ratios = [
            (term, (2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            for term in tokenize(text)
        ]
        weights = [
            (term, math.floor(1000 * math.log(ratio))) for term, ratio in idf_ratios
        ]

        def bm25_score(tf, norm):
            return sum(
                w * (10**9 * tf[t] // (1000 * tf[t] + norm))
                for t, w in weights
                if tf[t]
            )

        scores = [
            (bm25_score(tf, norm), doc_id)
            for (doc_id, tf), norm in zip(term_freqs, length_norms)
        ]
        scores.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))
        top_k = enumerate(scores[:n_results], start=1)
        rows += [
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in top_k
            if score > 0
        ]
    return Counter(rows)


def tables(spark, docs, items):
    (ids, texts), (item_ids, item_texts) = zip(*docs), zip(*items)
    queries = documents(spark, item_texts, item_ids).withColumnRenamed(
        "doc_id", "item_id"
    )
    return documents(spark, texts, ids), queries


def to_sparse_rows(matrix):
    rows, terms = matrix.nonzero()
    return SparseRows(
        rows.searchsorted(np.arange(len(matrix) + 1)), terms, matrix[rows, terms]
    )


def test_benchmark_rankings_match_brute_force(spark, small):
    docs, items = (
        read_table(spark, small, name) for name in ("documents", "benchmark")
    )
    result = benchmark_rankings(spark, small)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    expected = search_by_brute_force(
        docs.select("doc_id", "text").collect(), items.collect()
    )
    assert Counter(result.collect()) == expected and len(expected) == 10 * items.count()


@pytest.mark.parametrize(
    "n_results, scoring, max_group_bytes", [(10, Bm25(), 10**6), (3, Bm25(0, 100), 600)]
)
def test_handles_ties_edge_cases_and_query_batches(
    spark, n_results, scoring, max_group_bytes
):
    texts = [generate_text(seed, 1 + seed % 90) for seed in range(700)]
    texts += [generate_text("long", 150_000), *EDGE_CASE_TEXTS]
    tied = [
        (doc_id, "Tied TEXT_été") for doc_id in [*range(2_400, 2_000, -1), 2_001, None]
    ]
    docs = [
        *enumerate(texts),
        *tied,
        (None, "nameless"),
        (9_000, "nameless"),
        (9_000, "nameless"),
    ]
    query_texts = [
        "tied tied ÉTÉ",
        "nameless",
        "unheard-of",
        *EDGE_CASE_TEXTS,
        generate_text(1, 30),
        generate_text(2, 3),
    ]
    items = [
        *enumerate(query_texts),
        (0, query_texts[0]),
        (1, generate_text(3, 5)),
        (None, generate_text(4, 5)),
    ]
    names = [*CLASHING_NAMES, "terms", "query", "rank", "score", "length"]
    extra_columns = dict.fromkeys(names, lit("own"))
    input_dfs = (df.withColumns(extra_columns) for df in tables(spark, docs, items))

    actual = rank_documents(*input_dfs, n_results, scoring, max_group_bytes).collect()

    assert Counter(actual) == search_by_brute_force(
        docs, items, n_results, *vars(scoring).values()
    )


def test_returns_no_rows_without_documents_queries_or_terms(spark):
    docs, items = tables(spark, [(1, "a b"), (2, None)], [(1, "a"), (2, "...")])
    without_terms = docs.where("doc_id = 2"), items.where("item_id = 2")
    without_rows = [(docs.limit(0), items), (docs, items.limit(0))]
    cases = [*without_rows, (without_terms[0], items), (docs, without_terms[1])]
    for case in cases:
        result = rank_documents(*case)
        assert (result.columns, result.collect()) == (
            ["item_id", "rank", "doc_id", "score"],
            [],
        )


def test_score_upper_bounds_hold_and_prune_most_documents():
    rng = np.random.default_rng(0)
    vectors = rng.integers(10**6, size=(140, 300)) * (rng.random((140, 300)) < 0.1)
    docs, queries = np.split(vectors, [100])
    scores = queries @ docs.T
    thresholds = np.sort(scores)[:, -3]
    bucket = Bucket(to_sparse_rows(docs), to_sparse_rows(docs).lengths())
    bounds = bucket.bounds(to_sparse_rows(queries[:, bucket.terms]), thresholds)
    assert (bounds >= scores).all() and (
        bounds >= thresholds[:, np.newaxis]
    ).mean() < 0.25


def test_search_skips_low_norm_buckets(monkeypatch):
    docs = np.r_[np.ones((5_000, 4), int), np.full((3, 4), 50)]
    calls = []
    monkeypatch.setattr(
        norm_buckets, "Bucket", lambda *args: calls.append(args) or Bucket(*args)
    )
    (hits,) = norm_buckets.search(
        to_sparse_rows(np.array([[1, 2, 0, 0]])), to_sparse_rows(docs), np.array([150])
    )
    assert (len(calls), hits.documents.tolist()) == (1, [5_000, 5_001, 5_002])
