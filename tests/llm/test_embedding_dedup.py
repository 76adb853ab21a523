import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from settlecast.llm.embedding_dedup import embedding_components
from settlecast.llm.quantised import Quantised
from settlecast.llm.queries import embedding_duplicates, read_table
from settlecast.sources.small import create_small_df
from tests.llm.corpus import CLASHING_NAMES

COLUMNS = ("vec_id", "embedding", "label")


def make_embeddings_df(spark, rows, dtype="float"):
    records = [dict(zip(COLUMNS, row)) for row in rows]
    return create_small_df(
        spark, records, f"vec_id long, embedding array<{dtype}>, label int"
    )


def dedup_by_brute_force(rows, min_cosine=0.93):
    """Compute the expected result from the full cosine similarity matrix.

    Assumes valid vectors and distinct ids.
    """
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    vectors = vectors.astype(np.float32).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors.T / np.outer(norms, norms)
    adjacency = (cosines >= min_cosine) & np.equal.outer(labels, labels)
    min_ids = ids
    while not np.array_equal(
        min_ids, next_ids := np.where(adjacency, min_ids, ids.max()).min(axis=1)
    ):
        min_ids = next_ids
    return sorted(zip(ids, adjacency.sum(axis=1) - 1, min_ids, ids == min_ids))


def generate_clustered_embeddings(n_rows, dim, seed=0):
    """Generate clusters with cosine similarities on both sides of the threshold.

    Includes one large dense cluster, exact duplicates and a long chain of similar vectors.
    """
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n_rows // 4, dim))
    vectors = centres[rng.integers(len(centres), size=n_rows)]
    vectors += rng.normal(0, 0.27, vectors.shape)
    vectors[:300] = centres[0] + rng.normal(0, 0.05, (300, dim))
    vectors[300:320] = vectors[299]
    angles = 0.3 * np.arange(18)[:, np.newaxis]
    vectors[320:338] = np.cos(angles) * np.eye(dim)[0] + np.sin(angles) * np.eye(dim)[1]
    labels = np.where(np.arange(n_rows) < n_rows // 2, 0, rng.integers(3, size=n_rows))
    return list(
        zip(rng.permutation(n_rows).tolist(), vectors.tolist(), labels.tolist())
    )


@pytest.mark.parametrize("block_vectors", [100_000, 150])
def test_links_and_components_match_brute_force(spread_out, block_vectors):
    rows = generate_clustered_embeddings(2_400, 24)
    result = embedding_components(
        make_embeddings_df(spread_out, rows), block_vectors=block_vectors
    )
    expected = dedup_by_brute_force(rows)
    assert sorted(result.collect()) == expected
    assert {0, 1, 2} < {n_links for _, n_links, *_ in expected}


def test_query_matches_brute_force_on_sample(spark, tiny):
    rows = read_table(spark, tiny, "embeddings").select(*COLUMNS).collect()
    assert sorted(embedding_duplicates(spark, tiny).collect()) == dedup_by_brute_force(
        rows
    )


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.sampled_from([1, 2, 7, 64, 1_500]), st.integers(1, 5))
def test_pair_at_cosine_threshold_is_not_pruned(seed, dim, tail_weight):
    vectors = np.random.default_rng(seed).normal(size=(2, dim)) ** (2 * tail_weight - 1)
    vectors[1] += vectors[0] * (seed % 4)
    cosine = vectors[0] @ vectors[1] / np.linalg.norm(vectors, axis=1).prod()
    for n_left in (1, 2):
        (block,) = Quantised.of(vectors).possible_pairs(n_left, cosine)
        assert block.possible.tolist() == [[True]]


@pytest.mark.parametrize("width", [64, 256, 768])
def test_pairs_differing_only_in_leading_dimensions_are_not_pruned(width):
    rng = np.random.default_rng(width)
    for _ in range(50):
        # Integers up to 127 quantise exactly, so the error bound cannot mask rounding errors.
        vectors = np.tile(np.append(rng.integers(-127, 128, width - 1), 127.0), (2, 1))
        vectors[1, :5] = rng.integers(-127, 128, 5)
        cosine = vectors[0] @ vectors[1] / np.linalg.norm(vectors, axis=1).prod()
        (block,) = Quantised.of(vectors).possible_pairs(1, cosine)
        assert block.possible.tolist() == [[True]]


def test_quantised_filter_prunes_pairs_well_below_threshold():
    vectors = np.array(
        [vector for _, vector, _ in generate_clustered_embeddings(2_000, 64)]
    )
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    blocks = list(Quantised.of(vectors).possible_pairs(len(vectors), 0.93))
    cosines = [
        (normalised[block.rows] @ normalised[block.columns].T)[block.possible]
        for block in blocks
    ]
    assert 0.9 < np.concatenate(cosines).min() < 0.93


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_values = [None, math.nan, math.inf, -math.inf]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        *([1.0, value] for value in invalid_values),
    ]
    rows = [(100 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    cases = [
        ((1, [1.0, 0.0], None), (1, 0, 1, True)),
        ((2, [1.0, 0.0], None), (2, 0, 2, True)),
        ((3, [1.0, 0.0, 0.0], 0), (3, 0, 3, True)),
        ((4, [1e300, 0.0], 0), (4, 4, 4, True)),
        ((5, [1e-300, 1e-302], 0), (5, 4, 4, False)),
        ((5, [1e-300, 1e-302], 0), (5, 4, 4, False)),
        ((4, [2.0, 0.0], 0), (4, 4, 4, True)),
        ((None, [3.0, 0.0], 0), (None, 4, 4, False)),
        ((None, [-3.0, 0.0], 0), (None, 0, None, True)),
        ((6, [1.0, 0.0], 1), (6, 0, 6, True)),
    ]
    df = make_embeddings_df(spark, rows + [row for row, _ in cases], "double")
    names = [
        *CLASHING_NAMES,
        "group",
        "copies",
        "codes",
        "n_links",
        "kept",
        "component_id",
    ]
    df = df.withColumns(dict.fromkeys(names, lit("own")))
    actual = embedding_components(df, block_vectors=1).collect()
    assert Counter(actual) == Counter(expected + [result for _, result in cases])
    assert embedding_components(df.limit(0)).collect() == []


def test_cosine_threshold_is_inclusive(spark):
    df = make_embeddings_df(spark, [(1, [3.0, 4.0], 0), (2, [1.0, 0.0], 0)])
    for min_cosine, n_links in [(0.6, 1), (np.nextafter(0.6, 1).item(), 0)]:
        actual = embedding_components(df, min_cosine).collect()
        assert {row.n_links for row in actual} == {n_links}
