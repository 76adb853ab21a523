import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from settlecast.llm import jaccard_join, queries, tile_search, tiles
from settlecast.llm.components import connected_components
from settlecast.llm.minhash import Similarity
from settlecast.sources.small import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import frame


def similar_by_brute_force(texts, threshold=0.8):
    shingle_sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    overlaps = {(i, j): (len(a & b), len(a) + len(b)) for (i, a), (j, b) in pairs}
    jaccard = {
        pair: n / (total_size - n) for pair, (n, total_size) in overlaps.items() if n
    }
    return {pair: value for pair, value in jaccard.items() if value >= threshold}


def classes_by_brute_force(texts):
    links, classes = similar_by_brute_force(texts), list(range(len(texts)))
    for pair in links:
        low, high = sorted(classes[doc] for doc in pair)
        classes = [low if class_id == high else class_id for class_id in classes]
    return [
        (doc, classes[doc], sum(doc in pair for pair in links))
        for doc in range(len(texts))
    ]


def generate_near_duplicates(seed, n_texts):
    """Generate chains of near-duplicates, each a few word edits away from an earlier text."""
    rng = random.Random(seed)
    variants = [generate_text(seed, 120).split()]
    while len(variants) < n_texts:
        variants.append(
            apply_random_edits(
                rng.choice(variants), rng.randint(0, 3), ["xx", "yy", "zz"], rng
            )
        )
    return list(map(" ".join, variants))


def test_query_matches_brute_force(spark, sample_texts, folder_of):
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two  WORDS",
        "two words more",
    ]
    result = queries.near_duplicate_classes(spark, folder_of(texts))
    assert sorted(result.collect()) == classes_by_brute_force(texts)


def test_tiling_large_groups_preserves_all_links(spread_out, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(tile_search, "PAIRS_AT_ONCE", 1000)
    monkeypatch.setattr("settlecast.llm.tasks.BLOCK_BYTES", 20_000)
    texts = [
        *generate_near_duplicates(1, 130),
        *generate_near_duplicates(2, 20),
        *[generate_near_duplicates(1, 1)[0]] * 80,
    ]
    random.Random(0).shuffle(texts)
    result = jaccard_join.similarity_classes(documents(spread_out, texts))
    assert sorted(result.collect()) == classes_by_brute_force(texts)


def test_similarity_is_exact_and_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(104)]
    boundary_texts = [" ".join(words[:n_words]) for n_words in (104, 84, 83)]
    texts = [*boundary_texts, *dict.fromkeys(generate_near_duplicates(3, 25))]
    pairs = jaccard_join.similar_pairs(documents(spark, texts)).collect()
    assert sorted(pairs) == sorted(
        (*pair, j) for pair, j in similar_by_brute_force(texts).items()
    )
    assert (0, 1, 0.8) in pairs


def test_dedup_keeps_one_row_per_class(spark):
    text = generate_text(7, 200)
    other = generate_text(8, 200)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (9, text + " more"),
        (5, other),
        (2, ""),
        (3, ""),
    ]
    ids, texts = zip(*rows)
    deduped_df = jaccard_join.drop_near_duplicates(documents(spark, texts, ids))
    assert sorted(deduped_df.collect()) == sorted(
        [(5, text), (5, other), (2, ""), (3, "")]
    )


def test_dedup_matches_brute_force_despite_skipped_comparisons(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_TEXTS", 8)
    texts = [*generate_near_duplicates(4, 150), *generate_near_duplicates(5, 6)]
    random.Random(0).shuffle(texts)
    deduped_rows = jaccard_join.drop_near_duplicates(documents(spark, texts)).collect()
    expected_ids = [
        doc for doc, class_id, _ in classes_by_brute_force(texts) if doc == class_id
    ]
    assert sorted(row.doc_id for row in deduped_rows) == expected_ids


def test_dedup_of_dense_cluster_scales_linearly(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_TEXTS", 16)
    n_texts, tile_row_counts = 400, []

    def search_tiles_spy(members, *args):
        tile_row_counts.append(members.count())
        return tile_search.search_tiles(members, *args)

    monkeypatch.setattr(jaccard_join, "search_tiles", search_tiles_spy)
    docs = documents(
        spark, [f"{generate_text(9, 100)} visitor{n}" for n in range(n_texts)]
    )
    assert [
        row.doc_id for row in jaccard_join.drop_near_duplicates(docs).collect()
    ] == [0]
    assert sum(tile_row_counts) < 1.1 * n_texts * Similarity().n_bands


@pytest.mark.parametrize("seed", [0, 1])
def test_counts_dense_cluster_links_in_bulk_and_outlier_links_pairwise(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(tiles, "BLOCK_TEXTS", 16)
    rng, tile_row_counts = random.Random(seed), []

    def search_tiles_spy(members, *args):
        tile_row_counts.append(members.count())
        return tile_search.search_tiles(members, *args)

    monkeypatch.setattr(jaccard_join, "search_tiles", search_tiles_spy)
    words = generate_text(seed, 400).split()
    edit_counts = [2] + [1] * 300 + [4, 6, 8, 9, 12]
    texts = [
        " ".join(apply_random_edits(words, n, [f"w{i}"], rng))
        for i, n in enumerate(edit_counts)
    ]
    result = jaccard_join.similarity_classes(documents(spark, [*texts, *texts[:9]]))
    assert sorted(result.collect()) == classes_by_brute_force([*texts, *texts[:9]])
    assert sum(tile_row_counts) < 4 * len(texts) * Similarity().n_bands


def test_minhash_agreement_estimates_jaccard_and_prunes_dissimilar_pairs():
    similarity = Similarity(shingle_words=1)
    n_pairs = 300
    for n_shared, expected_candidates in [(80, n_pairs), (40, 0)]:
        texts = [
            " ".join(f"{pair}-{word}" for word in range(n_words))
            for n_words in (100, n_shared)
            for pair in range(n_pairs)
        ]
        signatures = similarity.signatures(*similarity.shingles(pa.array(texts)))
        first, second = np.arange(2 * n_pairs).reshape(2, -1)
        agreement = (signatures[first] == signatures[second]).mean(axis=1)
        jaccard = n_shared / 100
        assert agreement.mean() == pytest.approx(jaccard, abs=0.01)
        assert agreement.var() == pytest.approx(jaccard * (1 - jaccard) / 160, rel=0.25)
        bands = np.zeros(len(texts), int)
        candidates, _ = tile_search.filter_candidate_pairs(
            signatures, bands, first, second, similarity
        )
        assert len(candidates) == expected_candidates


def test_pruning_threshold_is_where_posterior_crosses_tolerance():
    grid = np.linspace(0, 1, 200_001)

    def posterior_tail(n_matches, n_compared):
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for band, min_matches in list(enumerate(Similarity().fewest_agreements(), 1))[2::6]:
        assert (
            posterior_tail(min_matches - 1, 5 * band)
            < 1e-6
            <= posterior_tail(min_matches, 5 * band)
        )


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = [*random.Random(1).sample(range(40), 40), *range(1000, 3000)]
    edges = [
        *itertools.pairwise(chain),
        *((300, leaf) for leaf in range(100, 300)),
        (500, 500),
    ]
    edges_df = create_small_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
    )
    expected = [(node, 0) for node in chain if node] + [
        (node, 100) for node in range(101, 301)
    ]
    assert sorted(connected_components(edges_df).collect()) == sorted(expected)


def test_dedup_is_independent_of_row_order(spark):
    rows = [(1, generate_text(0, 30), source) for source in "bac"] + [
        (None, None, "x"),
        (None, None, "y"),
    ]
    for input_rows in (rows, rows[::-1]):
        docs = frame(
            spark, "doc_id long, text string, source string", *input_rows
        ).coalesce(1)
        deduped_rows = jaccard_join.drop_near_duplicates(docs).collect()
        assert sorted(row.source for row in deduped_rows) == ["a", "x", "y"]


def test_prior_duplicates_exclude_one_row_per_class_and_rewritten_texts(spark):
    prior_texts = [f"{generate_text(0, 200)}\nend {i}" for i in range(5)] + [
        "unlike\nend 5"
    ]
    current_texts = {
        1: "end 1",
        2: "end 2",
        3: "end 3",
        4: "rewritten",
        5: "end 5",
        None: "end 0",
    }
    docs = documents(spark, list(current_texts.values()), list(current_texts))
    duplicates_df = jaccard_join.find_prior_duplicates(
        docs, documents(spark, prior_texts)
    )
    assert sorted(duplicates_df.collect()) == [(2,), (3,)]
