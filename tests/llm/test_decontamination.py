import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from settlecast.llm import decontamination, queries
from settlecast.sources.small import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edit_distance,
    apply_random_edits,
    collect_by_doc_id,
    generate_text,
)


def make_benchmark_df(spark, items):
    records = [{"item_id": item_id, "text": text} for item_id, text in items]
    return create_small_df(spark, records, "item_id long, text string")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert decontamination.min_substring_distance(pattern, text) == edit_distance(
        pattern, text, True
    )


@pytest.mark.parametrize("max_group_bytes", [10**6, 600])
def test_leaks_match_brute_force(spark, max_group_bytes):
    rng = random.Random(4)
    items = [
        generate_text(seed, n_words).split()
        for seed, n_words in enumerate([3, 5, 9, 14, 20, 33, 70])
    ]
    texts = []
    for seed in range(150):
        item = rng.choice(items)
        edited = apply_random_edits(
            item, rng.randint(0, len(item) // 4 + 1), ["an", "zzz"], rng
        )
        padding = [
            generate_text(1000 + 2 * seed + side, rng.choice([0, 1, 25])).split()
            for side in (0, 1)
        ]
        texts.append([*padding[0], *edited, *padding[1]])
    distances = [
        [edit_distance(item, text, anywhere=True) for item in items] for text in texts
    ]
    expected = [
        [(n, d) for n, d in enumerate(row) if d <= len(items[n]) // 5]
        for row in distances
    ]
    assert 50 < sum(map(bool, expected)) < 140

    docs = documents(spark, list(map(" ".join, texts)))
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    leaks_df = decontamination.find_leaks(
        docs, benchmark, max_group_bytes=max_group_bytes
    )
    assert collect_by_doc_id(leaks_df, "leaks") == expected


def test_finds_items_in_text_without_spaces(spark):
    item = "世界上最高的山峰是哪一座？答案是珠穆朗玛峰。"
    texts = [
        f"今天的问题是{item}明天见",
        f"请问{item.replace('最高', '最大')}",
        "世界上最长的河流是哪一条",
    ]
    leaks_df = decontamination.find_leaks(
        documents(spark, texts), make_benchmark_df(spark, [(7, item)])
    )
    assert collect_by_doc_id(leaks_df, "leaks") == [[(7, 0)], [(7, 1)], []]


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    benchmark = make_benchmark_df(
        spark, [(7, "What is the capital of Österreich? It's Vienna.")]
    )
    texts = [
        "Quiz - WHAT is the\ncapital of österreich ... Its *Vienna*!",
        "What is the capital?",
    ]
    assert collect_by_doc_id(
        decontamination.find_leaks(documents(spark, texts), benchmark), "leaks"
    ) == [
        [(7, 0)],
        [],
    ]


def test_item_does_not_match_across_documents(spark):
    words = generate_text(5, 30).split()
    docs = documents(spark, [" ".join(words[:15]), " ".join(words[15:])]).coalesce(1)
    leaks_df = decontamination.find_leaks(
        docs, make_benchmark_df(spark, [(0, " ".join(words))])
    )
    assert collect_by_doc_id(leaks_df, "leaks") == [[], []]


def test_distinguishes_items_with_frequent_shared_prefix(monkeypatch):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 100)
    prefix = "which of the following statements is true of the passage"
    items = [f"{prefix} {generate_text(seed, 20)}" for seed in range(60)]
    index = decontamination.PieceIndex(
        pa.table({"item_id": range(60), "text": items}), 0.2
    )
    text = " ".join([*[f"{prefix} {generate_text(99, 40)}"] * 30, items[17], prefix])
    assert index.leaks(pa.array([text, prefix])) == [
        [{"item_id": 17, "distance": 0}],
        [],
    ]


def test_handles_null_empty_and_duplicate_items(spark):
    item = generate_text(6, 20)
    docs = documents(spark, [f"{item} " * 500, *EDGE_CASE_TEXTS])
    items = [(1, None), (2, ""), (3, "?!"), (4, item), (4, item), (None, item)]
    first, *others = collect_by_doc_id(
        decontamination.find_leaks(docs, make_benchmark_df(spark, items)), "leaks"
    )
    assert first == [(None, 0), (4, 0)] and not any(others)
    assert not any(
        collect_by_doc_id(
            decontamination.find_leaks(docs, make_benchmark_df(spark, [])), "leaks"
        )
    )


def test_drops_documents_quoting_item_lines_of_at_least_eight_words(spark):
    lines = [
        generate_text(f"line {n}", n_words)
        for n, n_words in enumerate([3, 20, 4, 4, 30, 8, 7])
    ]
    keep_by_quote = {
        lines[1]: False,
        " ".join(lines[1].split()[4:]): False,
        " ".join(lines[1].split()[5:]): True,
        lines[5].upper(): False,
        f"{lines[2]}\n{lines[3]}": False,
        f"{lines[0]}\n{lines[6]}": False,
        lines[2]: True,
        lines[6]: True,
    }
    docs = documents(spark, [f"before {quote} after" for quote in keep_by_quote])
    items = [(None, " -\r\n\n".join([*lines, ""])), (1, None), (2, "\n?!\n")]
    clean_df = decontamination.drop_contaminated(docs, make_benchmark_df(spark, items))
    assert collect_by_doc_id(clean_df, "doc_id") == [
        n for n, keep in enumerate(keep_by_quote.values()) if keep
    ]


def test_min_excerpt_words_is_configurable_and_counts_cjk_characters(spark):
    lines = ["春天的河水向东流去", "one two three", "山上的树木都绿了"]
    docs = documents(
        spark, [f"他说{lines[0]}就走了", f"say {lines[1]} now", "say nothing"]
    )
    benchmark = make_benchmark_df(spark, [(0, "\n".join(lines))])
    for min_words, expected in [(10, [0, 1, 2]), (8, [1, 2]), (3, [2])]:
        clean_df = decontamination.drop_contaminated(
            docs, benchmark, min_excerpt_words=min_words
        )
        assert collect_by_doc_id(clean_df, "doc_id") == expected


def test_short_item_requires_full_match(spark):
    docs = documents(spark, ["say one two three now", "say one three now"])
    for items, expected in [([(0, "one\ntwo\nthree")], [1]), ([], [0, 1])]:
        clean_df = decontamination.drop_contaminated(
            docs, make_benchmark_df(spark, items)
        )
        assert collect_by_doc_id(clean_df, "doc_id") == expected


def test_query_flags_documents_containing_benchmark_items(spark, small):
    items = queries.read_table(spark, small, "benchmark").collect()
    texts = collect_by_doc_id(queries.read_table(spark, small, "documents"), "text")
    expected = [
        sorted(item.item_id for item in items if item.text in text) for text in texts
    ]
    rows = sorted(queries.benchmark_leaks(spark, small).collect())
    assert any(expected) and [row.item_ids for row in rows] == expected
    assert [row.contaminated for row in rows] == list(map(bool, expected))
