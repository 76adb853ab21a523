import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, expr, least, length, levenshtein

from settlecast.errors import InvalidSettingError
from settlecast.llm import line_dedup
from settlecast.llm.edit_distance import within_edit_distance
from settlecast.sources.small import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    edit_distance,
    apply_random_edits,
    generate_text,
)


def dedup_by_brute_force(texts, max_edits, min_near_chars):
    def is_duplicate(line, other):
        if (
            min(len(line), len(other)) < min_near_chars
            or abs(len(line) - len(other)) > max_edits
        ):
            return line == other
        return edit_distance(line, other) <= max_edits

    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            if not (
                WORD.search(line) and any(is_duplicate(line, other) for other in seen)
            ):
                kept_lines.append(line)
            seen.add(line)
        n_lines = sum(bool(WORD.search(line)) for line in lines)
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                n_lines,
                len(lines) - len(kept_lines),
            )
        )
    return results


def make_edited_pairs_df(spark, max_edits):
    rng, records = random.Random(max_edits), []
    for _ in range(3000):
        alphabet = rng.choice(["ab", "ab é🙂", "abcdefghijklmnop"])
        first = rng.choices(alphabet, k=rng.choice([0, 1, 3, *range(18, 56), 150]))
        second = apply_random_edits(first, rng.randint(0, max_edits + 2), alphabet, rng)
        records.append({"first": "".join(first), "second": "".join(second)})
    pairs = create_small_df(spark, records, "first string, second string").repartition(
        2
    )
    return pairs.withColumn("is_near", levenshtein("first", "second") <= max_edits)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 14])
def test_banded_edit_distance_matches_levenshtein(spark, max_edits):
    banded = within_edit_distance(col("first"), col("second"), max_edits)
    outcomes = (
        make_edited_pairs_df(spark, max_edits).select("is_near", banded).collect()
    )
    assert set(outcomes) == {(True, True), (False, False)}


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 6])
def test_probe_keys_overlap_index_keys_for_near_duplicates(spark, max_edits):
    lines = col("first"), col("second")
    index_keys, probe_keys = (
        line_dedup.segment_keys(line, max_edits, 20) for line in lines
    )
    meets_min_length = least(*map(length, lines)) >= 20
    near_duplicates = make_edited_pairs_df(spark, max_edits).where(
        col("is_near") & meets_min_length
    )
    keys_overlap = arrays_overlap(F.slice(index_keys, 1, max_edits + 1), probe_keys)
    assert set(near_duplicates.select(keys_overlap).collect()) == {(True,)}


@pytest.mark.parametrize("max_edits", [0, 1, 2, 6])
def test_near_duplicates_share_char_class_key(spark, max_edits):
    keys = (
        line_dedup.char_class_keys(col(name), max_edits) for name in ("first", "second")
    )
    near_duplicates = make_edited_pairs_df(spark, max_edits).where(
        "is_near AND first != '' AND second != ''"
    )
    assert set(near_duplicates.select(arrays_overlap(*keys)).collect()) == {(True,)}


@pytest.mark.parametrize(("max_edits", "tile_lines"), [(2, 4), (3, 256)])
def test_dedup_lines_matches_brute_force(
    spread_out, monkeypatch, max_edits, tile_lines
):
    monkeypatch.setattr(line_dedup, "TILE_LINES", tile_lines)
    rng = random.Random(8)
    originals = [
        generate_text(seed, 30)[:size]
        for seed, size in enumerate([4, 19, 21, 35, 36, 52])
    ]

    def make_line():
        return "".join(
            apply_random_edits(rng.choice(originals), rng.randint(0, 4), "xyé🙂 ", rng)
        )

    texts = [
        "\n".join([make_line(), "", "a footer", make_line(), " ", make_line()])
        for _ in range(70)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    result = line_dedup.dedup_lines(documents(spread_out, texts), max_edits)
    assert sorted(result.collect()) == dedup_by_brute_force(texts, max_edits, 20)


def count_tiled_rows_and_removed_lines(docs, monkeypatch):
    """Return the number of tiled rows and removed lines, using 8x8 comparison tiles."""
    row_counts, original_tiled = [], line_dedup._tiled

    def tiled_spy(*args):
        tiled_df = original_tiled(*args)
        row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(line_dedup, "TILE_LINES", 8)
    monkeypatch.setattr(line_dedup, "_tiled", tiled_spy)
    (n_removed,) = line_dedup.dedup_lines(docs).agg(F.sum("n_removed")).first()
    return sum(row_counts), n_removed


def test_large_near_duplicate_cluster_has_bounded_fanout(spark, monkeypatch):
    lines = [
        f"This page was last changed by user {chr(0x4E00 + n)}" for n in range(2000)
    ]
    n_tiled, n_removed = count_tiled_rows_and_removed_lines(
        documents(spark, lines), monkeypatch
    )
    assert n_removed == len(lines) - 1 and n_tiled < 20 * len(lines)


def test_lines_with_shared_prefix_avoid_all_pairs_comparison(spark, monkeypatch):
    prefix = "The following was posted in reply to your note: "
    lines = [prefix + generate_text(seed, 30)[:60] for seed in range(2000)]
    lines += [line[:-9] + "?" + line[-7:] for line in lines[::100]]
    n_tiled, n_removed = count_tiled_rows_and_removed_lines(
        documents(spark, lines), monkeypatch
    )
    assert n_removed == 20 and n_tiled < 20 * len(lines)


def test_lines_differing_only_in_digits_have_bounded_fanout(spark, monkeypatch):
    rng = random.Random(3)
    numbers = [rng.choices("0123456789", k=12) for _ in range(1500)]
    numbers += [
        apply_random_edits(number, rng.randint(1, 3), "0123456789", rng)
        for number in numbers[:500]
    ]
    docs = documents(
        spark,
        [f"Your order number is {''.join(digits)}, thank you" for digits in numbers],
    )
    n_tiled, n_removed = count_tiled_rows_and_removed_lines(docs, monkeypatch)
    is_near_duplicate = expr("other < doc_id AND levenshtein(text, its_text, 2) >= 0")
    expected = docs.join(
        docs.toDF("other", "its_text"), is_near_duplicate, "left_semi"
    ).count()
    assert n_removed == expected > 300 and n_tiled < 30 * len(numbers)


def test_large_document_is_not_copied_per_line(spark):
    text = "\n".join(f"line {number}" for number in range(100_000))
    result = line_dedup.dedup_lines(documents(spark, [f"{text}\n{text}"]))
    assert result.collect() == [(0, text, 200_000, 100_000)]


def test_keeps_line_in_lowest_doc_id_and_drops_emptied_documents(spark):
    notice = "Copyright 2019, all rights reserved."
    rows = [
        (None, f"{notice}\nunnamed"),
        (9, notice.replace("19", "24")),
        (3, f"first\n\n{notice}\nfirst"),
        (3, f"first\n\n{notice}\nfirst"),
        (4, None),
    ]
    ids, texts = zip(*rows)
    actual = (
        line_dedup.drop_repeated_lines(documents(spark, texts, ids))
        .orderBy("doc_id")
        .collect()
    )
    assert actual == [(None, "unnamed"), *[(3, f"first\n\n{notice}")] * 2, (4, None)]


def test_min_near_chars_must_exceed_max_edits(spark):
    with pytest.raises(InvalidSettingError):
        line_dedup.dedup_lines(documents(spark, []), max_edits=3, min_near_chars=3)
