"""Detect exact and approximate occurrences of benchmark items in documents.

An item has leaked if some span of a document is within its error budget, measured in word
insertions, deletions and substitutions. Comparison ignores case and punctuation. If the item is
split into ``budget + 1`` pieces, the pigeonhole principle guarantees that one of them matches
exactly. Verifying only the windows around exact piece hits, with the bit-parallel edit distance of
Myers (1999), therefore gives no false negatives.

Items are broadcast, so documents are not shuffled. A benchmark too large to broadcast is split into
groups by measured size, and the documents are scanned once per group.
"""

import bisect
import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_union, explode, size, sort_array, struct

from settlecast.errors import InvalidSettingError
from settlecast.llm.item_groups import iter_item_groups
from settlecast.llm.tasks import (
    sizes_to_offsets,
    slices_by_size,
    spans_to_indices,
    sanitize_text,
    with_computed_columns,
)
from settlecast.llm.words import GOLDEN_RATIO_64, Words
from settlecast.models.tasks import broadcast_per_worker
from settlecast.sources.scratch import materialize

MAX_ERROR_RATE = 0.2
MAX_GROUP_BYTES = 16 * 2**20
HITS_AT_ONCE = 200_000

# Shorter excerpts are too likely to appear in unrelated text by chance.
MIN_EXCERPT_WORDS = 8

# In scripts that are written without spaces, every character counts as a word.
UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


class _PiecePostings(NamedTuple):
    """Inverted index: the postings for ``hashes[i]`` span ``firsts[i]`` to ``firsts[i + 1]``."""

    hashes: pd.Index
    firsts: np.ndarray
    items: np.ndarray
    begins: np.ndarray


class PieceIndex:
    """Index of benchmark item pieces, keyed by word count and hash."""

    def __init__(self, items: pa.Table, max_error_rate: float) -> None:
        words = _words(items["text"].combine_chunks())
        self._item_ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._sizes = words.counts()
        self._starts = sizes_to_offsets(self._sizes)
        self._budgets = np.floor(self._sizes * max_error_rate + 1e-9).astype(np.int64)

        n_pieces = np.where(self._sizes > 0, self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece_pos = np.arange(len(item_idx)) - sizes_to_offsets(n_pieces)[item_idx]
        begin, end = (
            (piece_pos + step) * self._sizes[item_idx] // n_pieces[item_idx]
            for step in (0, 1)
        )
        self._pieces = {}
        for length, hashes in _ngram_hashes(self._words, set((end - begin).tolist())):
            piece_idx = np.flatnonzero(end - begin == length)
            codes, uniques = pd.factorize(
                hashes[self._starts[item_idx[piece_idx]] + begin[piece_idx]]
            )
            piece_idx = piece_idx[np.argsort(codes)]
            offsets = sizes_to_offsets(np.bincount(codes))
            self._pieces[length] = _PiecePostings(
                pd.Index(uniques), offsets, item_idx[piece_idx], begin[piece_idx]
            )

    def leaks(self, texts: pa.Array) -> list[list[dict[str, Any]]]:
        """Return the items found in each text, with their minimum edit distances."""
        words = _words(texts)
        min_distances = defaultdict(lambda: math.inf)
        hashes = words.hashes()
        for hits in self._hits(words, hashes):
            for (text_idx, item_idx), pair_hits in itertools.groupby(
                hits, lambda hit: hit[:2]
            ):
                pattern = self._words[
                    self._starts[item_idx] : self._starts[item_idx + 1]
                ].tolist()
                windows = (
                    hashes[start:end]
                    for start, end in _merge_intervals(hit[2:] for hit in pair_hits)
                )
                distance = min(
                    min_substring_distance(pattern, window.tolist())
                    for window in windows
                )
                if distance <= self._budgets[item_idx]:
                    min_distances[text_idx, item_idx] = min(
                        min_distances[text_idx, item_idx], distance
                    )
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), distance in min_distances.items():
            matches[text_idx].append(
                {"item_id": self._item_ids[item_idx], "distance": distance}
            )
        return matches

    def _hits(self, words: Words, hashes: np.ndarray) -> Iterator[list[list[int]]]:
        """Yield sorted batches of ``(text_idx, item_idx, start, end)``, one word window per hit.

        Batch size is bounded because many items may share a piece that a text repeats.
        """
        text_offsets = sizes_to_offsets(words.counts())
        for length, ngrams in _ngram_hashes(hashes, self._pieces.keys()):
            piece_hashes, offsets, items, begins = self._pieces[length]
            codes = piece_hashes.get_indexer(ngrams)
            hit_positions = np.flatnonzero(codes >= 0)
            posting_starts = offsets[codes[hit_positions]]
            n_pieces = offsets[codes[hit_positions] + 1] - posting_starts
            for batch in slices_by_size(n_pieces, HITS_AT_ONCE):
                piece_idx = spans_to_indices(posting_starts[batch], n_pieces[batch])
                position = np.repeat(hit_positions[batch], n_pieces[batch])
                item_idx = items[piece_idx]
                text_idx = words.owners[position]
                budget = self._budgets[item_idx]
                aligned_start = position - begins[piece_idx]
                start = np.maximum(aligned_start - budget, text_offsets[text_idx])
                end = np.minimum(
                    aligned_start + self._sizes[item_idx] + budget,
                    text_offsets[text_idx + 1],
                )
                yield sorted(np.column_stack([text_idx, item_idx, start, end]).tolist())


def min_substring_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of ``text``.

    Each column of the distance matrix is encoded as two bit vectors, marking the positive and
    negative vertical deltas.
    """
    match_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        matches = match_masks.get(symbol, 0)
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_error_rate: float = MAX_ERROR_RATE,
    max_group_bytes: int = MAX_GROUP_BYTES,
) -> DataFrame:
    """Add ``leaks``, a sorted array of ``(item_id, distance)`` for the items in each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. An item's budget is ``max_error_rate`` times
    its word count, rounded down. Items and documents without words never match, and duplicate items
    count once.
    """
    if not 0 <= max_error_rate < 1:
        raise InvalidSettingError("the error rate must be at least 0 and below 1")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    leaks_type = f"array<struct<item_id: {id_type}, distance: int>>"
    rows = docs.drop("leaks").select(
        struct("*").alias("row"), array().cast(leaks_type).alias("leaks")
    )
    for group_idx, group in enumerate(iter_item_groups(benchmark, max_group_bytes)):
        get_index = broadcast_per_worker(
            docs.sparkSession, PieceIndex(group, max_error_rate)
        )
        # Checkpoint between groups so that a task does not load all their indexes at once.
        rows = with_computed_columns(
            materialize(rows) if group_idx else rows,
            sanitize_text("row.text"),
            f"found {leaks_type}",
            lambda texts, get_index=get_index: [get_index().leaks(texts)],
        ).select("row", array_union("leaks", "found").alias("leaks"))
    return rows.select("row.*", sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    max_error_rate: float = MAX_ERROR_RATE,
    min_excerpt_words: int = MIN_EXCERPT_WORDS,
) -> DataFrame:
    """Drop rows that contain a benchmark item or an excerpt of one; other rows are unchanged."""
    packed = docs.select(struct("*").alias("row"), "text")
    with_leaks = find_leaks(
        packed, with_excerpts(benchmark, min_excerpt_words), max_error_rate
    )
    return with_leaks.where(size("leaks") == 0).select("row.*")


def with_excerpts(
    benchmark: DataFrame, min_words: int = MIN_EXCERPT_WORDS
) -> DataFrame:
    """Add each item's excerpts under the same ``item_id``, to match quotes with missing lines.

    An excerpt has at least ``min_words`` words. It is either a line plus enough following lines to
    reach that count, or the first line followed by the last. Those two lines merge with the text
    surrounding a quote, so line deduplication keeps them when it removes the lines in between.
    """
    if min_words < 1:
        raise InvalidSettingError("an excerpt has at least one word")
    items = benchmark.select("item_id", "text")
    schema = "passages array<string>"
    with_passages = with_computed_columns(
        items,
        sanitize_text(),
        schema,
        lambda texts: _extract_passages(texts, min_words),
    )
    return materialize(
        with_passages.select("item_id", explode("passages").alias("text"))
    )


def _extract_passages(texts: pa.Array, min_words: int) -> list[list[list[str]]]:
    line_lists = pc.split_pattern(texts, "\n")
    lines_with_counts = zip(
        line_lists.flatten().to_pylist(), _words(line_lists.flatten()).counts().tolist()
    )
    passages = []
    for text, n_lines in zip(
        texts.to_pylist(), pc.list_value_length(line_lists).to_pylist()
    ):
        lines = [
            (line, n_words)
            for line, n_words in itertools.islice(lines_with_counts, n_lines)
            if n_words
        ]
        passages.append([text, *_iter_excerpts(lines, min_words)])
    return [passages]


def _iter_excerpts(lines: Sequence[tuple[str, int]], min_words: int) -> Iterator[str]:
    """Yield an item's excerpts, given ``(line, word count)`` for each line that has words."""
    for start in range(len(lines)):
        texts, word_counts = zip(*lines[start : start + min_words])
        n_lines = (
            bisect.bisect_left(list(itertools.accumulate(word_counts)), min_words) + 1
        )
        if n_lines <= len(texts):
            yield "\n".join(texts[:n_lines])
    if len(lines) > 2:
        texts, word_counts = zip(lines[0], lines[-1])
        if sum(word_counts) >= min_words:
            yield "\n".join(texts)


def _words(texts: pa.Array) -> Words:
    return Words.of(
        pc.replace_substring_regex(texts, UNSPACED_CHARACTER, r" \0 "), _normalize_words
    )


def _normalize_words(spellings: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_lower(spellings), r"[^\p{L}\p{M}\p{N}]+", ""
    )


def _ngram_hashes(
    hashes: np.ndarray, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested length with the hashes of all word n-grams of that length."""
    ngrams = hashes
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, ngrams
        ngrams = ngrams[:-1] * GOLDEN_RATIO_64 + hashes[length:]


def _merge_intervals(intervals: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping sorted intervals, so that no word is verified twice for an item."""
    merged = []
    for start, end in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
