"""Vectorised word tokenisation and 64-bit n-gram hashing for batches of texts."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: word ``i`` is ``spellings[codes[i]]``, from text ``owners[i]``."""

    spellings: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(
        cls, texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
    ) -> "Words":
        """Split texts on ASCII whitespace, dropping words that are empty after ``normalize``."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        vocabulary = normalize(encoded.dictionary) if normalize else encoded.dictionary
        codes = encoded.indices.to_numpy()
        text_ids = np.repeat(
            np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy()
        )
        is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
        return cls(vocabulary, codes[is_word], text_ids[is_word], len(texts))

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def sum_by_text(self, vocab_weights: np.ndarray) -> np.ndarray:
        """Sum word weights per text, given one weight per vocabulary entry."""
        return np.bincount(
            self.owners, vocab_weights[self.codes], minlength=self.n_texts
        )

    def spelling_hashes(self) -> np.ndarray:
        """Return a hash of each vocabulary entry that is stable across batches and machines."""
        vocab_bytes = self.spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each word."""
        return self.spelling_hashes()[self.codes]


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length integer columns into one hash per row."""
    hashes = GOLDEN_RATIO_64
    for column in columns:
        hashes = hashes + column.astype(np.uint64, copy=False)
        for _ in range(2):
            hashes *= GOLDEN_RATIO_64
            hashes ^= hashes >> np.uint64(32)
    return hashes


def sliding_windows(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return all sliding windows of ``width`` values, as one column per offset in the window."""
    n_windows = max(len(values) - width + 1, 0)
    return [values[offset : offset + n_windows] for offset in range(width)]


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)
