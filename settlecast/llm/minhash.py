"""Word shingling, MinHash signatures and Bayesian pruning thresholds for candidate pairs."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from settlecast.errors import InvalidSettingError
from settlecast.llm.binomial import binomial_cdf
from settlecast.llm.tasks import sizes_to_offsets, spans_to_indices
from settlecast.llm.words import Words, hash_columns, sliding_windows


@dataclass(frozen=True)
class Similarity:
    """MinHash LSH settings for a Jaccard ``threshold`` over shingles of ``shingle_words`` words.

    Two texts become a candidate pair if their signatures match in any of ``n_bands`` bands of
    ``band_size`` values. A pair is pruned once its probability of reaching the threshold falls
    below ``tolerance``. With the defaults, the false negative rate is about one in 40,000 for pairs
    exactly at the threshold, and one in two million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 <= self.tolerance < 1):
            raise InvalidSettingError(
                "the threshold and the tolerance lie between 0 and 1"
            )
        if min(self.shingle_words, self.n_bands, self.band_size) < 1:
            raise InvalidSettingError("shingles, bands and signatures cannot be empty")

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of shingle hashes in text order, and the shingle count per text.

        Case is ignored. A text shorter than a shingle yields one, or none if it has no words.
        """
        words = Words.of(texts, pc.utf8_lower)
        padding = self.shingle_words - 1
        n_words = words.counts()
        padded = np.zeros(len(words.codes) + padding * len(texts), np.uint64)
        padded[np.arange(len(words.codes)) + padding * words.owners] = words.hashes()
        sizes = np.maximum(n_words - padding, n_words > 0)
        starts = spans_to_indices(sizes_to_offsets(n_words + padding)[:-1], sizes)
        return hash_columns(sliding_windows(padded, self.shingle_words))[starts], sizes

    def signatures(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature per text. 16 bits per value are enough for comparison."""
        n_values = self.n_bands * self.band_size
        factors, shifts = (
            hash_columns([np.arange(2 * n_values)]).astype(np.uint32).reshape(2, -1)
        )
        values = hashes.astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        signatures = np.zeros((len(sizes), n_values), np.uint16)
        permuted = np.empty_like(values)
        for column, (factor, shift) in enumerate(zip(factors | 1, shifts)):
            np.multiply(values, factor, out=permuted)
            permuted += shift
            signatures[sizes > 0, column] = np.minimum.reduceat(permuted, starts)
        return signatures

    def fewest_agreements(self) -> list[int]:
        """Return the minimum cumulative matches a pair needs after each band to avoid pruning.

        Each value matches with probability equal to the similarity. Under a uniform prior, ``m``
        matches out of ``n`` give the posterior Beta(m + 1, n - m + 1). Its mass above the threshold
        equals the probability of at most ``m`` successes under Binomial(n + 1, threshold).
        """
        n_compared = range(
            self.band_size, self.band_size * self.n_bands + 1, self.band_size
        )
        return [
            (binomial_cdf(n, n + 1, self.threshold) < self.tolerance).sum()
            for n in n_compared
        ]
