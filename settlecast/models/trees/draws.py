"""Hash-based random sampling that is deterministic across tasks without shared RNG state."""

import math

import numpy as np

# The increment and the multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

MAX_BOOTSTRAP_COUNT = 15
_POISSON_CDF = np.cumsum(
    [math.exp(-1) / math.factorial(count) for count in range(MAX_BOOTSTRAP_COUNT)]
)

# About 98% of rows have a count below this, where direct comparison is faster than binary search.
_SMALL_BOOTSTRAP_COUNT = 4


def derive_seeds(seeds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Derive an independent 64-bit seed for each (seed, key) pair, with NumPy broadcasting."""
    hashes = (
        np.add(seeds, _INCREMENT)
        + np.asarray(keys, np.int64).view(np.uint64) * _INCREMENT
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def derive_tree_seeds(seed: int, tree_ids: np.ndarray) -> np.ndarray:
    """Derive a seed for each tree from the ensemble's seed."""
    return derive_seeds(np.uint64(seed % 2**64), tree_ids)


def derive_child_seeds(seeds: np.ndarray) -> np.ndarray:
    """Derive interleaved seeds for the left and right child of each node."""
    return derive_seeds(seeds[:, np.newaxis], np.array([-2, -3])).ravel()


def sample_uniform(seeds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample uniformly from [0, 1) for each (seed, key) pair."""
    return (derive_seeds(seeds, keys) >> np.uint64(11)).view(np.int64) * 2.0**-53


def sample_bootstrap_counts(seeds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample how many times each row appears in a full-size resample (Poisson bootstrap)."""
    uniforms = sample_uniform(seeds, keys)
    counts = sum(
        (uniforms > cdf).view(np.uint8) for cdf in _POISSON_CDF[:_SMALL_BOOTSTRAP_COUNT]
    )
    tail_indices = np.flatnonzero(counts == _SMALL_BOOTSTRAP_COUNT)
    counts.put(tail_indices, np.searchsorted(_POISSON_CDF, uniforms.take(tail_indices)))
    return counts


def sample_without_replacement(
    seeds: np.ndarray, n_samples: int, n_choices: int
) -> np.ndarray:
    """Sample one row of distinct integers below ``n_choices`` per seed (Floyd's algorithm)."""
    uniforms = sample_uniform(seeds, np.arange(n_samples + 1)[:, np.newaxis])
    samples = np.empty((n_samples, len(seeds)), np.int64)
    for i, max_value in enumerate(range(n_choices - n_samples, n_choices)):
        candidate = (uniforms[i] * (max_value + 1)).astype(np.int64)
        samples[i] = np.where(
            (samples[:i] == candidate).any(axis=0), max_value, candidate
        )
    # Without a random offset, high values would come late in each row and lose every tie-break.
    return (samples + (uniforms[-1] * n_choices).astype(np.int64)).T.copy() % n_choices
