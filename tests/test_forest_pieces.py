"""Tests that processing rows in small chunks does not change a forest's fitted trees."""

import tracemalloc

import numpy as np

from settlecast.models.trees import draws, nodes
from settlecast.models.trees.bins import Block


def make_random_block(n_rows, n_features=17):
    rng = np.random.default_rng(0)
    bin_codes = rng.integers(256, size=(n_rows, n_features), dtype=np.uint8)
    labels = (rng.integers(256, size=n_rows) < bin_codes[:, 0]).astype(np.int32)
    return Block(
        rng.integers(2**62, size=n_rows),
        labels,
        np.arange(n_rows) * 3 // n_rows,
        bin_codes,
    )


def test_bootstrap_counts_match_full_poisson_cdf_search():
    seeds = draws.derive_tree_seeds(1, np.arange(3))[:, np.newaxis]
    keys = np.arange(50_000)
    expected = np.searchsorted(draws._POISSON_CDF, draws.sample_uniform(seeds, keys))
    np.testing.assert_equal(draws.sample_bootstrap_counts(seeds, keys), expected)
