"""Compare histogram-based trees with brute-force split search and across execution strategies."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from settlecast.errors import InvalidSettingError
from settlecast.models import passes
from settlecast.models.classical import Boosted, Forest
from settlecast.models.search import plan_shared_fits
from settlecast.models.trees import draws
from settlecast.models.trees.bins import BinnedSet
from settlecast.models.trees.quantiles import RANK_TOLERANCE, compute_bin_thresholds
from tests.examples import (
    with_task_memory_limit,
    make_classification_data,
    make_training_set,
)

VALUES, LABELS = make_classification_data(400, 7)
VALUES = VALUES.round(1)
YES_WEIGHT = (1 - LABELS).sum() / LABELS.sum()

BOOSTED = Boosted(
    learning_rate=0.3, n_trees=3, max_depth=3, leaf_penalty=2.0, feature_share=0.8
)

# Task memory limit that fits about 100 rows.
SMALL_TASK_BYTES = 15_000


@pytest.fixture(scope="module")
def train(spark):
    return make_training_set(spark, VALUES, LABELS, folded=True)


@pytest.fixture(scope="module")
def blocks(spark, train):
    multi_block_train = with_task_memory_limit(spark, train, SMALL_TASK_BYTES)
    assert (
        BinnedSet.of(train).is_one_block
        and not BinnedSet.of(multi_block_train).is_one_block
    )
    return multi_block_train


@pytest.fixture(scope="module")
def keys(train):
    return BinnedSet.of(train).rows.orderBy("ticker").toArrow()["key"].to_numpy()


def iter_candidate_splits(node_mask, features):
    """Yield the left-child row mask for each candidate split."""
    for feature in features:
        for threshold in np.unique(VALUES[node_mask, feature])[1:]:
            yield node_mask & (VALUES[:, feature] < threshold)


def held_out(learners, train):
    trials = [
        {3 * i + fold: learner for i, learner in enumerate(learners)} for fold in (0, 1)
    ]
    fits = [
        fit
        for fold in (0, 1)
        for fit in plan_shared_fits(trials[fold], fold, train.size)
    ]
    return sorted(learners[0].held_out_scores(train, fits).collect())


def test_bins_are_exact_for_low_cardinality_and_quantiles_for_high_cardinality(spark):
    squares = np.arange(1024.0) ** 2
    adjacent_floats = [1.0, np.nextafter(1.0, 2.0)]
    columns = [
        squares,
        np.arange(1024) % 256,
        np.resize(adjacent_floats, 1024),
        np.zeros(1024),
    ]
    binned = BinnedSet.of(
        make_training_set(spark, np.column_stack(columns), np.arange(1024) % 2)
    )
    quantile_edges, exact_edges, adjacent_edges, constant_edges = binned.bins.thresholds
    np.testing.assert_equal(quantile_edges, (squares[3:-1:4] + squares[4::4]) / 2)
    np.testing.assert_equal(exact_edges, np.arange(255) + 0.5)
    assert (list(adjacent_edges), list(constant_edges)) == (adjacent_floats[1:], [])
    codes = [list(row.codes) for row in binned.rows.orderBy("ticker").collect()]
    assert codes == [[i // 4, i % 256, i % 2, 0] for i in range(1024)]


def test_quantiles_of_tight_cluster_with_outliers_are_accurate_for_any_partitioning(
    spark,
):
    rng = np.random.default_rng(0)
    values = np.r_[
        -0.03 + 1e-12 * rng.normal(size=30_000), rng.lognormal(0, 40, 9_000), np.inf
    ]
    df = spark.createDataFrame(pa.table({"values": values[:, np.newaxis].tolist()}))
    (edges,), (partitioned_edges,) = (
        compute_bin_thresholds(df.repartition(n), 1, 256) for n in (1, 7)
    )
    np.testing.assert_equal(partitioned_edges, edges)
    quantile_ranks = np.sort(values).searchsorted(edges) / len(values)
    np.testing.assert_allclose(
        quantile_ranks, np.arange(1, 256) / 256, atol=RANK_TOLERANCE
    )


@pytest.mark.parametrize("row_share", [1.0, 0.6])
def test_boosted_nodes_match_brute_force_split_search(train, keys, row_share):
    learner = replace(BOOSTED, n_trees=8, max_depth=4, row_share=row_share)
    trees = learner.fit(train).nodes.to_pandas().groupby("tree_id")
    margins = np.zeros(len(LABELS))
    feature_subsets = set()
    for tree_id, nodes in trees:
        sampled = (
            draws.sample_uniform(
                draws.derive_tree_seeds(learner.seed, np.array([tree_id])), keys
            )
            < row_share
        )
        prob = 1 / (1 + np.exp(-margins))
        weights = np.where(LABELS, YES_WEIGHT, 1) * sampled
        grad, hess = weights * (prob - LABELS), weights * prob * (1 - prob)
        features = learner.tree_features(tree_id, 7)
        feature_subsets.add(tuple(features))
        assert len(features) == 5 and sampled.mean() == pytest.approx(
            row_share, abs=0.08
        )

        def score(mask):
            return grad[mask].sum() ** 2 / (hess[mask].sum() + learner.leaf_penalty)

        node_states = {0: (np.ones(len(LABELS), bool), 0)}
        for node in nodes.itertuples():
            mask, depth = node_states[node.position]
            gains = [
                score(left) + score(mask & ~left) - score(mask)
                for left in iter_candidate_splits(mask, features)
                if min(hess[left].sum(), hess[mask & ~left].sum()) >= 1 and depth < 4
            ]
            sums = grad[mask].sum(), hess[mask].sum()
            assert (node.grad, node.hess) == pytest.approx(sums, abs=1e-7 * mask.sum())
            if node.feature is None:
                assert max(gains, default=0) <= 1e-6
                assert node.leaf == pytest.approx(
                    -0.3 * sums[0] / (sums[1] + 2), abs=1e-6
                )
                margins = margins + mask * node.leaf
            else:
                left = mask & (VALUES[:, int(node.feature[1:])] < node.threshold)
                split_gain = score(left) + score(mask & ~left) - score(mask)
                assert (node.gain, split_gain) == pytest.approx(
                    (max(gains), max(gains)), abs=1e-4
                )
                node_states |= {
                    node.below: (left, depth + 1),
                    node.above: (mask & ~left, depth + 1),
                }
    assert len(trees) == 8 and len(feature_subsets) > 3


def test_single_block_and_multi_block_boosted_trees_match(train, blocks):
    single_block = BOOSTED.fit(train)
    multi_block = BOOSTED.fit(blocks)
    assert len(single_block.nodes) > 10 * BOOSTED.n_trees and multi_block.nodes.equals(
        single_block.nodes
    )


def test_shared_pass_boosted_scores_match_per_task_scores(train, blocks, monkeypatch):
    monkeypatch.setattr(passes, "MERGE_FAN_IN", 2)
    learners = [
        replace(BOOSTED, n_trees=n, max_depth=depth)
        for n, depth in [(1, 3), (2, 2), (1, 2)]
    ]
    expected = held_out(learners, train)
    assert (
        len({row.trial for row in expected}) == 6
        and held_out(learners, blocks) == expected
    )


def test_bootstrap_and_feature_sampling_are_unbiased():
    seeds = draws.derive_tree_seeds(1, np.arange(20_000))
    counts = draws.sample_bootstrap_counts(seeds, np.array([5]))
    subsets = draws.sample_without_replacement(seeds, 3, 10)
    assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.04)
    assert all(len(set(subset)) == 3 for subset in subsets.tolist())
    for column in subsets.T:
        assert np.bincount(column) == pytest.approx([2_000] * 10, rel=0.1)


@pytest.mark.parametrize(
    "kind, setting",
    [
        (Boosted, {"row_share": 0}),
        (Boosted, {"leaf_penalty": -1}),
        (Forest, {"min_leaf": 0}),
    ],
)
def test_invalid_hyperparameters_are_rejected(kind, setting):
    with pytest.raises(InvalidSettingError):
        kind(**setting)
