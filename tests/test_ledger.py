"""Tests that an interrupted search resumes from its trial store and reuses only valid trials."""

from dataclasses import replace

import pytest

from settlecast.concurrency import PARALLELISM_SETTING
from settlecast.models.classical import Boosted
from settlecast.models.ledger import MANIFEST_FILE, TrialStore
from settlecast.models.passes import DEFAULT_TASK_BYTES
from settlecast.models.search import BATCH_SETTING, SearchSpace, tune
from tests.examples import (
    with_task_memory_limit,
    make_classification_data,
    make_training_set,
)

SPACE = SearchSpace(Boosted(learning_rate=0.3, n_trees=3), {"max_depth": (1, 3)})


@pytest.fixture(scope="module")
def train(spark):
    """Return a training set whose searches run in sequential batches of three fits."""
    training_set = with_task_memory_limit(
        spark,
        make_training_set(spark, *make_classification_data(300, 4), folded=True),
        DEFAULT_TASK_BYTES,
    )
    training_set.spark.conf.set(BATCH_SETTING, 3)
    training_set.spark.conf.set(PARALLELISM_SETTING, 1)
    return training_set


@pytest.fixture
def fitted(monkeypatch):
    """Record the fold of each fit (None for a refit) and raise after ``limit`` fits."""

    class FitLog(list):
        limit = None

    fit_log = FitLog()
    original_score = Boosted.held_out_scores
    original_fit = Boosted.fit

    def record_fits(*folds):
        if len(fit_log) == fit_log.limit:
            raise ConnectionError("made-up loss of the machine that runs the search")
        fit_log.extend(folds)

    def record_and_score(train, fits):
        return record_fits(*(fit.fold for fit in fits)) or original_score(train, fits)

    monkeypatch.setattr(Boosted, "held_out_scores", staticmethod(record_and_score))
    monkeypatch.setattr(
        Boosted,
        "fit",
        lambda self, train: record_fits(None) or original_fit(self, train),
    )
    return fit_log


def test_interrupted_search_resumes_without_repeating_fits(train, fitted, tmp_path):
    fitted.limit = 3
    with pytest.raises(ConnectionError):
        tune(SPACE, train, tmp_path)
    fitted.limit = None
    resumed = tune(SPACE, train, tmp_path)
    rerun = tune(SPACE, train, tmp_path)
    assert fitted == [0, 1, 2, 0, 1, 2, None]

    expected = tune(SPACE, train)
    for actual in (resumed, rerun):
        assert actual.standings == expected.standings
        assert actual.model.nodes.to_pylist() == expected.model.nodes.to_pylist()
        assert sorted(actual.held_out.collect()) == sorted(expected.held_out.collect())
    stored_aucs = [
        row.auc for row in TrialStore(train.spark, tmp_path).table().dropna().collect()
    ]
    assert stored_aucs == [
        auc for cv_result in resumed.standings for auc in cv_result.fold_aucs
    ]


def test_partially_written_or_stale_trials_are_recomputed(train, fitted, tmp_path):
    def count_fits(space, training_set):
        fitted.clear()
        tune(space, training_set, tmp_path)
        return len(fitted)

    base_space = SPACE.with_values(max_depth=(1,))
    assert count_fits(base_space, train) == 4
    for scores_path in tmp_path.glob("*/scores"):
        manifest_path = scores_path.parent / MANIFEST_FILE
        (scores_path.parent / f".{MANIFEST_FILE}.crc").unlink()
        manifest_path.write_text(manifest_path.read_text()[:-20])
    assert count_fits(base_space, train) == 3
    assert (
        count_fits(
            replace(base_space, learner=replace(base_space.learner, seed=1)), train
        )
        == 4
    )
    modified_df = train.rows.replace("00007", "99999", "ticker")
    assert count_fits(base_space, replace(train, rows=modified_df)) == 4
    assert count_fits(base_space, replace(train, rows=train.rows.repartition(5))) == 0
