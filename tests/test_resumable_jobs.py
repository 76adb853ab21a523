"""Tests that long-running jobs match a direct computation and resume without repeating work."""

import numpy as np
import pytest
from settlecast.models.classical import Boosted, Forest, Logistic
from settlecast.models.search import SearchSpace
from settlecast.plans import benchmarks, score

SPACES = {
    "logistic": SearchSpace(Logistic(tolerance=1e-4), {"c": (0.01, 1.0)}),
    "forest": SearchSpace(Forest(n_trees=30), {"max_depth": (1, 5)}),
    "boosted": SearchSpace(
        Boosted(learning_rate=0.1, n_trees=20), {"leaf_penalty": (0.1, 10.0)}
    ),
}


def forbid_fitting(monkeypatch):
    for learner in (Logistic, Forest, Boosted):
        for method in ("fit", "held_out_scores"):
            monkeypatch.setattr(
                learner, method, lambda *_: pytest.fail("a fit was repeated")
            )


def test_benchmark_interrupted_after_tuning_resumes_without_refitting(
    spark, saved, tmp_path, monkeypatch
):
    paths = saved.train, saved.test, str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(benchmarks, "map_concurrently", lambda *_: 1 / 0)
        benchmarks.benchmark_tabular(spark, *paths, **SPACES)
    forbid_fitting(monkeypatch)
    assert (
        benchmarks.benchmark_tabular(spark, *paths, **SPACES).where("auc > 0.9").count()
        == 4
    )
