"""Tests for the model training jobs, using small learners on saved tables of about 900 markets."""

from dataclasses import replace

import numpy as np
import pytest

from settlecast.errors import MissingInputError
from settlecast.models.classical import Boosted, Forest, Logistic
from settlecast.models.search import SearchSpace
from settlecast.plans import score
from tests.support import compute_pairwise_auc, read_report, run_reference_query

FOREST = Forest(n_trees=15, max_depth=4)
BOOSTED = Boosted(
    learning_rate=0.2, n_trees=3, max_depth=3, feature_share=1.0, min_child_hess=5.0
)
LOGISTIC_SPACE = SearchSpace(Logistic(tolerance=1e-4), {"c": (0.01,)})
FOREST_SPACE = SearchSpace(FOREST, {"min_leaf": (20,)})
BOOSTED_SPACE = SearchSpace(BOOSTED, {"max_depth": (3,)})
SPACES = {"logistic": LOGISTIC_SPACE, "forest": FOREST_SPACE, "boosted": BOOSTED_SPACE}


@pytest.fixture(scope="module")
def stated(small):
    return lambda name: run_reference_query(name, small).to_pandas()


def read_report_column(job_result, report_name, column):
    return [
        row[column] for row in read_report(job_result.folder / "reports" / report_name)
    ]


def price_auc_at(load_reference, step):
    """Return the AUC of the price at ``step`` on the sequence models' test split."""
    test_tickers = load_reference("trajectory_sides").query("sequence_split == 'test'")[
        ["ticker"]
    ]
    prices = (
        load_reference("market_trajectory")
        .query(f"step_idx == {step}")
        .merge(test_tickers)
    )
    return compute_pairwise_auc(prices["label"], prices["yes_price"])


def test_scoring_raises_when_saved_model_is_missing(spark, saved, tmp_path):
    with pytest.raises(MissingInputError, match="no saved model"):
        score.score_summary(spark, saved.summary, tmp_path, "random_forest", tmp_path)
