import pytest
from pyspark.sql.functions import unix_seconds

from settlecast.errors import MalformedInputError
from settlecast.operators.markets import eligible_markets
from settlecast.operators.paths import paths_from_steps, paths_from_trades
from settlecast.operators.trajectory import market_trajectory, require_complete
from settlecast.plans.saved import load_paths, load_prefixes
from settlecast.queries.exports import Exports
from settlecast.settings import TRAJECTORY_CUTOFF
from settlecast.sources import schemas
from settlecast.sources.scratch import materialize
from settlecast.sources.small import create_small_df
from tests.support import (
    START,
    assert_same_rows,
    make_markets_df,
    make_category_rules,
    make_trades_df,
)
from tests.worked_example import MARKETS, RULES, TRADES


@pytest.fixture(scope="module")
def four_steps(spark):
    eligible = eligible_markets(
        make_markets_df(spark, MARKETS), make_category_rules(spark, *RULES)
    )
    return materialize(
        market_trajectory(eligible, make_trades_df(spark, TRADES), n_steps=4)
    )


def test_trajectory_steps_match_worked_example(four_steps):
    offset = unix_seconds("grid_time") - int(START.timestamp())
    steps = four_steps.select("ticker", "step_idx", offset, "yes_price", "cum_volume")
    actual = {}
    for ticker, _, *values in sorted(steps.collect()):
        actual.setdefault(ticker, []).append(tuple(values))
    assert actual == {
        "plain": [(0, 50, 0), (3600, 60, 50), (7200, 60, 50), (10800, 90, 90)],
        "short": [(0, 30, 5), (450, 30, 5), (900, 50, 20), (1350, 50, 20)],
        "untraded": [(0, 50, 0), (3600, 50, 0), (7200, 50, 0), (10800, 50, 0)],
        "seconds": [(0, 50, 0), (2, 50, 0), (5, 70, 0), (8, 70, 0)],
        "instant": [(0, 50, 0)] * 4,
        "tied": [(0, 25, 6), (3600, 25, 6), (7200, 25, 6), (10800, 25, 6)],
    }


def test_paths_from_steps_match_paths_from_trades(spark, awkward):
    exports = Exports(spark, awkward)
    shuffled = materialize(exports.trajectory().repartition(5, "step_idx"))
    actual = require_complete(paths_from_steps(shuffled))
    assert_same_rows(actual, paths_from_trades(exports.eligible(), exports.trades))


@pytest.mark.parametrize(
    "steps",
    [
        range(99),
        [*range(100), 64],
        [*range(63), 62, *range(64, 100)],
        range(1, 101),
        [None] * 100,
    ],
    ids=["missing", "extra", "one for another", "shifted", "unnumbered"],
)
@pytest.mark.parametrize("load", [load_paths, load_prefixes])
def test_load_reports_market_with_invalid_step_indices(spark, steps, load):
    steps_by_ticker = {"whole": range(100), "broken": steps}
    rows = [
        {"ticker": ticker, "step_idx": i}
        for ticker, indices in steps_by_ticker.items()
        for i in indices
    ]
    with pytest.raises(MalformedInputError, match=r"1 market\(s\), such as broken"):
        load(
            spark,
            create_small_df(spark, rows, schemas.TRAJECTORY),
            cutoff=TRAJECTORY_CUTOFF,
        )


@pytest.mark.parametrize("load", [load_paths, load_prefixes])
def test_load_scans_trajectory_once_and_prunes_title_column(
    spark, saved, monkeypatch, load
):
    plans = []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    monkeypatch.setattr(
        "settlecast.plans.saved.materialize", lambda df: materialize(record_plan(df))
    )
    monkeypatch.setattr(
        "settlecast.plans.saved.require_complete", lambda df, *_: record_plan(df)
    )
    load(spark, saved.trajectory, cutoff=TRAJECTORY_CUTOFF)
    assert [plan.count("FileScan") for plan in plans] == [1, 0]
    assert "title" not in plans[0]
