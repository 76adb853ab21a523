"""Tests that approximate aggregates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import array, exp, explode, lit, randn, timestamp_seconds

from settlecast.operators.estimates import (
    approximate_quartiles,
    bounded_auc,
    traded_markets,
)
from settlecast.operators.metrics import score_metrics
from settlecast.operators.profiles import QUARTILES
from settlecast.queries.forecasts import auc_approx
from settlecast.queries.intake import traded_markets_approx
from settlecast.queries.profiles import feature_quartiles_approx
from tests.support import collect_by_key, make_category_rules, run_reference_query


@pytest.fixture(params=["small", "awkward"])
def exports(request):
    return request.getfixturevalue(request.param)


def assert_quartiles_within_tolerance(row, values):
    values = np.sort(values)
    assert (row.n, row.min_value, row.max_value) == pytest.approx(
        (len(values), *values[[0, -1]])
    )
    for name, quantile in QUARTILES.items():
        ranks = 1 + np.flatnonzero(
            np.isclose(values, row[name], rtol=1e-12, atol=1e-12)
        )
        assert np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1


def assert_bounds_contain_auc(bounds, exact_auc):
    if exact_auc is None:
        assert (bounds.auc, bounds.auc_low, bounds.auc_high) == (None, None, None)
        return
    assert 0 <= bounds.auc_low <= bounds.auc <= bounds.auc_high <= 1
    assert bounds.auc_low - 1e-12 <= exact_auc <= bounds.auc_high + 1e-12
    assert bounds.auc_high - bounds.auc_low <= 0.002


def test_summary_quartiles_are_within_tolerance(spark, exports):
    exact = run_reference_query("feature_values", exports).to_pandas().dropna()
    groups = exact.groupby(["split", "feature"])["value"]
    estimates = feature_quartiles_approx(spark, exports).collect()
    assert {(row.split, row.feature) for row in estimates} == set(groups.groups)
    for row in estimates:
        assert_quartiles_within_tolerance(
            row, groups.get_group((row.split, row.feature))
        )


def test_quartiles_are_within_tolerance_beyond_sketch_capacity(spark):
    df = spark.range(300_000, numPartitions=8).select(exp(randn(1)).alias("x"))
    assert_quartiles_within_tolerance(
        approximate_quartiles(df, [], ["x"]).first(), df.toArrow()["x"]
    )


def test_auc_bounds_contain_exact_auc_for_logged_models(spread_out, exports):
    estimates = collect_by_key(auc_approx(spread_out, exports), "model")
    exact = run_reference_query("forecast_auc", exports).to_pylist()
    assert set(estimates) == {row["model"] for row in exact}
    for row in exact:
        assert estimates[row["model"]][1:3] == (row["n_yes"], row["n_no"])
        assert_bounds_contain_auc(estimates[row["model"]], row["auc"])


def test_auc_bounds_hold_for_dispersed_and_clustered_scores(spark):
    scored_df = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 'spread', 'crowded') AS model",
        "rand(1) AS signal",
        "rand(2) AS noise",
    )
    scored_df = scored_df.selectExpr(
        "model",
        "int(noise < signal) AS label",
        "if(model = 'spread', signal, 0.3 + signal * 1e-9) AS prob",
    )
    estimates = collect_by_key(bounded_auc(scored_df, ["model"]), "model")
    for model, exact in collect_by_key(
        score_metrics(scored_df, ["model"]), "model"
    ).items():
        assert_bounds_contain_auc(estimates[model], exact.auc)
    assert estimates["spread"].auc_low < estimates["spread"].auc_high


def test_traded_market_counts_are_within_tolerance(spark, exports):
    estimates = {
        row[:2]: row for row in traded_markets_approx(spark, exports).collect()
    }
    exact = run_reference_query("traded_markets", exports).to_pylist()
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["category"], row["trade_month"]]
        assert estimate.n_trade_rows == row["n_trade_rows"]
        assert estimate.n_markets == pytest.approx(row["n_markets"], rel=0.05, abs=2)


def test_overall_count_deduplicates_markets_across_months(spark):
    markets = spark.range(80_000).selectExpr(
        "string(id) AS ticker", "'A' AS event_ticker"
    )
    trade_times = explode(
        array(*[timestamp_seconds(lit(day * 86_400)) for day in (1, 2, 40)])
    )
    estimates = traded_markets(
        markets,
        markets.withColumn("created_time", trade_times),
        make_category_rules(spark),
    )
    assert dict(
        estimates.select("trade_month", "n_markets").collect()
    ) == pytest.approx({"1970-01": 80_000, "1970-02": 80_000, "all": 80_000}, rel=0.05)
