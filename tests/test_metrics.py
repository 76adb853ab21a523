import numpy as np
import pytest
from pyspark.sql.functions import lit

from settlecast.operators.curves import calibration_curves, roc_curves
from settlecast.operators.folds import stratified_folds
from settlecast.operators.metrics import (
    classification_report,
    confusion_matrices,
    price_metrics,
    score_metrics,
)
from settlecast.operators.profiles import feature_summary, null_counts, top_categories
from tests.support import compute_pairwise_auc, collect_by_key, frame

SCORED_SCHEMA = "model string, prob double, label int"
SIX_SCORES = [(0.1, 0), (0.4, 0), (0.4, 1), (0.5, 1), (0.7, 0), (0.9, 1)]


@pytest.fixture(scope="module")
def six(spark):
    return frame(spark, SCORED_SCHEMA, *[("m", *score) for score in SIX_SCORES])


@pytest.fixture(scope="module")
def many():
    """Return labels and scores by model: distinct, heavily tied, clustered, and a null model."""
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 1_500)
    probs = rng.beta(2 + labels, 3 - labels)
    scores = {
        "smooth": probs,
        "tied": probs.round(1),
        "crowded": probs * 1e-200,
        None: probs,
    }
    return {model: (labels, model_scores) for model, model_scores in scores.items()}


def make_scored_df(spark, scores_by_model):
    rows = [
        (model, prob, label)
        for model, (labels, scores) in scores_by_model.items()
        for label, prob in zip(labels.tolist(), scores.tolist())
    ]
    return frame(spark, SCORED_SCHEMA, *rows)


def test_metrics_match_hand_computed_values(six):
    metrics = score_metrics(six).first()
    assert (metrics.n, metrics.tn, metrics.fp, metrics.fn, metrics.tp) == (
        6,
        2,
        1,
        2,
        1,
    )
    assert (metrics.accuracy, metrics.auc, metrics.mean_prob) == pytest.approx(
        (0.5, 6.5 / 9, 0.5)
    )


def test_classification_report_matches_hand_computed_values(six):
    assert {
        name: values
        for name, *values in classification_report(score_metrics(six)).collect()
    } == {
        "NO": pytest.approx([0.5, 2 / 3, 4 / 7, 3]),
        "YES": pytest.approx([0.5, 1 / 3, 0.4, 3]),
        "macro avg": pytest.approx([0.5, 0.5, 17 / 35, 6]),
        "weighted avg": pytest.approx([0.5, 0.5, 17 / 35, 6]),
    }


def test_score_at_threshold_is_positive_only_when_inclusive(six):
    matrices = confusion_matrices(six, ["model"]).drop("model").collect()
    assert matrices == [(False, 2, 1, 2, 1), (True, 2, 1, 1, 2)]


def test_calibration_matches_hand_computed_values(six):
    curve = calibration_curves(six).select("bin", "yes_rate")
    assert dict(curve.collect()) == {1: 0, 7: 0.5, 9: 1, 13: 0, 17: 1}


def test_auc_is_null_for_empty_or_single_class_input(six):
    empty_metrics = score_metrics(six.where("false")).first()
    assert (empty_metrics.n, empty_metrics.accuracy, empty_metrics.auc) == (
        0,
        None,
        None,
    )
    assert score_metrics(six.where("label = 1")).select("n", "auc").first() == (3, None)
    assert roc_curves(six.where("label = 1"), ["model"]).isEmpty()


def test_auc_across_partitions_matches_pairwise_auc(spread_out, many):
    metrics = collect_by_key(
        score_metrics(make_scored_df(spread_out, many), ["model"]), "model"
    )
    for model, (labels, scores) in many.items():
        assert metrics[model].auc == pytest.approx(
            compute_pairwise_auc(labels, scores), abs=1e-14
        )


def test_price_auc_handles_out_of_range_prices(spread_out):
    prices = [-(2**31), -70_000, -1, 50, 50, 60_000, 2**31 - 1]
    labels = [1, 0, 0, 1, 0, 1, 0]
    markets = frame(spread_out, "last_yes_price int, label int", *zip(prices, labels))
    assert price_metrics(markets).first().auc == pytest.approx(
        compute_pairwise_auc(labels, prices)
    )


def test_roc_drops_collinear_points(spark):
    scores = zip([0.9, 0.8, 0.7, 0.6, 0.5, 0.4], [1, 1, 1, 1, 0, 0])
    points = roc_curves(
        frame(spark, SCORED_SCHEMA, *[("m", *score) for score in scores]), ["model"]
    )
    assert sorted(points.drop("model").collect()) == [
        (0, None, 0.0, 0.0),
        (1, 0.9, 0.0, 0.25),
        (2, 0.6, 0.0, 1.0),
        (3, 0.4, 1.0, 1.0),
    ]


def test_roc_area_across_partitions_matches_exact_auc(spread_out, many):
    points = (
        roc_curves(make_scored_df(spread_out, many), ["model"])
        .orderBy("point_idx")
        .collect()
    )
    for model, (labels, scores) in many.items():
        _, indices, _, fpr, tpr = zip(
            *[point for point in points if point.model == model]
        )
        assert list(indices) == list(range(len(indices)))
        assert (fpr[-1], tpr[-1]) == (1.0, 1.0)
        assert np.trapezoid(tpr, fpr) == pytest.approx(
            compute_pairwise_auc(labels, scores)
        )


def test_stratified_folds_are_contiguous_with_larger_folds_first(spread_out):
    rows = [(f"{i:02d}", int(i >= 8)) for i in reversed(range(10))]
    folds = stratified_folds(
        frame(spread_out, "ticker string, label int", *rows), ["ticker"]
    )
    assert [row.fold for row in sorted(folds.collect())] == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        0,
        1,
    ]


def test_quartiles_across_partitions_match_numpy(spread_out):
    values = np.concatenate(
        [np.random.default_rng(5).lognormal(size=1_001), np.zeros(297)]
    )
    rows = [
        (value, 7.0 if i == 0 else None, None)
        for i, value in enumerate(values.tolist())
    ]
    df = frame(spread_out, "x double, single double, absent double", *rows)
    stats = collect_by_key(feature_summary(df, df.columns), "feature")
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    moments = len(values), values.mean(), values.std(ddof=1)
    assert stats["x"][1:] == pytest.approx((*moments, *quantiles))
    assert stats["single"][1:] == (1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0)
    assert stats["absent"][1:] == (0, *[None] * 7)


def test_nan_counts_as_missing_and_only_critical_columns_fail(spark):
    rows = [("", None, float("nan")), ("b", "title", 1.0)]
    df = frame(spark, "ticker string, title string, avg_yes_price double", *rows)
    assert null_counts(df).select("n_null", "passed").collect() == [
        (0, True),
        (1, True),
        (1, False),
    ]


def test_top_categories_break_ties_by_name(spark):
    summary = frame(spark, "category string", *zip("ccbaZ")).withColumn("label", lit(1))
    top_df = top_categories(summary, k=3).select("position", "category")
    assert top_df.collect() == [(1, "c"), (2, "Z"), (3, "a")]
