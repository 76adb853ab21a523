import numpy as np
import pytest

from settlecast.models import passes
from settlecast.models.isotonic import IsotonicMaps
from settlecast.plans.forecasts import recalibrate_forecasts
from settlecast.sources import raw
from tests.support import raw_table_path, frame, read_report

SCORED_SCHEMA = "model string, ticker string, prob double, label int"


def fit_reference_isotonic(probs, labels):
    """Return the distinct probabilities and their isotonic fit by pool adjacent violators."""
    unique_probs, pools = np.unique(probs), []
    for prob in unique_probs:
        pool = np.array([labels[probs == prob].sum(), (probs == prob).sum(), 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    return unique_probs, [n_yes / n for n_yes, n, width in pools for _ in range(width)]


@pytest.mark.parametrize("session", ["spark", "spread_out"])
def test_tree_reduced_isotonic_fit_matches_single_pass_reference(
    request, monkeypatch, session
):
    monkeypatch.setattr(passes, "MERGE_FAN_IN", 2)
    spark = request.getfixturevalue(session)
    rng = np.random.default_rng(0)
    probs = rng.uniform(0.1, 0.9, 3_000).round(3)
    test_probs = np.linspace(0, 1, 57)
    true_probs = {"inflated": probs**3, "backwards": 1 - probs}
    labels = {
        model: (rng.random(len(probs)) < p).astype(int)
        for model, p in true_probs.items()
    }
    train_rows = [
        (model, "", *row)
        for model in labels
        for row in zip(probs, labels[model].tolist())
    ]
    test_rows = [
        (model, str(prob), prob, 0)
        for model in (*labels, "unseen")
        for prob in test_probs
    ]

    calibrated_df = IsotonicMaps.fit(frame(spark, SCORED_SCHEMA, *train_rows)).apply(
        frame(spark, SCORED_SCHEMA, *test_rows)
    )

    by_model = (
        calibrated_df.toPandas().sort_values("prob").groupby("model")["calibrated_prob"]
    )
    for model, model_labels in labels.items():
        expected = np.interp(test_probs, *fit_reference_isotonic(probs, model_labels))
        np.testing.assert_allclose(by_model.get_group(model), expected, atol=1e-12)
        assert by_model.get_group(model).is_monotonic_increasing
    assert by_model.get_group("unseen").isna().sum() == len(test_probs)


def test_recalibration_matches_train_yes_rate_and_reports_before_and_after(
    spark, small, tmp_path
):
    input_paths = (
        raw_table_path(small, export) for export in (raw.FORECASTS, raw.MARKETS)
    )
    train_df = recalibrate_forecasts(spark, *input_paths, str(tmp_path)).where(
        "split = 'train'"
    )
    for _, yes_rate, mean_prob in (
        train_df.groupBy("model").avg("label", "calibrated_prob").collect()
    ):
        assert mean_prob == pytest.approx(yes_rate)
    for name in ("comparison", "calibration"):
        report = read_report(tmp_path / "reports" / name)
        assert {row["recalibrated"] for row in report} == {"false", "true"}
