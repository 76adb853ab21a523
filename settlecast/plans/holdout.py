"""Evaluate and compare fitted models on held-out markets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from settlecast.concurrency import map_concurrently, run_concurrently
from settlecast.functions.outcomes import implied_probability
from settlecast.models.classical import ClassicalModel
from settlecast.models.datasets import Dataset, Model
from settlecast.operators.curves import calibration_curves, roc_curves
from settlecast.operators.metrics import (
    OUTCOMES,
    classification_report,
    metrics_against_price,
)
from settlecast.operators.stacking import union_all
from settlecast.settings import BASELINE
from settlecast.sources.reports import ReportWriter
from settlecast.sources.scratch import materialize
from settlecast.sources.small import create_df_from_rows, create_small_df


class Contender(NamedTuple):
    """A candidate model's test scores and its metadata (``facts``), keyed by result column."""

    scored: DataFrame
    facts: Mapping[str, Any]

    @classmethod
    def of(cls, fitted_model: Model, dataset: Dataset, **facts: Any) -> "Contender":
        """Create a candidate by scoring the dataset's test split with a fitted model."""
        return cls(
            fitted_model.score(dataset.test), {"n_train": dataset.train.size, **facts}
        )

    @classmethod
    def price(cls, dataset: Dataset) -> "Contender":
        """Create the last-price baseline candidate for the dataset's test split."""
        scored_df = dataset.test.withColumn("prob", implied_probability())
        return cls(scored_df, {"model": BASELINE, "n_train": dataset.train.size})


@dataclass(frozen=True)
class HoldOut:
    """Holdout scores for all candidates, with one result row per candidate in input order.

    Each result row contains the candidate's metadata, ``n_test``, the ``score_metrics`` columns,
    and the ``baseline_auc`` of the last price on the same markets.
    """

    by: Sequence[str]
    scored: DataFrame
    results: DataFrame

    @classmethod
    def measure(
        cls, candidates: Sequence[Contender], by: Sequence[str], facts: str
    ) -> "HoldOut":
        """Evaluate candidates uniquely keyed by ``by``; ``facts`` is their metadata DDL schema."""
        spark = candidates[0].scored.sparkSession

        def materialize_keyed_scores(candidate: Contender) -> DataFrame:
            scores_df = materialize(
                candidate.scored.select("label", "prob", "last_yes_price")
            )
            return scores_df.withColumns(
                {name: lit(candidate.facts[name]) for name in by}
            )

        scored_df = union_all(
            map_concurrently(spark, materialize_keyed_scores, candidates)
        )
        records = (
            {**candidate.facts, "position": i} for i, candidate in enumerate(candidates)
        )
        metrics_df = (
            create_small_df(spark, records, f"{facts}, position int")
            .join(metrics_against_price(scored_df, by), list(by), "left")
            .withColumnRenamed("n", "n_test")
            .fillna(0, ["n_test", *OUTCOMES])
        )
        result_rows = sorted(metrics_df.collect(), key=lambda row: row.position)
        return cls(
            by, scored_df, create_df_from_rows(spark, result_rows, metrics_df.schema)
        )

    def report_classes(self, reports: ReportWriter) -> None:
        """Publish per-class precision, recall and F1 for every candidate."""
        reports.publish("classes", classification_report(self.results, self.by))

    def write_roc(self, reports: ReportWriter) -> None:
        """Write the ROC curve table for all candidates."""
        reports.write("roc", roc_curves(self.scored, self.by))

    def write_calibration(self, reports: ReportWriter) -> None:
        """Write the calibration curve table for all candidates."""
        curves_df = calibration_curves(self.scored, self.by)
        reports.write("calibration", curves_df.orderBy(*self.by, "bin"))

    def report_all(self, reports: ReportWriter) -> None:
        """Publish accuracy and AUC, the classification report, and ROC and calibration curves."""
        run_concurrently(
            self.scored.sparkSession,
            lambda: reports.publish(
                "comparison", self.results.select(*self.by, "accuracy", "auc")
            ),
            lambda: self.report_classes(reports),
            lambda: self.write_roc(reports),
            lambda: self.write_calibration(reports),
        )


def rank_feature_weights(
    model: ClassicalModel, feature_names: Sequence[str]
) -> list[dict[str, Any]]:
    """Rank a model's coefficients or importances by descending absolute value, then by name."""
    weights = dict(zip(feature_names, model.feature_weights()))
    ranked = sorted(weights, key=lambda feature: (-abs(weights[feature]), feature))
    return [
        {"feature": feature, "weight": weights[feature], "weight_rank": rank}
        for rank, feature in enumerate(ranked, start=1)
    ]
