"""Benchmark models trained on the market summary against the last-price baseline."""

from pyspark.sql import DataFrame, SparkSession

from settlecast.concurrency import map_concurrently
from settlecast.models.networks import Feedforward
from settlecast.models.search import SearchSpace, TuningResult, tune_all
from settlecast.models.spaces import BOOSTED_SPACE, FOREST_SPACE, LOGISTIC_SPACE
from settlecast.operators.metrics import OUTCOMES
from settlecast.plans.datasets import build_tabular_cv_dataset, build_tabular_dataset
from settlecast.plans.holdout import Contender, HoldOut
from settlecast.plans.saved import JobOutput, load_splits

_METRIC_COLUMNS = ("accuracy", "auc", *OUTCOMES, "baseline_auc")


def benchmark_tabular(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    logistic: SearchSpace = LOGISTIC_SPACE,
    forest: SearchSpace = FOREST_SPACE,
    boosted: SearchSpace = BOOSTED_SPACE,
) -> DataFrame:
    """Tune, save and evaluate the three classical models against the last-price baseline.

    Rerunning an interrupted job skips the fits already recorded in ``<output>/ledger``.
    """
    out = JobOutput(output)
    dataset = build_tabular_cv_dataset(spark, train, test, out)

    def save_and_build_candidate(result: TuningResult) -> Contender:
        name = result.space.learner.name
        result.model.save(spark, out.model(name))
        return Contender.of(
            result.model, dataset, model=name, best_params=result.best_params
        )

    searches = [(space, dataset.train) for space in (logistic, forest, boosted)]
    tuning_results = tune_all(searches, out.ledger)
    holdout = HoldOut.measure(
        [
            Contender.price(dataset),
            *map_concurrently(spark, save_and_build_candidate, tuning_results),
        ],
        by=["model"],
        facts="model string, n_train long, best_params string",
    )
    holdout.report_all(out.reports)
    return holdout.results.select(
        "model", "n_train", "n_test", "best_params", *_METRIC_COLUMNS
    )


def benchmark_feedforward(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    learner: Feedforward = Feedforward(),
) -> DataFrame:
    """Train, save and evaluate the feedforward network against the last-price baseline."""
    out = JobOutput(output)
    dataset = build_tabular_dataset(load_splits(spark, train, test), out)
    model = learner.fit(dataset.train)
    model.save(spark, out.model(learner.name))
    holdout = HoldOut.measure(
        [Contender.price(dataset), Contender.of(model, dataset, model=learner.name)],
        by=["model"],
        facts="model string, n_train long",
    )
    holdout.report_all(out.reports)
    return holdout.results.select("model", "n_train", "n_test", *_METRIC_COLUMNS)
