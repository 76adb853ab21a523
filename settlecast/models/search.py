"""Hyperparameter tuning by cross-validated random search.

Candidates whose models can be derived from one fit share that fit, and fits in a batch share Spark
jobs. Each completed batch is saved to a trial store, from which the results are then read.
"""

import itertools
import logging
import math
import random
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from settlecast.concurrency import map_concurrently
from settlecast.errors import InvalidSettingError, TrainingDataError
from settlecast.models.datasets import Fit, Learner, Model, TrainingSet
from settlecast.models.ledger import TrialStore, Trial
from settlecast.operators.stacking import union_all
from settlecast.settings import SEED
from settlecast.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Larger batches amortize each pass over the data; smaller ones lose less work if interrupted.
BATCH_SETTING = "spark.settlecast.fitsPerBatch"
DEFAULT_FITS_PER_BATCH = 36


@dataclass(frozen=True)
class SearchSpace:
    """A hyperparameter grid for ``learner``. Tries ``n_draws`` combinations, or all by default."""

    learner: Learner
    values: Mapping[str, Sequence[Any]]
    n_draws: int | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        for name, values in self.values.items():
            if name not in asdict(self.learner):
                raise InvalidSettingError(f"{self.learner.name} has no setting {name}")
            if not len(values):
                raise InvalidSettingError(f"there is no value to try for {name}")

    def with_values(
        self, n_draws: int | None = None, **values: Sequence[Any]
    ) -> "SearchSpace":
        """Return a copy with the given hyperparameter values or ``n_draws`` overridden."""
        return replace(
            self, values={**self.values, **values}, n_draws=n_draws or self.n_draws
        )

    def candidates(self) -> list[Learner]:
        """Sample distinct combinations reproducibly and return them in grid order."""
        grid = list(itertools.product(*self.values.values()))
        n_draws = min(self.n_draws or math.inf, len(grid))
        indices = sorted(random.Random(self.seed).sample(range(len(grid)), n_draws))
        return [
            replace(self.learner, **dict(zip(self.values, grid[index])))
            for index in indices
        ]

    def describe(self, candidate: Learner) -> str:
        """Format a candidate's tuned hyperparameters as ``name=value`` pairs."""
        return ", ".join(f"{name}={getattr(candidate, name)}" for name in self.values)


@dataclass(frozen=True)
class CandidateResult:
    """Cross-validation metrics for one candidate. Ties on mean AUC share the minimum rank."""

    candidate: int
    learner: Learner
    fold_aucs: Sequence[float]
    mean_auc: float
    std_auc: float
    mean_precision: float
    mean_recall: float
    auc_rank: int


@dataclass(frozen=True)
class TuningResult:
    """The results for all candidates, and the best model refitted on the full training set.

    ``held_out`` contains the best candidate's out-of-fold predictions for every training market,
    as ``(ticker, label, fold, prob)``.
    """

    space: SearchSpace
    standings: Sequence[CandidateResult]
    winner: CandidateResult
    model: Model
    held_out: DataFrame

    @property
    def best_params(self) -> str:
        """The best candidate's hyperparameters, formatted as a string."""
        return self.space.describe(self.winner.learner)

    @property
    def near_winners(self) -> list[CandidateResult]:
        """The candidates within one standard error of the best mean AUC, including the best."""
        aucs = self.winner.fold_aucs
        min_auc = self.winner.mean_auc - statistics.stdev(aucs) / math.sqrt(len(aucs))
        return [result for result in self.standings if result.mean_auc >= min_auc]

    def leaderboard(self) -> list[dict[str, Any]]:
        """Return one flat record per candidate: hyperparameters, metrics and selection flags."""
        near_best = {result.candidate for result in self.near_winners}
        return [
            {
                **asdict(result.learner),
                **vars(result),
                **{f"auc_fold{fold}": auc for fold, auc in enumerate(result.fold_aucs)},
                "chosen": result is self.winner,
                "near_best": result.candidate in near_best,
            }
            for result in self.standings
        ]


def plan_shared_fits(
    candidates: Mapping[int, Learner], fold: int, n_rows: int
) -> list[Fit]:
    """Group candidates, keyed by trial ID, into the fewest shared fits on ``n_rows`` rows."""
    fits: list[Fit] = []
    for trial_id, candidate in candidates.items():
        for i, fit in enumerate(fits):
            if shared_learner := fit.learner.shared_with(candidate, n_rows):
                fits[i] = Fit(shared_learner, fold, {**fit.serves, trial_id: candidate})
                break
        else:
            fits.append(Fit(candidate, fold, {trial_id: candidate}))
    return fits


def tune(
    space: SearchSpace, train: TrainingSet, store_path: str | None = None
) -> TuningResult:
    """Cross-validate every candidate and refit the best one.

    Fits already in the trial store at ``store_path`` are reused, and new ones are saved to it.
    """
    return tune_all([(space, train)], store_path)[0]


def tune_all(
    searches: Sequence[tuple[SearchSpace, TrainingSet]], store_path: str | None = None
) -> list[TuningResult]:
    """Run several searches concurrently. Pass the longest-running search first."""
    spark = searches[0][1].spark
    if any(len(train.folds) < 2 for _, train in searches):
        raise TrainingDataError("a search needs a training set with at least two folds")
    store = TrialStore(spark, store_path or new_scratch_path(spark))
    return map_concurrently(spark, lambda search: _tune(*search, store), searches)


def _tune(space: SearchSpace, train: TrainingSet, store: TrialStore) -> TuningResult:
    candidates, train = space.candidates(), train.with_journal(store.journal)
    trials = [
        [Trial(candidate, train, fold) for fold in train.folds]
        for candidate in candidates
    ]
    pending = [trial for trial in itertools.chain(*trials) if not store.find(trial)]
    log.info("%s: %d fold fit(s) left to do", space.learner.name, len(pending))
    _run_trials(dict(enumerate(pending)), train, store)

    trial_metrics = [
        list(map(store.find, candidate_trials)) for candidate_trials in trials
    ]
    # fmean uses an exactly rounded sum, so candidates with equal fold AUCs get identical means.
    mean_aucs = [
        statistics.fmean(metrics.auc for metrics in fold_metrics)
        for fold_metrics in trial_metrics
    ]
    results = [
        CandidateResult(
            index,
            candidates[index],
            [metrics.auc for metrics in fold_metrics],
            mean_aucs[index],
            statistics.pstdev(metrics.auc for metrics in fold_metrics),
            statistics.fmean(metrics.yes_precision for metrics in fold_metrics),
            statistics.fmean(metrics.yes_recall for metrics in fold_metrics),
            auc_rank=1 + sum(mean_auc > mean_aucs[index] for mean_auc in mean_aucs),
        )
        for index, fold_metrics in enumerate(trial_metrics)
    ]
    best = min(results, key=lambda result: result.auc_rank)
    held_out_df = union_all(map(store.scores, trials[best.candidate]))
    return TuningResult(
        space, results, best, store.fitted(best.learner, train), held_out_df
    )


def _run_trials(
    trials: Mapping[int, Trial], train: TrainingSet, store: TrialStore
) -> None:
    fits = []
    for fold in train.folds:
        candidates = {
            trial_id: trial.learner
            for trial_id, trial in trials.items()
            if trial.fold == fold
        }
        fits += plan_shared_fits(candidates, fold, train.without_fold(fold).size)

    def run_batch(batch: Sequence[Fit]) -> None:
        store.record_scores(trials, batch[0].learner.held_out_scores(train, batch))

    batch_size = int(train.spark.conf.get(BATCH_SETTING, str(DEFAULT_FITS_PER_BATCH)))
    n_batches = math.ceil(len(fits) / batch_size)
    map_concurrently(
        train.spark, run_batch, [fits[i::n_batches] for i in range(n_batches)]
    )
