"""Cross-validation fold assignment and fold-averaged metrics for ranking models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    least,
    lit,
    sort_array,
    stddev_pop,
    struct,
)

from settlecast.functions.arithmetic import integer_divide
from settlecast.functions.outcomes import predicts_yes
from settlecast.operators.metrics import score_metrics
from settlecast.operators.ordering import OrderedGroups
from settlecast.settings import N_FOLDS

BY_CLOSE_TIME = ("close_time", "ticker")
BY_TICKER = ("ticker",)


def stratified_folds(
    train: DataFrame, order: Sequence[str] = BY_CLOSE_TIME, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add each market's ``position`` within its label and its ``fold``.

    Each label's markets are sorted by ``order`` and split into contiguous folds whose sizes differ
    by at most one, larger folds first. The assignment is deterministic.
    """
    ranked = (
        OrderedGroups.of(train, ["label"], order)
        .with_running_totals({"_n": lit(1)})
        .rows
    )
    position = col("_n_so_far") - 1
    size = col("_n_total")
    fold = lit(0)
    for fold_idx in range(1, n_folds):
        start = fold_idx * integer_divide(size, n_folds) + least(
            size % n_folds, lit(fold_idx)
        )
        fold += (position >= start).cast("int")
    return ranked.select(*train.columns, position.alias("position"), fold.alias("fold"))


def mean_fold_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Average each group's AUC and YES precision and recall over folds containing both labels.

    ``fold_aucs`` lists the AUCs in fold order. A probability of exactly 0.5 predicts YES here.
    """
    per_fold = score_metrics(
        scored, [*by, "fold"], predicts_yes(col("prob"), inclusive=True)
    )
    n_folds = F.size("fold_aucs")
    # Sum in fold order so models with equal fold AUCs get identical floating-point means.
    mean_auc = aggregate("fold_aucs", lit(0.0), lambda acc, auc: acc + auc) / n_folds
    return (
        per_fold.where(col("auc").isNotNull())
        .groupBy(*by)
        .agg(
            sort_array(collect_list(struct("fold", "auc")))["auc"].alias("fold_aucs"),
            stddev_pop("auc").alias("std_auc"),
            avg("yes_precision").alias("mean_precision"),
            avg("yes_recall").alias("mean_recall"),
        )
        .withColumns({"n_folds": n_folds, "mean_auc": mean_auc})
    )
