"""Exact classification metrics for scored markets, computed for any number of groups at once.

*Scored* rows have a 0/1 ``label`` and a probability ``prob``; ``by`` lists the grouping columns,
such as model, category or fold. Without ``by`` there is always exactly one result row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    collect_list,
    expr,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from settlecast.functions.arithmetic import safe_divide, total
from settlecast.functions.outcomes import predicts_yes, implied_probability
from settlecast.operators.ordering import assign_range_slices

OUTCOMES = ("tn", "fp", "fn", "tp")

# Prices are 32-bit integer cents, so probability ranges of this width hold at most 50,000
# distinct values each, and there are fewer than 90,000 ranges.
_PRICE_SLICE_WIDTH = 500


def outcome_counts(predicted_yes: Column, weight: Column | int = 1) -> list[Column]:
    """Build aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``, weighted by ``weight``."""
    yes = col("label") == 1
    cases = (
        ~yes & ~predicted_yes,
        ~yes & predicted_yes,
        yes & ~predicted_yes,
        yes & predicted_yes,
    )
    return [
        total(when(case, weight)).alias(name) for name, case in zip(OUTCOMES, cases)
    ]


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add ``n`` and ``accuracy`` to rows of confusion matrix counts."""
    tn, fp, fn, tp = map(col, OUTCOMES)
    n = tn + fp + fn + tp
    return counts.withColumns({"n": n, "accuracy": try_divide(tn + tp, n)})


def score_metrics(
    scored: DataFrame, by: Sequence[str] = (), predicted_yes: Column | None = None
) -> DataFrame:
    """Compute each group's confusion matrix, accuracy, YES precision/recall/F1 and exact AUC.

    The AUC is the fraction of concordant YES-NO pairs, with ties counted as half, and is null
    unless both labels are present. By default a probability above 0.5 predicts YES.
    """
    counts = _count_outcomes_by_prob(scored, by, predicted_yes)
    return _compute_metrics(assign_range_slices(counts, by, ["prob"]), by)


def price_metrics(
    markets: DataFrame, by: Sequence[str] = (), price: str = "last_yes_price"
) -> DataFrame:
    """Compute the same metrics as ``score_metrics`` for the price-implied probability baseline."""
    counts = _count_outcomes_by_prob(
        markets.withColumn("prob", implied_probability(price)), by
    )
    return _compute_metrics(
        counts.withColumn("slice_no", floor(col("prob") / _PRICE_SLICE_WIDTH)), by
    )


def metrics_against_price(
    scored: DataFrame, by: Sequence[str], predicted_yes: Column | None = None
) -> DataFrame:
    """Compute each group's metrics plus the price baseline's accuracy, AUC and mean probability."""

    def build_prediction(
        is_price: bool, prob: Column, pred: Column | None = None
    ) -> Column:
        pred = predicts_yes(prob) if pred is None else pred
        return struct(
            lit(is_price).alias("is_price"), prob.alias("prob"), pred.alias("call")
        )

    model = build_prediction(False, col("prob"), predicted_yes)
    baseline = build_prediction(True, implied_probability())
    predictions = scored.select(*by, "label", inline(array(model, baseline)))
    metrics = score_metrics(predictions, [*by, "is_price"], col("call"))
    metrics_struct = struct(*metrics.drop(*by, "is_price").columns)
    is_price = col("is_price")
    return (
        metrics.groupBy(*by)
        .agg(
            any_value(when(~is_price, metrics_struct), True).alias("_model"),
            any_value(when(is_price, metrics_struct), True).alias("_price"),
        )
        .select(
            *by,
            "_model.*",
            col("_price.accuracy").alias("baseline_accuracy"),
            col("_price.auc").alias("baseline_auc"),
            col("_price.mean_prob").alias("baseline_mean_prob"),
        )
    )


def confusion_matrices(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion matrices for both an exclusive and an inclusive 0.5 threshold."""
    matrices = [
        struct(
            lit(inclusive).alias("inclusive"),
            *outcome_counts(predicts_yes(col("prob"), inclusive)),
        )
        for inclusive in (False, True)
    ]
    grouped = scored.groupBy(*by).agg(array(*matrices).alias("matrices"))
    return grouped.select(*by, inline("matrices"))


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class and average precision, recall and F1, with support, from outcome counts."""
    tn, fp, fn, tp = map(col, OUTCOMES)
    per_class = counts.select(
        *by,
        struct(*_class_metrics(tn, fn, fp), (tn + fp).alias("support")).alias("no"),
        struct(*_class_metrics(tp, fp, fn), (tp + fn).alias("support")).alias("yes"),
    )
    n_no = col("no.support")
    n_yes = col("yes.support")

    def build_row(
        name: str, no_weight: Column | int, yes_weight: Column | int, support: Column
    ) -> Column:
        means = [
            safe_divide(
                col(f"no.{metric}") * no_weight + col(f"yes.{metric}") * yes_weight,
                lit(no_weight + yes_weight),
                0.0,
            ).alias(metric)
            for metric in ("precision", "recall", "f1")
        ]
        return struct(lit(name).alias("line"), *means, support.alias("support"))

    report_rows = array(
        build_row("NO", 1, 0, n_no),
        build_row("YES", 0, 1, n_yes),
        build_row("macro avg", 1, 1, n_no + n_yes),
        build_row("weighted avg", n_no, n_yes, n_no + n_yes),
    )
    return per_class.select(*by, inline(report_rows))


def aggregate_with_auc(
    sliced: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per group with ``n_yes``, ``n_no``, ``auc`` and totals of ``sum_cols``.

    The input must have ``n_yes`` and ``n_no`` for each distinct ``prob``, and a ``slice_no`` that
    is non-decreasing in ``prob``. Pairs within a slice are counted by a window over that slice, and
    pairs across slices from the slice totals, so no task sorts a whole group.
    """
    running_window = (
        Window.partitionBy(*by, "slice_no")
        .orderBy("prob")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    n_yes, n_no = col("n_yes"), col("n_no")
    sums = [
        total(name).alias(name) for name in ("n_yes", "n_no", "pairs_within", *sum_cols)
    ]
    per_group = (
        sliced.withColumn(
            "pairs_within", n_yes * (F.sum(n_no).over(running_window) - n_no / 2)
        )
        .groupBy(*by, "slice_no")
        .agg(*sums)
        .groupBy(*by)
        .agg(*sums, collect_list(struct("slice_no", n_yes, n_no)).alias("slices"))
    )
    pairs_across = expr("""aggregate(
            sort_array(slices),
            struct(0D AS n_no, 0D AS pairs),
            (below, s) -> struct(
                below.n_no + s.n_no AS n_no, below.pairs + s.n_yes * below.n_no AS pairs
            )
        ).pairs""")
    auc = try_divide(col("pairs_within") + pairs_across, n_yes.cast("double") * n_no)
    return per_group.select(*by, n_yes, n_no, auc.alias("auc"), *sum_cols)


def _count_outcomes_by_prob(
    scored: DataFrame, by: Sequence[str], predicted_yes: Column | None = None
) -> DataFrame:
    if predicted_yes is None:
        predicted_yes = predicts_yes(col("prob"))
    return scored.groupBy(*by, "prob").agg(*outcome_counts(predicted_yes))


def _compute_metrics(sliced: DataFrame, by: Sequence[str]) -> DataFrame:
    tn, fp, fn, tp = map(col, OUTCOMES)
    n_yes, n_no = fn + tp, tn + fp
    counts = sliced.withColumns(
        {"n_yes": n_yes, "n_no": n_no, "prob_sum": col("prob") * (n_yes + n_no)}
    )
    return with_accuracy(
        aggregate_with_auc(counts, by, [*OUTCOMES, "prob_sum"])
    ).select(
        *by,
        "n",
        try_divide("n_yes", "n").alias("yes_rate"),
        try_divide("prob_sum", "n").alias("mean_prob"),
        "accuracy",
        "auc",
        *OUTCOMES,
        *_class_metrics(tp, fp, fn, prefix="yes_"),
    )


def _class_metrics(
    tp: Column, fp: Column, fn: Column, prefix: str = ""
) -> list[Column]:
    return [
        safe_divide(tp, tp + fp, 0.0).alias(f"{prefix}precision"),
        safe_divide(tp, tp + fn, 0.0).alias(f"{prefix}recall"),
        safe_divide(2 * tp, 2 * tp + fp + fn, 0.0).alias(f"{prefix}f1"),
    ]
