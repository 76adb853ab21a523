"""Data profiling for the training tables: nulls, distributions, categories and class balance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    floor,
    inline,
    isnan,
    isnull,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from settlecast.functions.arithmetic import total
from settlecast.functions.outcomes import predicts_yes, implied_probability
from settlecast.operators.ordering import OrderedGroups, global_window
from settlecast.settings import SUMMARY_FEATURES, TEST, TRAIN

# Summary columns required by every model.
CRITICAL_COLUMNS = (
    "ticker",
    "label",
    "last_yes_price",
    "avg_yes_price",
    "total_volume",
    "trade_count",
    "close_time",
    "category",
)
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
TOP_CATEGORIES = 15


def null_counts(
    df: DataFrame, critical_columns: Sequence[str] = CRITICAL_COLUMNS
) -> DataFrame:
    """Count nulls and NaNs per column; the check fails only for critical columns that have any."""

    def null_count_struct(name: str) -> Column:
        is_double = df.schema[name].dataType == DoubleType()
        n_null = count_if(isnull(name) | isnan(name) if is_double else isnull(name))
        return struct(lit(name).alias("column_name"), n_null.alias("n_null"))

    column_stats = array(*map(null_count_struct, df.columns))
    is_critical = col("column_name").isin(*critical_columns)
    return (
        df.agg(column_stats.alias("findings"), F.count("*").alias("n_rows"))
        .select(inline("findings"), "n_rows")
        .withColumns(
            {"critical": is_critical, "passed": ~is_critical | (col("n_null") == 0)}
        )
    )


def feature_values(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into non-null ``(feature, value)`` rows, retaining the ``keep`` columns."""
    numeric_df = df.select(*keep, *[col(name).cast("double") for name in features])
    return numeric_df.unpivot(list(keep), list(features), "feature", "value").dropna(
        subset="value"
    )


def feature_summary(
    df: DataFrame, features: Sequence[str] = SUMMARY_FEATURES
) -> DataFrame:
    """Compute each feature's count, mean, sample stddev, min, max and exact interpolated quartiles.

    Quartiles come from a cumulative count over the distinct values, so unlike Spark's exact
    ``percentile``, no task holds an entire column in memory.
    """
    value_counts = feature_values(df, features).groupBy("feature", "value").count()
    value = col("value")
    count = col("count")
    n = col("n_total")
    ranked = (
        OrderedGroups.of(value_counts, ["feature"], ["value"])
        .with_running_totals({"n": count, "sum": value * count})
        .rows.withColumn("mean", col("sum_total") / n)
    )

    def quantile(q: float) -> Column:
        position = q * (n - 1)
        lower, upper = (
            F.min(when(col("n_so_far") > round_fn(position), value))
            for round_fn in (floor, ceil)
        )
        return lower + F.max(position % 1) * (upper - lower)

    sum_of_squares = F.sum(count * (value - col("mean")) ** 2)
    stats = ranked.groupBy("feature").agg(
        F.max(n).alias("n"),
        F.max("mean").alias("mean"),
        sqrt(try_divide(sum_of_squares, F.max(n) - 1)).alias("std"),
        F.min(value).alias("min_value"),
        *[quantile(q).alias(name) for name, q in QUARTILES.items()],
        F.max(value).alias("max_value"),
    )
    feature_names = df.sparkSession.tvf.explode(lit(list(features))).toDF("feature")
    return feature_names.join(stats, "feature", "left").fillna({"n": 0})


def category_yes_rates(summary: DataFrame) -> DataFrame:
    """Return the market count and class balance of each category, largest first."""
    return (
        summary.groupBy("category")
        .agg(*_class_balance_aggregates())
        .orderBy(desc("n_markets"), "category")
    )


def top_categories(summary: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Return the ``k`` largest categories with their class balance, ranked from 1."""
    position = row_number().over(global_window(desc("n_markets"), "category"))
    return category_yes_rates(summary).limit(k).select(position.alias("position"), "*")


def category_coverage(markets: DataFrame) -> DataFrame:
    """Count train and test markets per category, flagging categories missing from the test set."""
    n_train, n_test = (count_if(col("split") == split) for split in (TRAIN, TEST))
    return markets.groupBy("category").agg(
        n_train.alias("n_train"),
        n_test.alias("n_test"),
        ((n_train > 0) & (n_test == 0)).alias("missing_in_test"),
    )


def class_balance(markets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with the market count, class balance and any ``extra_aggs``."""
    return markets.agg(*extra_aggs, *_class_balance_aggregates())


def class_weights(markets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute two class weightings per group, each giving YES and NO equal total weight."""
    n = col("n_markets")
    is_yes = col("label") == 1
    group_window = Window.partitionBy(*by)
    group_size = F.sum(n).over(group_window)
    return (
        markets.groupBy(*by, "label")
        .agg(F.count("*").alias("n_markets"))
        .withColumns(
            {
                "balanced_weight": group_size / (2 * n),
                "positive_weight": when(is_yes, (group_size - n) / n).otherwise(1.0),
            }
        )
    )


def summary_overview(summary: DataFrame) -> DataFrame:
    """Profile a summary or split in one row: size, class balance, time range, baseline accuracy."""
    is_correct = predicts_yes(implied_probability()).cast("int") == col("label")
    return summary.agg(
        *_class_balance_aggregates(),
        avg(is_correct.cast("int")).alias("naive_accuracy"),
        count_distinct("category").alias("n_categories"),
        F.min("close_time").alias("first_close"),
        F.max("close_time").alias("last_close"),
    ).drop("n_no")


def table_shape(df: DataFrame, is_complete: Column) -> DataFrame:
    """Profile a labelled table in one row: shape, market counts and whether all are complete.

    ``is_complete`` is an aggregate expression evaluated per market.
    """
    per_market = df.groupBy("ticker").agg(
        F.count("*").alias("n_rows"),
        bool_or(col("label") == 1).alias("is_yes"),
        is_complete.alias("complete"),
    )
    return per_market.agg(
        total("n_rows").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        lit(",".join(df.columns)).alias("column_names"),
        F.count("*").alias("n_markets"),
        count_if("is_yes").alias("n_yes_markets"),
        coalesce(bool_and("complete"), lit(True)).alias("complete"),
    )


def _class_balance_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_markets"),
        count_if(col("label") == 1).alias("n_yes"),
        count_if(col("label") == 0).alias("n_no"),
        avg("label").alias("yes_rate"),
    ]
