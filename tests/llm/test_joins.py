import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from settlecast.llm import joins
from settlecast.llm.sampling import bounded_sample

N_ROWS = 60_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_distributes_hot_key_and_matches_plain_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(N_ROWS).selectExpr("id", "if(id % 3 = 0, 0, id % 1000) AS key")
    groups = df.groupBy("key").agg(count("*").alias("n_rows")).where("key < 900")

    joined = joins.skew_join_groups(df, groups, "key", ["id"], how)
    expected = df.join(groups, "key", how)
    assert (
        joined.toArrow().sort_by("id").to_pydict()
        == expected.toArrow().sort_by("id").to_pydict()
    )
    assert (
        max(n for _, n in joined.groupBy(spark_partition_id()).count().collect())
        < N_ROWS / 10
    )


@pytest.mark.parametrize(
    ("n_words", "most_passed"), [(joins.FILTER_WORDS, 610), (1, N_ROWS)]
)
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, most_passed
):
    monkeypatch.setattr(joins, "FILTER_WORDS", n_words)
    filtered_df = joins.approx_semi_join(
        spark.range(N_ROWS), col("id"), spark.range(0, N_ROWS, 100)
    )
    ids = filtered_df.toArrow()["id"].to_pylist()
    assert set(ids) >= set(range(0, N_ROWS, 100)) and len(ids) <= most_passed


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    dfs = (spark.range(N_ROWS, numPartitions=n) for n in (1, 5))
    first_sample, second_sample = (bounded_sample(df, 50).collect() for df in dfs)
    assert first_sample == second_sample and len(first_sample) == 50
    assert bounded_sample(spark.range(30), 50).count() == 30


def test_duplicate_rows_do_not_reduce_sample_size(spark):
    distinct_df = spark.range(200)
    duplicated_df = spark.range(N_ROWS).selectExpr("id % 200 AS id")
    assert (
        bounded_sample(duplicated_df, 50).collect()
        == bounded_sample(distinct_df, 50).collect()
    )


@pytest.mark.parametrize("max_rows", [1, 2, 3])
def test_small_sample_returns_exactly_max_rows(spark, max_rows):
    dfs = (spark.range(start, start + 1000) for start in range(0, 8000, 1000))
    assert {bounded_sample(df, max_rows).count() for df in dfs} == {max_rows}
