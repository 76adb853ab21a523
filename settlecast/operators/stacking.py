"""Helpers to union results from multiple models, venues or tables into one long-format table."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep the query plan shallow."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    if not dfs:
        raise ValueError("there is nothing to put together")
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))


def union_with_key(dfs: Mapping[Any, DataFrame], key_column: str) -> DataFrame:
    """Union DataFrames, prepending each one's mapping key as ``key_column``."""
    return union_all(
        df.select(lit(key).alias(key_column), "*") for key, df in dfs.items()
    )


def with_overall_group(df: DataFrame, column: str, overall_label: str) -> DataFrame:
    """Emit each row twice: once unchanged and once with ``column`` set to ``overall_label``."""
    return df.withColumn(column, explode(array(column, lit(overall_label))))
