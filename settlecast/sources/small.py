"""Collect and create small DataFrames, such as rules, fitted state and metrics."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from settlecast.errors import MalformedInputError


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``df`` to the driver, or return None if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_small(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``MalformedInputError`` if it exceeds ``max_rows``."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise MalformedInputError(f"expected at most {max_rows:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records; missing fields are null and extra ones are ignored.

    Converting through Arrow embeds the rows in the query plan, so reads need no Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(list(records), to_arrow_schema(struct))
    return spark.createDataFrame(table, struct)


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[Row], schema: StructType
) -> DataFrame:
    """Create a DataFrame from collected rows, whose timestamps are in the driver's time zone."""

    def to_utc(value: Any) -> Any:
        return value.astimezone(timezone.utc) if isinstance(value, datetime) else value

    return create_small_df(
        spark, (dict(zip(schema.names, map(to_utc, row))) for row in rows), schema
    )
