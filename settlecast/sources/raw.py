"""Readers for the venues' raw exports, given as a Parquet file, a directory or a glob."""

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, timestamp_micros
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from settlecast.concurrency import map_concurrently
from settlecast.errors import MalformedInputError, MissingInputError
from settlecast.functions.arithmetic import integer_divide
from settlecast.sources import schemas, storage

NANOS_PER_MICRO = 1_000

# A stored type is compatible with any declared type in the same family.
_TYPE_FAMILIES = (
    StringType,
    IntegralType,
    FractionalType,
    (TimestampType, TimestampNTZType),
    ArrayType,
)
_NANOSECOND_COLUMN = re.compile(r"int64 (\w+) \(TIMESTAMP\(NANOS")
_NO_DATA_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass(frozen=True)
class RawTable:
    """A raw table definition: its default name and required schema."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Validate the schema of one file, then read all files with the declared schema.

        Numeric types of a different width are cast, extra columns are ignored, and timestamps
        without a time zone are treated as UTC regardless of the session time zone.
        """
        raw_df = self._as_stored(spark, path)
        if raw_df.schema == self.schema:
            return raw_df
        return self.conform(
            spark.read.schema(self.readable_schema(spark, path)).parquet(str(path))
        )

    def read_strictly(self, spark: SparkSession, path: str) -> DataFrame:
        """Like ``read``, but fail if any file is missing a column. Costs an extra scan.

        Spark reads a missing column as nulls, so only files with an all-null column need to be
        reopened for schema validation.
        """
        raw_df = spark.read.schema(self.readable_schema(spark, path)).parquet(str(path))
        min_non_null_count = least(*[count(name) for name in self.schema.names]).alias(
            "fewest"
        )
        file_counts = raw_df.groupBy("_metadata.file_path").agg(min_non_null_count)
        files_to_check = [
            unquote(file) for file, _ in file_counts.where("fewest = 0").collect()
        ]
        map_concurrently(
            spark, lambda file: self.readable_schema(spark, file), files_to_check
        )
        return self.conform(raw_df)

    def readable_schema(self, spark: SparkSession, path: str) -> StructType:
        """Return the declared schema with the stored numeric types; raise on a schema mismatch."""
        raw_df = self._as_stored(spark, path)
        stored_types = {field.name: field.dataType for field in raw_df.schema}
        logical_types = stored_types | dict.fromkeys(
            self._nanosecond_times(raw_df), schemas.TIME
        )
        messages = (
            _describe_type_mismatch(f, logical_types.get(f.name)) for f in self.schema
        )
        if errors := [message for message in messages if message]:
            raise MalformedInputError(f"{self.name} at {path}: {'; '.join(errors)}")
        return StructType(
            [
                (
                    StructField(field.name, stored_types[field.name])
                    if isinstance(stored_types[field.name], NumericType)
                    else field
                )
                for field in self.schema
            ]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast a DataFrame read with ``readable_schema`` to the declared types."""
        for name in self._times_stored_as_numbers(df):
            micros = integer_divide(col(name), NANOS_PER_MICRO)
            df = df.withColumn(name, timestamp_micros(micros))
        return df.to(self.schema)

    def _as_stored(self, spark: SparkSession, path: str) -> DataFrame:
        try:
            return spark.read.parquet(str(path))
        except AnalysisException as error:
            if error.getCondition() in _NO_DATA_ERRORS:
                raise MissingInputError(f"no {self.name} files at {path}") from error
            raise

    def _times_stored_as_numbers(self, df: DataFrame) -> list[str]:
        long_cols = {
            field.name for field in df.schema if field.dataType == schemas.LONG
        }
        return [
            f.name
            for f in self.schema
            if f.dataType == schemas.TIME and f.name in long_cols
        ]

    def _nanosecond_times(self, files: DataFrame) -> list[str]:
        """Return the names of nanosecond timestamp columns, such as those written by pandas.

        Spark reads them as longs under ``spark.sql.legacy.parquet.nanosAsLong``, which the CLI
        enables. Only the Parquet footer distinguishes them from ordinary long columns.
        """
        if not self._times_stored_as_numbers(files):
            return []
        footer = storage.read_parquet_schema(
            files.sparkSession, unquote(min(files.inputFiles()))
        )
        return _NANOSECOND_COLUMN.findall(footer)


def _describe_type_mismatch(
    field: StructField, actual_type: DataType | None
) -> str | None:
    if actual_type is None:
        return f"missing column {field.name}"
    for family in _TYPE_FAMILIES:
        if isinstance(field.dataType, family) and isinstance(actual_type, family):
            return None
    expected = field.dataType.simpleString()
    return f"column {field.name} is {actual_type.simpleString()}, expected {expected}"


MARKETS = RawTable("markets", schemas.MARKETS)
TRADES = RawTable("trades", schemas.TRADES)
CATEGORY_RULES = RawTable("category_patterns", schemas.CATEGORY_RULES)
MARKET_UPDATES = RawTable("market_updates", schemas.MARKET_UPDATES)
FORECASTS = RawTable("forecasts", schemas.FORECASTS)
SECOND_VENUE_MARKETS = RawTable("alt_markets", schemas.SECOND_VENUE_MARKETS)
SECOND_VENUE_FILLS = RawTable("alt_fills", schemas.SECOND_VENUE_FILLS)
MODEL_WEIGHTS = RawTable("model_weights", schemas.MODEL_WEIGHTS)
MODEL_TREES = RawTable("model_trees", schemas.MODEL_TREES)
TITLE_ENCODER = RawTable("title_encoder", schemas.TITLE_ENCODER)
