"""Helpers for building test data and comparing results."""

import csv
import math
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from settlecast.operators.categories import CategoryRules
from settlecast.queries import sql
from settlecast.sources import raw, schemas
from settlecast.sources.small import create_small_df

RAW_TABLES = [value for value in vars(raw).values() if isinstance(value, raw.RawTable)]
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def time_at(**offset):
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return START + timedelta(**offset)


def market(ticker, **columns):
    """Build a market record, by default eligible and open for the first four hours of 2024."""
    defaults = {"status": "finalized", "result": "yes", "volume": 500}
    return {
        "ticker": ticker,
        **defaults,
        "open_time": START,
        "close_time": time_at(hours=4),
        **columns,
    }


def make_trade(trade_id, ticker, created_time, yes_price, count=1, taker_side="yes"):
    no_price = None if yes_price is None else 100 - yes_price
    values = (trade_id, ticker, count, yes_price, no_price, taker_side, created_time)
    return dict(zip(schemas.TRADES.names, values))


def frame(spark, schema, *rows):
    """Create a DataFrame from row tuples and a DDL schema string."""
    names = [column.split()[0] for column in schema.split(", ")]
    return create_small_df(spark, [dict(zip(names, row)) for row in rows], schema)


def make_rule_records(*rules):
    """Build category rules from ``(prefix, category)`` pairs; earlier rules take precedence."""
    return [
        {"priority": priority, "prefix": prefix, "group_label": category}
        for priority, (prefix, category) in enumerate(rules)
    ]


def make_category_rules(spark, *rules, **options):
    rules_df = create_small_df(spark, make_rule_records(*rules), schemas.CATEGORY_RULES)
    return CategoryRules(rules_df, **options)


def make_markets_df(spark, records):
    return create_small_df(spark, records, schemas.MARKETS)


def make_trades_df(spark, records):
    return create_small_df(spark, records, schemas.TRADES)


def append_parquet_file(directory, schema, records):
    """Simulate a feed by adding one Parquet file to a directory, and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    pq.write_table(table, Path(directory) / f"part-{uuid.uuid4().hex}.parquet")
    return str(directory)


def raw_table_path(data_dir, raw_table):
    return f"{data_dir}/{raw_table.name}.parquet"


def write_raw_tables(data_dir, **records):
    """Write every raw table under ``data_dir``; tables not named in ``records`` are empty."""
    for raw_table in RAW_TABLES:
        append_parquet_file(
            raw_table_path(data_dir, raw_table),
            raw_table.schema,
            records.get(raw_table.name, []),
        )
    return str(data_dir)


def read_raw_table(data_dir, raw_table):
    """Read a raw table as an Arrow table."""
    return pq.read_table(raw_table_path(data_dir, raw_table))


def get_file_stats(directory):
    """Return the size and modification time of every file under a directory, keyed by path."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}


def read_report(report_dir):
    """Read the rows of a CSV report as dictionaries of strings."""
    part_files = sorted(Path(report_dir).glob("*.csv"))
    assert part_files, f"no CSV in {report_dir}"
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def collect_by_key(df, key="ticker"):
    return {row[key]: row for row in df.collect()}


def run_reference_query(name, data_dir):
    """Run the named SQL query in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for raw_table in RAW_TABLES:
            path = Path(raw_table_path(data_dir, raw_table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(raw_table.name)
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def compute_pairwise_auc(labels, scores):
    """Compute the AUC over all positive-negative pairs, or return None if there are none."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean((np.sign(score_diffs) + 1) / 2)) if score_diffs.size else None


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(_get_sorted_rows(actual), _get_sorted_rows(expected)):
        assert _values_match(got, wanted), f"{actual.column_names}: {got} != {wanted}"


def _as_arrow(table):
    return table.toArrow() if isinstance(table, DataFrame) else table


def _get_column_types(table):
    def normalize_type(data_type):
        if pa.types.is_list(data_type):
            return [normalize_type(data_type.value_type)]
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _get_sorted_rows(table):
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        field.name for field in scalar_fields if not pa.types.is_floating(field.type)
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in sorted_table.columns
    )
    return zip(*(column.to_pylist() for column in columns))


def _values_match(got, wanted):
    if got == wanted:
        return True
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return False
