"""Tests that input validation produces clear and complete errors and warnings."""

import logging
import shutil

import pyarrow.parquet as pq
import pytest

from settlecast.errors import MalformedInputError
from settlecast.plans.validate import validate_and_split
from settlecast.queries import catalog
from settlecast.sources import raw, schemas
from settlecast.sources.small import create_small_df
from settlecast.sources.tables import save_table
from tests.support import START, raw_table_path, read_raw_table


@pytest.mark.parametrize(
    "query, broken, column",
    [("time_split", raw.TRADES, "count"), ("eligible_markets", raw.MARKETS, "volume")],
)
def test_query_raises_on_missing_column(spark, tiny, tmp_path, query, broken, column):
    for export in (raw.MARKETS, raw.TRADES, raw.CATEGORY_RULES):
        shutil.copyfile(raw_table_path(tiny, export), raw_table_path(tmp_path, export))
    pq.write_table(
        read_raw_table(tiny, broken).drop_columns(column),
        raw_table_path(tmp_path, broken),
    )
    with pytest.raises(MalformedInputError, match=f"missing column {column}"):
        catalog.run_query(spark, query, str(tmp_path))


def test_warns_for_every_category_missing_from_test_split(spark, tmp_path, caplog):
    names = [f"category {i}" for i in range(101)]
    rows = [
        {"ticker": name, "label": 1, "close_time": START, "category": name}
        for name in names
    ]
    save_table(create_small_df(spark, rows, schemas.SUMMARY), tmp_path / "summary")
    with caplog.at_level(logging.WARNING):
        validate_and_split(spark, tmp_path / "summary", tmp_path)
    assert {
        record.args[0] for record in caplog.records if "not in test" in record.message
    } == set(names)
