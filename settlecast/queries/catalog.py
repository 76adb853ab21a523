"""Look up and run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from settlecast.errors import InvalidSettingError
from settlecast.queries import (
    baseline,
    deployment,
    experiments,
    forecasts,
    inputs,
    intake,
    live,
    profiles,
    scoring,
    tables,
    training,
    venues,
)
from settlecast.sources.tables import save_table

_DATA_QUERY_MODULES = (intake, tables, profiles, inputs, venues, live)
_MODEL_QUERY_MODULES = (baseline, forecasts, scoring, training, deployment, experiments)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (*_DATA_QUERY_MODULES, *_MODEL_QUERY_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, exports: str, output: str | None = None
) -> DataFrame:
    """Run a query on a folder of raw exports, optionally saving the result as Parquet."""
    queries = all_queries()
    if name not in queries:
        raise InvalidSettingError(
            f"no query {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, exports)
    return result_df if output is None else save_table(result_df, output)
