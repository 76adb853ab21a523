"""Independent reference implementations of the queries, in DuckDB SQL over the raw tables.

Each file is named after its result and may reference other files' results by name. The SQL
favours obvious correctness over speed, because the tests compare the Spark queries against it.
"""

import re
from functools import cache
from importlib.resources import files

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_sources() -> dict[str, str]:
    entries = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in entries
    }


def names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_load_sql_sources())


def build_statement(name: str) -> str:
    """Build a single SQL statement for ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_sources()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in _TABLE_NAME.findall(_load_sql_sources()[name])
        if table in _load_sql_sources()
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )
