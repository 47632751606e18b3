"""Look up built-in queries by name."""

from __future__ import annotations

import difflib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stagelake.queries import (
    changes,
    cities,
    history,
    loads,
    logs,
    models,
    network,
    rides,
    sharing,
    stages,
    trips,
    weather,
)

QUERY_MODULES = (
    changes,
    cities,
    history,
    loads,
    logs,
    models,
    network,
    rides,
    sharing,
    stages,
    trips,
    weather,
)


class UnknownQueryError(LookupError):
    """Raised when no built-in query has the requested name."""


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by function name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def describe_queries() -> str:
    """List the built-in queries and their descriptions, grouped by module."""
    lines = []
    for module in QUERY_MODULES:
        lines.append(f"\n{module.__doc__}")
        lines += [
            f"  {name}: {inspect.getdoc(query)}"
            for name, query in all_queries().items()
            if query.__module__ == module.__name__
        ]
    return "\n".join(lines)


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query over a directory of Parquet tables."""
    queries = all_queries()
    if name not in queries:
        suggestions = difflib.get_close_matches(name, queries) or sorted(queries)
        raise UnknownQueryError(
            f"there is no query {name}; there are: {', '.join(suggestions)}"
        )
    return queries[name](spark, data_dir)
