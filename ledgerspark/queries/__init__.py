"""Ready-to-run queries over a directory of tables, each callable as ``f(spark, data)``.

Reports read the tables directly. Jobs run against a new warehouse in the shared scratch directory,
seeded from those tables, and return what they wrote. The input is never modified, so jobs also
serve as dry runs against a live warehouse. ``sql/`` contains DuckDB SQL reference implementations
of most queries, which the tests use to verify the results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_QUERY_MODULES = (
    "syncs",
    "live",
    "ingestion",
    "mart",
    "registry",
    "finance",
    "monitoring",
    "exports",
    "streams",
    "estimates",
)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{submodule}")
        for submodule in _QUERY_MODULES
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
