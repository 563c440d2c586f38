"""Equivalent DuckDB SQL statements for the queries.

``sql/<query>.sql`` runs against the exported tables, registered under their table names. It may
also reference the relations in ``sql/shared``, which are prepended as common table expressions.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def load_statements() -> dict[str, str]:
    """Return a mapping from query name to self-contained SQL statement."""
    sql_dir = files(__package__) / "sql"
    ctes = _read_sql_files(sql_dir / "shared")
    return {
        name: _prepend_shared_ctes(sql, ctes)
        for name, sql in _read_sql_files(sql_dir).items()
    }


def _read_sql_files(sql_dir: Traversable) -> dict[str, str]:
    sql_files = (entry for entry in sql_dir.iterdir() if entry.name.endswith(".sql"))
    return dict(
        sorted((f.name.removesuffix(".sql"), f.read_text("utf-8")) for f in sql_files)
    )


def _resolve_cte_dependencies(sql: str, ctes: dict[str, str]) -> list[str]:
    """Return the names of the shared CTEs that ``sql`` depends on, in topological order."""
    references = (
        name for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql) if name in ctes
    )
    return list(
        dict.fromkeys(
            n
            for name in references
            for n in (*_resolve_cte_dependencies(ctes[name], ctes), name)
        )
    )


def _prepend_shared_ctes(sql: str, ctes: dict[str, str]) -> str:
    definitions = ",\n".join(
        f"{name} AS (\n{ctes[name]})" for name in _resolve_cte_dependencies(sql, ctes)
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if definitions else sql
