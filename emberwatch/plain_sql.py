"""Reference SQL statements that define the expected query results.

Each package stores its statements in a ``sql`` directory. They run on DuckDB against views named after
the input tables, and favour simplicity over scalability. The tests compare every query with its
reference statement. A statement can select from another by using its file name as a table name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _load_statements()


def get_statement(name: str) -> str:
    """Return the named statement with its dependencies included."""
    return prepend_dependencies(_load_statements()[name])


def prepend_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if has_statement(name) and name not in ctes:
                collect_dependencies(_load_statements()[name])
                ctes[name] = f"{name} AS (\n{_load_statements()[name]})"

    collect_dependencies(query)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
        if ctes
        else query
    )
