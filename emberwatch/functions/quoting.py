"""Quote Python strings as Spark SQL literals and identifiers."""

from __future__ import annotations

from collections.abc import Iterable


def literal(value: str) -> str:
    """Quote a string literal. Dollar signs are escaped to prevent Spark's ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for an ``IN (...)`` clause."""
    return ", ".join(map(literal, values))


def identifier(name: str) -> str:
    """Quote a column or field name that may contain spaces or dots."""
    return "`" + name.replace("`", "``") + "`"
