"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from emberwatch.sources.tables import SCHEMAS

# Matches a JSON string (compared exactly) or a number with a fraction or exponent (compared numerically).
_STRING_OR_DOUBLE = re.compile(
    r'("(?:[^"\\]|\\.)*")|(-?\d+(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+))'
)


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet ``tables`` in ``data_dir``."""
    connection = duckdb.connect()
    for name in tables:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    approx_json_doubles: bool = False,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error in doubles.

    With ``approx_json_doubles``, doubles inside JSON text get the same tolerance and may be formatted differently.
    """
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert list(zip(actual.column_names, actual.schema.types, strict=True)) == list(
        zip(expected.column_names, expected.schema.types, strict=True)
    ), f"{actual.schema}\n!=\n{expected.schema}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        if actual_row != expected_row:
            cells = zip(actual.column_names, actual_row, expected_row, strict=True)
            mismatches = [
                (name, a, b)
                for name, a, b in cells
                if not _values_match(a, b, approx_json_doubles)
            ]
            assert (
                not mismatches
            ), f"{mismatches} in {actual_row[:4]}, of {actual.num_rows} and {expected.num_rows} rows"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the SQL expressions in ``columns`` (all columns by default) as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.selectExpr(*(columns or ["*"])).collect()), key=_sort_key
    )


def _normalize_types(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.string()
            if data_type in (pa.large_string(), pa.string_view())
            else data_type
        )

    return pa.table(
        [column.cast(normalize_type(column.type)) for column in table.columns],
        table.column_names,
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> list[tuple]:
    return [() if value is None else (value,) for value in row]


def _values_match(a: object, b: object, approx_json_doubles: bool) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    if approx_json_doubles and isinstance(a, str) and isinstance(b, str):
        left, right = _tokenize(a), _tokenize(b)
        return len(left) == len(right) and all(
            _values_match(x, y, False) for x, y in zip(left, right, strict=True)
        )
    return a == b


def _tokenize(text: str) -> list:
    tokens = _STRING_OR_DOUBLE.split(text)
    return [
        float(token) if index % 3 == 2 and token else token
        for index, token in enumerate(tokens)
    ]
