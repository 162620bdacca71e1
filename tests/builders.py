"""Builders for small test inputs. All names, hosts and messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from emberwatch.functions.times import epoch_ms
from emberwatch.sources.tables import SCHEMAS

# Midnight UTC, so it is a multiple of every period used in the tests.
START_MS = epoch_ms(datetime(2025, 3, 7, tzinfo=UTC))

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("ms", "UTC"),
}


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Timestamps are epoch milliseconds; omitted columns are null."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]),
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict] = ()) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), path)


def compact(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def event(event_class: str, fields: dict | None = None) -> str:
    return compact({"Event": f"SparkListener{event_class}", **(fields or {})})


def task_event(
    event_class: str,
    task_info: dict,
    reason: dict | None = None,
    stage: int = 0,
    metrics: dict | None = None,
) -> str:
    fields = {"Stage ID": stage, "Stage Attempt ID": 0, "Task Info": task_info}
    if event_class == "TaskEnd":
        fields |= {
            "Task End Reason": reason or {"Reason": "Success"},
            "Task Metrics": metrics,
        }
    return event(event_class, fields)


def line(seq: int, text: str | None, at: int = 0, log: str = "log") -> dict:
    """Build a row for a log line ingested ``at`` milliseconds after ``START_MS``."""
    return {
        "log_id": log,
        "seq": seq,
        "file_no": 1,
        "ingest_ts": START_MS + at,
        "line_text": text,
    }


def reading(
    reading_id: int, name: str, kind: str = "gauge", at: int = 0, **columns: object
) -> dict:
    return {
        "reading_id": reading_id,
        "metric_name": name,
        "kind": kind,
        "ts": START_MS + at,
        **columns,
    }


def update(
    update_id: int,
    name: str,
    kind: str,
    at: int,
    amount: int | None = None,
    **columns: object,
) -> dict:
    return {
        "update_id": update_id,
        "metric_name": name,
        "kind": kind,
        "ts": START_MS + at,
        "amount": amount,
        **columns,
    }


def ms_since_start(timestamp_column: str) -> str:
    """Return a SQL expression that converts a timestamp column to milliseconds since ``START_MS``."""
    return f"unix_millis({timestamp_column}) - {START_MS}"
