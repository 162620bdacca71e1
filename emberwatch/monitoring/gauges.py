"""Extraction, long-term rollups and anomaly detection for numeric gauges."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from emberwatch.functions.json_text import parse_json_number
from emberwatch.functions.names import (
    is_full_name,
    extract_metric_name,
    split_metric_names,
)
from emberwatch.functions.quoting import literal, literals
from emberwatch.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, floor_to, utc_day
from emberwatch.plans.chunks import chunk_by_hour
from emberwatch.plans.grouping import aggregate, shared
from emberwatch.plans.scans import with_trailing_aggregates
from emberwatch.sinks.tables import Table

PROCESS_KEYS = ("application_id", "executor_id")

_GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS}


def extract_numeric_gauges(readings: DataFrame, *metrics: str) -> DataFrame:
    """Return one ``value`` per fully qualified gauge and timestamp ``ms``, with the parsed name components.

    Only JSON numbers are kept, and readings with the same timestamp are deduplicated by highest id.
    If ``metrics`` are given, only those metrics are returned.
    """
    gauges = readings.filter(f"kind = 'gauge' AND {is_full_name()}")
    if metrics:
        # Unlike the exact match, the suffix filter is pushed down to the Parquet scan.
        suffix_filter = " OR ".join(
            f"endswith(metric_name, {literal(metric)})" for metric in metrics
        )
        gauges = gauges.filter(
            f"({suffix_filter}) AND {extract_metric_name()} IN ({literals(metrics)})"
        )
    parsed = gauges.selectExpr(
        "metric_name",
        "reading_id",
        "unix_millis(ts) AS ms",
        f"{parse_json_number('value_json')} AS value",
    )
    latest = aggregate(
        parsed.filter("value IS NOT NULL"),
        ["metric_name", "ms"],
        "max_by(value, reading_id) AS value",
    )
    return shared(latest).selectExpr("*", *split_metric_names())


def gauge_rollups(readings: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and latest value of each numeric gauge per minute and per hour."""
    periods = ", ".join(
        f"struct('{grain}' AS grain, timestamp_millis({floor_to('ms', period_ms)}) AS period_start)"
        for grain, period_ms in _GRAINS.items()
    )
    return aggregate(
        extract_numeric_gauges(readings).selectExpr(
            "metric_name", "ms", "value", f"inline(array({periods}))"
        ),
        ["metric_name", "grain", "period_start"],
        "count(*) AS samples",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "avg(value) AS mean_value",
        "max_by(value, ms) AS latest_value",
    )


def write_gauge_rollups(
    readings: DataFrame, path: str, days: Collection[date] = ()
) -> DataFrame:
    """Write rollups for ``days`` (default: all days with readings) to ``path`` and return the full table.

    The table is partitioned by grain and day, and only the processed days are overwritten.
    """
    if days:
        starts = [(day - date(1970, 1, 1)).days * DAY_MS for day in days]
        readings = readings.filter(
            " OR ".join(
                f"(ts >= timestamp_millis({ms}L) AND ts < timestamp_millis({ms + DAY_MS}L))"
                for ms in starts
            )
        )
    rollups = gauge_rollups(readings)
    table = Table(readings.sparkSession, path, ["grain", "day"])
    table.replace_partitions(
        rollups.selectExpr("*", f"{utc_day('unix_millis(period_start)')} AS day"),
        emptied=[f"grain={grain}/day={day}" for grain in _GRAINS for day in days],
    )
    return table.read().drop("day")


def gauge_anomalies(
    readings: DataFrame,
    window_size: int = 30,
    min_samples: int = 5,
    threshold: float = 4.000001,
) -> DataFrame:
    """Return readings more than ``threshold`` standard deviations from the mean of the preceding window.

    A reading is scored only if its window has at least ``min_samples`` values and is not constant. The
    default threshold is just above 4, so that rounding error cannot flag a z-score of exactly 4.
    """
    gauges = extract_numeric_gauges(readings).selectExpr("metric_name", "ms", "value")
    rolling_stats = with_trailing_aggregates(
        gauges,
        ["metric_name"],
        chunk_by_hour("ms"),
        ["ms"],
        window_size,
        earlier="count(*)",
        lowest="min(value)",
        highest="max(value)",
        baseline="avg(value)",
        deviation="stddev_pop(value)",
    )
    scored = rolling_stats.filter(
        f"earlier >= {min_samples} AND lowest < highest"
    ).selectExpr(
        "metric_name",
        "timestamp_millis(ms) AS ts",
        "value AS gauge_value",
        "baseline",
        "deviation",
        "try_divide(value - baseline, deviation) AS z_score",
    )
    return scored.filter(f"abs(z_score) > {threshold}")
