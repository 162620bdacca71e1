"""Metric series analysis: key catalogue, counter rates, timer summaries and reporting gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.functions.names import (
    collides_with_envelope,
    flatten_metric_names,
    is_full_name,
    split_metric_names,
)
from emberwatch.functions.times import MINUTE_MS, SECOND_MS, floor_to
from emberwatch.functions.units import convert_durations
from emberwatch.monitoring.gauges import PROCESS_KEYS
from emberwatch.plans.chunks import chunk_by_hour
from emberwatch.plans.grouping import aggregate, deduplicate_rows, shared
from emberwatch.plans.joins import lookup_join
from emberwatch.plans.quantiles import exact_quantiles
from emberwatch.plans.scans import last_non_null, max_before, with_running_aggregates
from emberwatch.session import truncate_lineage
from emberwatch.sources.tables import SERIES_KEY


def metric_key_catalog(readings: DataFrame) -> DataFrame:
    """List each metric with its document key, flagging collisions with other keys or envelope fields."""
    series = aggregate(
        readings.selectExpr("reading_id", *SERIES_KEY, "ts").distinct(),
        SERIES_KEY,
        "count(*) AS readings",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )
    metrics = aggregate(
        series.selectExpr("*", *split_metric_names()),
        ["metric", "kind"],
        "sum(readings) AS readings",
        "count(DISTINCT application_id) AS applications",
        "count(application_id) AS processes",
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
    )
    key_expr = flatten_metric_names("metric")
    return metrics.selectExpr(
        "metric",
        "kind",
        f"{key_expr} AS metric_key",
        f"{collides_with_envelope('metric')} AS envelope_clash",
        f"min(metric) OVER (PARTITION BY {key_expr}) != max(metric) OVER (PARTITION BY {key_expr}) AS collides",
        *metrics.columns[2:],
    )


def counter_increases(readings: DataFrame) -> DataFrame:
    """Convert cumulative counts to deltas and rates between reports. A decrease is treated as a reset to 0."""
    count_readings = readings.filter(
        f"kind != 'gauge' AND total IS NOT NULL AND {is_full_name()}"
    )
    totals = shared(
        aggregate(
            count_readings,
            [*SERIES_KEY, "unix_millis(ts) AS ms"],
            "max_by(total, reading_id) AS total",
        )
    )
    with_previous = with_running_aggregates(
        totals,
        SERIES_KEY,
        chunk_by_hour("ms"),
        ["ms"],
        earlier_ms=max_before("ms"),
        earlier=last_non_null("total", before=True),
    )
    return with_previous.filter("earlier IS NOT NULL").selectExpr(
        *SERIES_KEY,
        "timestamp_millis(ms) AS ts",
        "total < earlier AS restarted",
        "IF(restarted, total, total - earlier) AS increase",
        "ms - earlier_ms AS elapsed_ms",
        f"increase * {SECOND_MS}D / elapsed_ms AS per_second",
    )


def application_timer_summary(readings: DataFrame) -> DataFrame:
    """Summarise each timer per application and minute, using the latest reading from each process.

    Means are weighted by count. Quantiles cannot be averaged, so the highest p99 and its executor are reported.
    """
    has_valid_stats = " AND ".join(
        f"{name} IS NOT NULL AND NOT isnan({name})"
        for name in ("m1_rate", "mean_value", "p99")
    )
    latest_readings = aggregate(
        readings.filter(
            f"kind = 'timer' AND total IS NOT NULL AND {has_valid_stats} AND {is_full_name()}"
        ),
        [
            "metric_name",
            f"timestamp_millis({floor_to('unix_millis(ts)', MINUTE_MS)}) AS minute_start",
        ],
        "max_by(struct(total, m1_rate, mean_value, p99), struct(ts, reading_id)) AS reading",
    )
    return aggregate(
        latest_readings.selectExpr(*split_metric_names(), "minute_start", "reading.*"),
        ["application_id", "metric", "minute_start"],
        "count(*) AS processes",
        "sum(total) AS total",
        "sum(m1_rate) AS m1_rate",
        f"{convert_durations('try_divide(sum(total * mean_value), sum(total))')} AS mean_ms",
        f"{convert_durations('max(p99)')} AS worst_p99_ms",
        "min_by(executor_id, struct(-p99, executor_id)) AS worst_executor_id",
    )


def missed_reports(readings: DataFrame, factor: float = 1.5) -> DataFrame:
    """Find reporting gaps longer than ``factor`` times a process's median gap and estimate the missed reports."""
    report_times = deduplicate_rows(
        readings.filter(is_full_name())
        .selectExpr(*split_metric_names(), "unix_millis(ts) AS ms")
        .drop("metric")
    )
    with_previous = with_running_aggregates(
        report_times,
        PROCESS_KEYS,
        chunk_by_hour("ms"),
        ["ms"],
        earlier_ms=max_before("ms"),
    )
    gaps = truncate_lineage(
        with_previous.filter("earlier_ms IS NOT NULL").selectExpr(
            *PROCESS_KEYS, "ms", "ms - earlier_ms AS gap_ms"
        )
    )
    median_gaps = exact_quantiles(gaps, PROCESS_KEYS, "gap_ms", {"usual_ms": 0.5})
    return (
        lookup_join(gaps, median_gaps, PROCESS_KEYS)
        .filter(f"gap_ms > {factor} * usual_ms")
        .selectExpr(
            *PROCESS_KEYS,
            "timestamp_millis(ms - gap_ms) AS gap_start",
            "timestamp_millis(ms) AS gap_end",
            "gap_ms",
            "usual_ms",
            "(2 * gap_ms + usual_ms) div (2 * usual_ms) - 1 AS missed",
        )
    )
