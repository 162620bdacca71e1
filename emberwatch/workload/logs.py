"""Event log analyses: data quality, event volume and application timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.functions.names import (
    extract_application_id,
    extract_executor_id,
    is_full_name,
)
from emberwatch.functions.quoting import literals
from emberwatch.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, floor_to
from emberwatch.operators.events import (
    EVENT_MS,
    SCHEDULER_CLASSES,
    classify_lines,
    parse_distinct_events,
    plan_log_chunks,
)
from emberwatch.plans.grouping import aggregate, deduplicate_rows
from emberwatch.plans.joins import lookup_join, merge_join
from emberwatch.plans.scans import max_before, with_row_number, with_running_aggregates
from emberwatch.session import truncate_lineage

_GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}


def event_log_audit(lines: DataFrame) -> DataFrame:
    """Count each log's duplicate, unparseable, ignored, untimestamped and out-of-order lines, and unpaired tasks."""
    distinct_lines = deduplicate_rows(
        classify_lines(lines, ["own_ms", "task_id"]).selectExpr(
            "log_id", "seq", "event_class", "own_ms", "task_id"
        )
    )
    is_scheduler_event = f"event_class IN ({literals(SCHEDULER_CLASSES)})"
    line_counts = aggregate(
        with_running_aggregates(
            distinct_lines,
            ["log_id"],
            plan_log_chunks(lines),
            ["seq"],
            latest_before=max_before("own_ms"),
        ),
        ["log_id"],
        "count_if(event_class IS NULL) AS unreadable",
        f"count_if({is_scheduler_event}) AS reported",
        f"count_if(NOT {is_scheduler_event}) AS ignored",
        f"count_if({is_scheduler_event} AND coalesce(own_ms, 0) = 0) AS untimed",
        "count_if(own_ms != 0 AND own_ms < latest_before) AS out_of_order",
    )
    tasks = aggregate(
        distinct_lines.filter("task_id IS NOT NULL"),
        ["log_id", "task_id"],
        "bool_or(event_class = 'TaskStart') AS started",
        "bool_or(event_class = 'TaskEnd') AS ended",
    )
    unpaired_counts = aggregate(
        tasks.filter("started != ended"),
        ["log_id"],
        "count_if(started) AS unended",
        "count_if(ended) AS unstarted",
    )
    raw_counts = aggregate(lines, ["log_id"], "count(*) AS delivered_rows")
    return merge_join(
        merge_join(raw_counts, line_counts, ["log_id"]),
        unpaired_counts,
        ["log_id"],
        "left",
    ).selectExpr(
        "log_id",
        "delivered_rows",
        "delivered_rows - unreadable - reported - ignored AS repeats",
        *line_counts.columns[1:],
        "coalesce(unended, 0) AS tasks_without_end",
        "coalesce(unstarted, 0) AS tasks_without_start",
    )


def event_volume_rollup(lines: DataFrame) -> DataFrame:
    """Count events and active logs by minute, hour and day, per event class and in total (``all``)."""
    events = parse_distinct_events(
        lines, SCHEDULER_CLASSES, "own_ms", "ingest_ts"
    ).selectExpr(
        "log_id",
        "event_class",
        "coalesce(nullif(own_ms, 0), unix_millis(ingest_ts)) AS ms",
    )
    minute_counts = aggregate(
        events,
        ["log_id", "event_class", f"{floor_to('ms', MINUTE_MS)} AS minute_ms"],
        "count(*) AS events",
    )
    rollup_structs = ", ".join(
        f"struct('{grain}', timestamp_millis({floor_to('minute_ms', grain_ms)}), {class_expr} AS class)"
        for grain, grain_ms in _GRAINS.items()
        for class_expr in ("event_class", "'all'")
    )
    return aggregate(
        minute_counts.selectExpr(
            "log_id",
            "events",
            f"inline(array({rollup_structs})) AS (grain, period_start, event_class)",
        ),
        ["grain", "period_start", "event_class"],
        "sum(events) AS events",
        "count(DISTINCT log_id) AS logs",
    )


def application_timeline(
    lines: DataFrame, configs: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return each application's events and metric reports, numbered in chronological order.

    On timestamp ties, events come first, ordered by log and sequence, followed by reports ordered by executor.
    """
    events = parse_distinct_events(
        lines, SCHEDULER_CLASSES, "own_ms", "ingest_ts", "executor_id"
    )
    event_entries = lookup_join(
        events, configs.selectExpr("log_id", "app_id"), ["log_id"], "left"
    ).selectExpr(
        "coalesce(app_id, log_id) AS application_id",
        f"timestamp_millis({EVENT_MS}) AS entry_ts",
        "event_class AS entry_kind",
        "executor_id",
        "log_id",
        "seq",
    )
    parsed_readings = readings.filter(is_full_name()).selectExpr(
        f"{extract_application_id()} AS application_id",
        f"{extract_executor_id()} AS executor_id",
        "ts AS entry_ts",
        "reading_id",
    )
    report_entries = aggregate(
        parsed_readings,
        parsed_readings.columns[:-1],
        "count(DISTINCT reading_id) AS readings",
        "'report' AS entry_kind",
    )
    entries = truncate_lineage(
        event_entries.unionByName(report_entries, allowMissingColumns=True)
    ).selectExpr(
        "*", "log_id IS NULL AS is_report", "coalesce(log_id, executor_id) AS source"
    )
    return with_row_number(
        entries,
        ["application_id"],
        ["entry_ts", "is_report", "source", "seq"],
        "entry_no",
    ).selectExpr(
        "application_id",
        "entry_no",
        "entry_ts",
        "entry_kind",
        "executor_id",
        "log_id",
        "seq",
        "readings",
    )
