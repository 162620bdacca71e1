"""Task failures across applications, grouped by cause and by incident."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.functions.times import MINUTE_MS
from emberwatch.operators.events import STAGE_ATTEMPT_KEY, failed_tasks
from emberwatch.plans.components import connected_components
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join
from emberwatch.plans.sessions import sessionize
from emberwatch.session import truncate_lineage


def task_failure_causes(lines: DataFrame) -> DataFrame:
    """Aggregate failures by reason, exception class and first message line, with numbers masked as ``#``."""
    causes = failed_tasks(
        lines, "end_reason", "class_name", "description", "host_name", "ingest_ts"
    ).selectExpr(
        "coalesce(end_reason, '') AS reason",
        "coalesce(class_name, '') AS class_name",
        r"regexp_replace(substring_index(coalesce(description, ''), '\n', 1), '[0-9]+', '#') AS message_pattern",
        "log_id",
        "host_name",
        "ingest_ts",
    )
    return aggregate(
        causes,
        ["reason", "class_name", "message_pattern"],
        "count(*) AS failures",
        "count(DISTINCT log_id) AS logs",
        "count(DISTINCT host_name) AS hosts",
        "min(ingest_ts) AS first_ts",
        "max(ingest_ts) AS last_ts",
    )


def failure_incidents(lines: DataFrame, gap_ms: int = MINUTE_MS) -> DataFrame:
    """Assign each failure to an incident: a connected component linked by stage attempt, or by host and time.

    To avoid pairwise comparisons, consecutive failures on a host within ``gap_ms`` of each other are first
    sessionized into a *burst*. Each failure then becomes an edge between its burst and its stage attempt.
    """
    failures = failed_tasks(
        lines, *STAGE_ATTEMPT_KEY, "finish_ms", "host_name", where="finish_ms > 0"
    ).selectExpr("*", f"finish_ms div {gap_ms} AS slot")
    time_buckets = aggregate(
        failures.filter("host_name IS NOT NULL"),
        ["host_name", "slot"],
        "min(finish_ms) AS start_ms",
        "max(finish_ms) AS end_ms",
    )
    bursts = sessionize(time_buckets, ["host_name"], gap_ms).selectExpr(
        "host_name", "slot", "concat('burst ', session_ms, ' ', host_name) AS burst"
    )
    failure_edges = truncate_lineage(
        lookup_join(failures, bursts, ["host_name", "slot"], "left")
        .selectExpr(
            "*", "concat('stage ', stage_id, ' ', stage_attempt, ' ', log_id) AS stage"
        )
        .selectExpr(
            "log_id",
            "seq",
            "finish_ms",
            "coalesce(burst, stage, concat('alone ', seq, ' ', log_id)) AS node",
            "coalesce(stage, node) AS other",
        )
    )
    components = connected_components(
        failure_edges.selectExpr("node AS a", "other AS b").distinct()
    )
    labeled_failures = lookup_join(failure_edges, components, ["node"])
    incidents = aggregate(
        labeled_failures,
        ["component"],
        "min(struct(finish_ms, log_id, seq)) AS earliest",
        "count(*) AS incident_failures",
        "count(DISTINCT log_id) AS incident_logs",
    )
    return lookup_join(labeled_failures, incidents, ["component"]).selectExpr(
        "log_id",
        "seq",
        "earliest.log_id AS incident_log_id",
        "earliest.seq AS incident_seq",
        "incident_failures",
        "incident_logs",
    )
