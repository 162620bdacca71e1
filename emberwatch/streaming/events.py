"""Streaming views of scheduler events that tolerate out-of-order arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberwatch.functions.quoting import literals
from emberwatch.functions.times import MINUTE_MS, utc_day
from emberwatch.operators.events import (
    EXECUTOR_CLASSES,
    NOT_RESUBMITTED,
    SCHEDULER_CLASSES,
    SUCCEEDED,
    parse_events,
)
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import merge_join
from emberwatch.plans.sessions import sessionize
from emberwatch.session import truncate_lineage
from emberwatch.sinks.tables import UpsertTable, Table
from emberwatch.sources.event_logs import decoded_lines
from emberwatch.streaming.running import (
    CATCH_UP,
    Pace,
    for_each_portion,
    stream_writer,
    watch_log_folder,
    without_copies,
)

_EVENT_KEY = ("log_id", "seq")
_MEMBER_KEY = ("log_id", "is_job", "member_id")


def event_log_folder_stream(
    spark: SparkSession, root: str, output: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Append the scheduler events of each completed file under ``root`` to the table ``<output>/events``.

    A file is read once, when neither its name nor its log's marker indicates that it is still in progress.
    ``line_no`` is relative to the file, because files may arrive out of order. A compacted file is
    skipped if a file of the same log with the same file number has already been loaded.
    """
    events_table = Table(spark, f"{output}/events")
    files_table = UpsertTable(
        spark, f"{output}/files", ["log_id", "file_no"], bucket_by=["log_id"]
    )

    def load_batch(completed_files: DataFrame, batch_id: int) -> None:
        if not files_table.has_batch(batch_id):
            new_files = completed_files.select(*files_table.keys)
            if files_table.exists():
                new_files = truncate_lineage(
                    merge_join(
                        new_files, files_table.read(), files_table.keys, "left_anti"
                    )
                )
                if new_files.isEmpty():
                    return
            # Record the micro-batch's files first so that a retry loads the same files.
            files_table.upsert(
                new_files.selectExpr("*", f"{batch_id}L AS portion"), batch_id
            )
        batch_files = merge_join(
            completed_files,
            files_table.read().filter(f"portion = {batch_id}"),
            files_table.keys,
            "left_semi",
        )
        lines = decoded_lines(truncate_lineage(batch_files), ["own_ms"], text=False)
        events = lines.filter(f"event_class IN ({literals(SCHEDULER_CLASSES)})")
        events_table.append(
            events.selectExpr(
                "log_id",
                "file_no",
                "line_no",
                "event_class",
                "timestamp_millis(own_ms) AS event_ts",
            ),
            batch_id,
        )

    return watch_log_folder(spark, root, load_batch, output, pace)


def application_status_stream(
    lines: DataFrame, output: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain one status row per log. Read the results with ``application_status``.

    The start and end flags of each job and executor are stored in a separate row in
    ``<output>/members``. Status rows therefore only need counts, and an end event may arrive before its start.
    """
    status_table = _status_table(lines.sparkSession, output)
    members_table = UpsertTable(
        lines.sparkSession, f"{output}/members", _MEMBER_KEY, bucket_by=_MEMBER_KEY
    )

    def upsert_status(batch_df: DataFrame, batch_id: int) -> None:
        if members_table.has_batch(batch_id):
            return
        member_changes = truncate_lineage(_get_member_changes(batch_df, members_table))
        partial_statuses = batch_df.selectExpr(
            "log_id",
            "event_class = 'ApplicationEnd' AS finished",
            "IF(given_name IS NULL, NULL, struct(seq, given_name)) AS naming",
            f"bigint({SUCCEEDED}) AS succeeded_tasks",
            "bigint(failed) AS failed_tasks",
            "ingest_ts AS last_seen_ts",
        ).unionByName(
            member_changes.selectExpr(
                "log_id",
                "IF(is_job, change, 0) AS running_jobs",
                "IF(is_job, 0, change) AS live_executors",
            ),
            allowMissingColumns=True,
        )
        if status_table.exists():
            partial_statuses = partial_statuses.unionByName(
                status_table.read(matching=batch_df)
            )
        count_cols = (
            "running_jobs",
            "live_executors",
            "succeeded_tasks",
            "failed_tasks",
        )
        statuses = aggregate(
            partial_statuses,
            ["log_id"],
            "bool_or(finished) AS finished",
            "max(naming) AS naming",
            *(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols),
            "max(last_seen_ts) AS last_seen_ts",
        )
        status_table.upsert(statuses, batch_id)
        members_table.upsert(member_changes.drop("change"), batch_id)

    fields = (
        "ingest_ts",
        "given_name",
        "job_id",
        "executor_id",
        "end_reason",
        "failed",
    )
    events = without_copies(
        parse_events(lines, SCHEDULER_CLASSES, *fields), _EVENT_KEY, "ingest_ts", pace
    )
    return for_each_portion(events, upsert_status, output, pace)


def application_status(spark: SparkSession, output: str) -> DataFrame:
    """Read the status rows that ``application_status_stream`` writes under ``output``."""
    return (
        _status_table(spark, output)
        .read()
        .selectExpr(
            "log_id",
            "IF(finished, 'finished', 'running') AS app_state",
            "naming.given_name AS application_name",
            "* EXCEPT (log_id, finished, naming)",
        )
    )


def task_pairing_stream(
    lines: DataFrame, output: str, within: str = "1 hour", pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Join task start and end events and append the pairs to the Parquet directory ``<output>/pairs``.

    The two events must arrive ``within`` the given interval of each other, in either order.
    """

    def parse_task_events(
        event_class: str, *fields: str, where: str = "true"
    ) -> DataFrame:
        parsed = parse_events(
            lines,
            [event_class],
            "ingest_ts",
            "task_id",
            *fields,
            where=f"task_id IS NOT NULL AND {where}",
        )
        return without_copies(parsed, _EVENT_KEY, "ingest_ts", pace)

    task_starts = parse_task_events("TaskStart", "host_name", "launch_ms").alias("s")
    task_ends = parse_task_events(
        "TaskEnd", "end_reason", "finish_ms", where=NOT_RESUBMITTED
    ).alias("e")
    join_condition = F.expr(
        "s.log_id = e.log_id AND s.task_id = e.task_id"
        f" AND e.ingest_ts >= s.ingest_ts - INTERVAL {within} AND e.ingest_ts <= s.ingest_ts + INTERVAL {within}"
    )
    pairs = task_starts.join(task_ends, join_condition).selectExpr(
        "s.log_id",
        "s.seq AS start_seq",
        "e.seq AS end_seq",
        "s.task_id",
        "host_name",
        "end_reason",
        "IF(launch_ms > 0 AND finish_ms > 0, finish_ms - launch_ms, NULL) AS duration_ms",
    )
    return stream_writer(pairs, output, pace).format("parquet").start(f"{output}/pairs")


def host_failure_alerts_stream(
    lines: DataFrame,
    output: str,
    window: str = "5 minutes",
    slide: str = "1 minute",
    min_failures: int = 3,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Upsert an alert for each host and sliding window with at least ``min_failures`` failed tasks.

    Counts only increase, so a late event may create or update an alert but never retracts one.
    Read the results with ``host_failure_alerts``.
    """
    is_valid_end = f"{NOT_RESUBMITTED} AND host_name IS NOT NULL AND finish_ms > 0"
    task_ends = parse_events(
        lines,
        ["TaskEnd"],
        "end_reason",
        "host_name",
        "finish_ms",
        "failed",
        where=is_valid_end,
    ).selectExpr(
        *_EVENT_KEY, "host_name", "failed", "timestamp_millis(finish_ms) AS finish_ts"
    )
    counts = (
        without_copies(task_ends, _EVENT_KEY, "finish_ts", pace)
        .groupBy("host_name", F.window("finish_ts", window, slide))
        .agg(
            F.count("*").alias("task_ends"), F.count_if("failed").alias("failed_tasks")
        )
    )
    alerts = counts.filter(f"failed_tasks >= {min_failures}").selectExpr(
        "host_name",
        "window.start AS window_start",
        "task_ends",
        "failed_tasks",
        "failed_tasks / task_ends AS failure_rate",
        f"{utc_day('unix_millis(window.start)')} AS day",
    )
    return for_each_portion(
        alerts, _alert_table(lines.sparkSession, output).upsert, output, pace, "update"
    )


def host_failure_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts that ``host_failure_alerts_stream`` writes under ``output``."""
    return _alert_table(spark, output).read().drop("day")


def activity_sessions_stream(
    lines: DataFrame, output: str, gap_ms: int = MINUTE_MS, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Sessionize each log's task activity. Read the results with ``activity_sessions``.

    New events are merged with the stored sessions for their log and day, so a late event that bridges
    two sessions combines them. Sessions that span midnight are merged on read.
    """
    session_table = _session_table(lines.sparkSession, output)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        intervals = aggregate(
            batch_df.selectExpr("*", "unix_millis(ingest_ts) AS ms"),
            [
                f"{utc_day('ms')} AS day",
                "log_id",
                f"{gap_ms}L AS gap_ms",
                f"ms div {gap_ms} AS slot",
            ],
            "min(ms) AS start_ms",
            "max(ms) AS end_ms",
            "count_if(event_class = 'TaskStart') AS task_starts",
            "count_if(event_class = 'TaskEnd') AS task_ends",
            "count_if(failed) AS failed_tasks",
        ).drop("slot")
        if session_table.exists():
            intervals = intervals.unionByName(session_table.read(matching=batch_df))
        session_table.upsert(_merge_sessions(intervals, ["day", "log_id"]), batch_id)

    events = parse_events(lines, ("TaskStart", "TaskEnd"), "ingest_ts", "failed")
    return for_each_portion(
        without_copies(events, _EVENT_KEY, "ingest_ts", pace),
        upsert_sessions,
        output,
        pace,
    )


def activity_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the sessions that ``activity_sessions_stream`` writes under ``output``."""
    return _merge_sessions(_session_table(spark, output).read(), ["log_id"]).selectExpr(
        "log_id",
        "timestamp_millis(start_ms) AS start_ts",
        "timestamp_millis(end_ms) AS end_ts",
        "* EXCEPT (log_id, gap_ms, start_ms, end_ms)",
    )


def _merge_sessions(intervals: DataFrame, keys: list[str]) -> DataFrame:
    return aggregate(
        sessionize(intervals, keys, "gap_ms"),
        [*keys, "gap_ms", "session_ms AS start_ms"],
        "max(end_ms) AS end_ms",
        *(
            f"sum({name}) AS {name}"
            for name in ("task_starts", "task_ends", "failed_tasks")
        ),
    )


def _get_member_changes(events: DataFrame, members_table: UpsertTable) -> DataFrame:
    """Return the new state of each job and executor in ``events``, with its active count delta as ``change``."""
    is_executor = f"event_class IN ({literals(EXECUTOR_CLASSES)})"
    member_states = events.selectExpr(
        "log_id",
        f"NOT {is_executor} AS is_job",
        f"IF({is_executor}, executor_id, string(job_id)) AS member_id",
        "event_class IN ('JobStart', 'ExecutorAdded') AS begun",
        "NOT begun AS ended",
        "false AS was_alive",
    ).filter("member_id IS NOT NULL")
    if members_table.exists():
        member_states = member_states.unionByName(
            members_table.read(matching=member_states).selectExpr(
                "*", "begun AND NOT ended AS was_alive"
            )
        )
    return aggregate(
        member_states,
        _MEMBER_KEY,
        "bool_or(begun) AS begun",
        "bool_or(ended) AS ended",
        "int(bool_or(begun) AND NOT bool_or(ended)) - int(bool_or(was_alive)) AS change",
    )


def _status_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/status", ["log_id"], bucket_by=["log_id"])


def _alert_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{output}/alerts", ["day", "host_name", "window_start"], ["day"]
    )


def _session_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{output}/sessions", ["day", "log_id"], ["day"], ["log_id"]
    )
