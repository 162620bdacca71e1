"""Parse the JSON lines of Spark's event log into typed columns.

A line is an *event* if it is one complete JSON object with a string ``Event`` field. Its *class* is that
string without the ``SparkListener`` prefix. Only the classes and fields requested by the caller are
parsed. Fields that are missing, null or not defined for the event's class are returned as null.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from emberwatch.functions.json_text import string_value, with_json_object
from emberwatch.functions.quoting import identifier, literal, literals
from emberwatch.plans.chunks import Chunking, sample_chunks
from emberwatch.plans.grouping import deduplicate_rows, spread

APPLICATION_CLASSES = ("ApplicationStart", "ApplicationEnd")
JOB_CLASSES = ("JobStart", "JobEnd")
STAGE_CLASSES = ("StageSubmitted", "StageCompleted")
TASK_CLASSES = ("TaskStart", "TaskGettingResult", "TaskEnd")
EXECUTOR_CLASSES = ("ExecutorAdded", "ExecutorRemoved")
BLOCK_MANAGER_CLASSES = ("BlockManagerAdded", "BlockManagerRemoved")

# Event classes converted to documents. Environment, block, unpersist, metrics and SQL events are excluded.
SCHEDULER_CLASSES = (
    *APPLICATION_CLASSES,
    *JOB_CLASSES,
    *STAGE_CLASSES,
    *TASK_CLASSES,
    *EXECUTOR_CLASSES,
    *BLOCK_MANAGER_CLASSES,
)

CLASS_PREFIX = "SparkListener"
_TASK_END = ("TaskEnd",)

# Field mappings for Spark's event JSON: (column, SQL type, event classes, JSON path).
_FIELD_SPECS = (
    (
        "own_ms",
        "BIGINT",
        (*APPLICATION_CLASSES, *EXECUTOR_CLASSES, *BLOCK_MANAGER_CLASSES),
        "Timestamp",
    ),
    ("own_ms", "BIGINT", ("JobStart",), "Submission Time"),
    ("own_ms", "BIGINT", ("JobEnd",), "Completion Time"),
    ("own_ms", "BIGINT", ("StageSubmitted",), "Stage Info/Submission Time"),
    ("own_ms", "BIGINT", ("StageCompleted",), "Stage Info/Completion Time"),
    ("own_ms", "BIGINT", ("TaskStart",), "Task Info/Launch Time"),
    ("own_ms", "BIGINT", ("TaskGettingResult",), "Task Info/Getting Result Time"),
    ("own_ms", "BIGINT", _TASK_END, "Task Info/Finish Time"),
    ("host_name", "STRING", TASK_CLASSES, "Task Info/Host"),
    ("host_name", "STRING", ("ExecutorAdded",), "Executor Info/Host"),
    ("host_name", "STRING", BLOCK_MANAGER_CLASSES, "Block Manager ID/Host"),
    ("executor_id", "STRING", TASK_CLASSES, "Task Info/Executor ID"),
    ("executor_id", "STRING", EXECUTOR_CLASSES, "Executor ID"),
    ("executor_id", "STRING", BLOCK_MANAGER_CLASSES, "Block Manager ID/Executor ID"),
    ("given_id", "STRING", ("ApplicationStart",), "App ID"),
    ("given_name", "STRING", ("ApplicationStart",), "App Name"),
    ("user_name", "STRING", ("ApplicationStart",), "User"),
    (
        "spark_properties",
        "MAP<STRING, STRING>",
        ("EnvironmentUpdate",),
        "Spark Properties",
    ),
    ("job_id", "BIGINT", JOB_CLASSES, "Job ID"),
    ("job_result", "STRING", ("JobEnd",), "Job Result/Result"),
    ("stage_ids", "ARRAY<BIGINT>", ("JobStart",), "Stage IDs"),
    (
        "stage_infos",
        "ARRAY<STRUCT<`Stage ID`: BIGINT, `Parent IDs`: ARRAY<BIGINT>>>",
        ("JobStart",),
        "Stage Infos",
    ),
    ("stage_id", "BIGINT", STAGE_CLASSES, "Stage Info/Stage ID"),
    ("stage_id", "BIGINT", TASK_CLASSES, "Stage ID"),
    ("stage_attempt", "BIGINT", STAGE_CLASSES, "Stage Info/Stage Attempt ID"),
    ("stage_attempt", "BIGINT", TASK_CLASSES, "Stage Attempt ID"),
    ("stage_name", "STRING", STAGE_CLASSES, "Stage Info/Stage Name"),
    ("submitted_ms", "BIGINT", STAGE_CLASSES, "Stage Info/Submission Time"),
    ("completed_ms", "BIGINT", STAGE_CLASSES, "Stage Info/Completion Time"),
    ("failure_reason", "STRING", STAGE_CLASSES, "Stage Info/Failure Reason"),
    ("task_id", "BIGINT", TASK_CLASSES, "Task Info/Task ID"),
    ("attempt_no", "BIGINT", TASK_CLASSES, "Task Info/Attempt"),
    ("locality", "STRING", TASK_CLASSES, "Task Info/Locality"),
    ("launch_ms", "BIGINT", TASK_CLASSES, "Task Info/Launch Time"),
    ("fetch_ms", "BIGINT", TASK_CLASSES, "Task Info/Getting Result Time"),
    ("finish_ms", "BIGINT", TASK_CLASSES, "Task Info/Finish Time"),
    ("speculative", "BOOLEAN", TASK_CLASSES, "Task Info/Speculative"),
    ("failed", "BOOLEAN", _TASK_END, "Task Info/Failed"),
    ("killed", "BOOLEAN", _TASK_END, "Task Info/Killed"),
    ("task_type", "STRING", _TASK_END, "Task Type"),
    ("end_reason", "STRING", _TASK_END, "Task End Reason/Reason"),
    ("class_name", "STRING", _TASK_END, "Task End Reason/Class Name"),
    ("description", "STRING", _TASK_END, "Task End Reason/Description"),
    ("stack_trace", "STRING", _TASK_END, "Task End Reason/Full Stack Trace"),
    ("deserialize_ms", "BIGINT", _TASK_END, "Task Metrics/Executor Deserialize Time"),
    ("run_ms", "BIGINT", _TASK_END, "Task Metrics/Executor Run Time"),
    ("serialize_ms", "BIGINT", _TASK_END, "Task Metrics/Result Serialization Time"),
    ("gc_ms", "BIGINT", _TASK_END, "Task Metrics/JVM GC Time"),
    ("spilled_bytes", "BIGINT", _TASK_END, "Task Metrics/Disk Bytes Spilled"),
    (
        "fetch_wait_ms",
        "BIGINT",
        _TASK_END,
        "Task Metrics/Shuffle Read Metrics/Fetch Wait Time",
    ),
    (
        "remote_bytes",
        "BIGINT",
        _TASK_END,
        "Task Metrics/Shuffle Read Metrics/Remote Bytes Read",
    ),
    (
        "local_bytes",
        "BIGINT",
        _TASK_END,
        "Task Metrics/Shuffle Read Metrics/Local Bytes Read",
    ),
    (
        "shuffle_write_bytes",
        "BIGINT",
        _TASK_END,
        "Task Metrics/Shuffle Write Metrics/Shuffle Bytes Written",
    ),
    ("input_bytes", "BIGINT", _TASK_END, "Task Metrics/Input Metrics/Bytes Read"),
    ("output_bytes", "BIGINT", _TASK_END, "Task Metrics/Output Metrics/Bytes Written"),
    ("cores", "BIGINT", ("ExecutorAdded",), "Executor Info/Total Cores"),
    ("removed_reason", "STRING", ("ExecutorRemoved",), "Removed Reason"),
    ("max_memory", "BIGINT", ("BlockManagerAdded",), "Maximum Memory"),
)

# Event time: the event's own timestamp (even if 0), falling back to the ingestion time.
EVENT_MS = "coalesce(own_ms, unix_millis(ingest_ts))"

# Spark emits a second TaskEnd, with reason Resubmitted, when a finished task's output is lost.
NOT_RESUBMITTED = "end_reason IS DISTINCT FROM 'Resubmitted'"
SUCCEEDED = "end_reason = 'Success'"
HAS_STAGE_ATTEMPT = "stage_id IS NOT NULL AND stage_attempt IS NOT NULL"
STAGE_ATTEMPT_KEY = ("log_id", "stage_id", "stage_attempt")

# Total bytes read by a task: input plus shuffle reads.
BYTES_READ_FIELDS = ("input_bytes", "remote_bytes", "local_bytes")
TASK_BYTES = " + ".join(f"coalesce({field}, 0)" for field in BYTES_READ_FIELDS)


def classify_lines(lines: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add ``event_class`` (null for lines that are not events) and the requested event ``fields``."""
    schema: dict = {"Event": "STRING"}
    cases = defaultdict(list)
    for column, sql_type, classes, path in _FIELD_SPECS:
        if column in fields:
            *parents, leaf = path_parts = path.split("/")
            node = schema
            for parent in parents:
                node = node.setdefault(parent, {})
            node[leaf] = sql_type
            field_path = ".".join(map(identifier, path_parts))
            cases[column].append(
                f"WHEN event_class IN ({literals(classes)}) THEN _event.{field_path}"
            )
    if unknown_fields := set(fields) - set(cases):
        raise ValueError(f"events have no fields called {sorted(unknown_fields)}")

    # Any JSON value can be parsed as STRING, so check the type of Event values without the standard prefix.
    type_checked_name = string_value(
        "from_json(IF(_object.Event IS NULL, NULL, line_text), 'Event VARIANT').Event"
    )
    stripped_name = f"substr(_object.Event, {len(CLASS_PREFIX) + 1})"
    event_class = f"CASE WHEN startswith(_object.Event, '{CLASS_PREFIX}') THEN {stripped_name} ELSE {type_checked_name} END"
    # The generator stops the optimiser from duplicating these two expressions in every field and filter.
    events = with_json_object(
        lines.drop("event_class"), "line_text", _struct_type(schema), "_object"
    ).selectExpr(
        "* EXCEPT (_object)",
        f"inline(array(struct(_object, {event_class}))) AS (_event, event_class)",
    )
    return events.selectExpr(
        "* EXCEPT (_event)",
        *(f"CASE {' '.join(cases[name])} END AS {name}" for name in cases),
    )


def prefilter_lines(lines: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Filter out lines that cannot be events of the given ``classes``, without parsing JSON.

    Spark writes the class first, so a prefix check handles most lines. The remaining lines are searched
    in full for the class name, or for a Unicode escape that could encode one of its letters.
    """

    def prefix_predicate(names: Iterable[str]) -> str:
        return (
            " OR ".join(
                f"""startswith(line_text, '{{"Event":"{CLASS_PREFIX}{name}"')"""
                for name in names
            )
            or "false"
        )

    other_classes = [name for name in SCHEDULER_CLASSES if name not in classes]
    substrings = [f'{name}"' for name in classes] + ["\\u00"]
    may_match = " OR ".join(
        f"contains(line_text, {literal(substring)})" for substring in substrings
    )
    return (
        lines.filter(
            f"{prefix_predicate(classes)} OR (NOT ({prefix_predicate(other_classes)}) AND ({may_match}))"
        )
        if other_classes
        else lines
    )


def parse_events(
    lines: DataFrame, classes: Sequence[str], *columns: str, where: str = "true"
) -> DataFrame:
    """Parse events of the given ``classes`` from a batch or streaming DataFrame, keeping duplicates.

    The result has ``log_id``, ``seq``, ``event_class`` and ``columns``, which can be event fields
    or input columns. ``where`` may reference any of them.
    """
    input_columns = lines.columns
    events = classify_lines(
        prefilter_lines(lines, classes),
        [name for name in columns if name not in input_columns],
    )
    filtered = events.filter(f"event_class IN ({literals(classes)}) AND ({where})")
    return filtered.selectExpr(
        *dict.fromkeys(["log_id", "seq", "event_class", *columns])
    )


def parse_distinct_events(
    lines: DataFrame, classes: Sequence[str], *columns: str, where: str = "true"
) -> DataFrame:
    """Run ``parse_events`` and deduplicate. Only the parsed columns are shuffled, not the raw lines.

    If ``line_text`` is requested, deduplication runs only after the shuffle, in partitions of bounded size.
    Map-side deduplication would require each task to hold all the text of its input splits.
    """
    events = parse_events(lines, classes, *columns, where=where)
    if "line_text" in columns and not lines.isStreaming:
        events = spread(events, ["log_id", "seq"], lines.count())
    return deduplicate_rows(events)


def filter_reported_events(lines: DataFrame) -> DataFrame:
    """Return deduplicated scheduler event lines with their event class."""
    return parse_distinct_events(lines, SCHEDULER_CLASSES, "ingest_ts", "line_text")


def get_finished_tasks(
    lines: DataFrame, *columns: str, where: str = "true"
) -> DataFrame:
    """Return distinct, non-resubmitted ``TaskEnd`` events with valid launch and finish times, adding ``duration_ms``."""
    condition = (
        f"{NOT_RESUBMITTED} AND 0 < launch_ms AND launch_ms <= finish_ms AND ({where})"
    )
    task_ends = parse_distinct_events(
        lines,
        _TASK_END,
        "end_reason",
        "launch_ms",
        "finish_ms",
        *columns,
        where=condition,
    )
    return task_ends.selectExpr("*", "finish_ms - launch_ms AS duration_ms")


def failed_tasks(lines: DataFrame, *columns: str, where: str = "true") -> DataFrame:
    """Return distinct ``TaskEnd`` events for failed tasks. Only lines containing ``true`` need parsing."""
    candidate_lines = prefilter_lines(lines, _TASK_END).filter(
        "contains(line_text, 'true')"
    )
    return parse_distinct_events(
        candidate_lines, _TASK_END, "failed", *columns, where=f"failed AND ({where})"
    )


def plan_log_chunks(lines: DataFrame) -> Chunking:
    """Plan how to chunk large logs for processing in ``seq`` order. Accepts raw lines or parsed events."""
    return sample_chunks(lines, ["log_id"], ["seq"])


def first_event_expr(event_class: str, *columns: str) -> str:
    """Return a SQL aggregate for a struct of ``columns`` from the lowest-``seq`` event of ``event_class``."""
    return f"min_by(struct({', '.join(columns)}), seq) FILTER (WHERE event_class = '{event_class}')"


def last_event_expr(event_class: str, *columns: str) -> str:
    """Return a SQL aggregate for a struct of ``columns`` from the highest-``seq`` event of ``event_class``."""
    return f"max_by(struct({', '.join(columns)}), seq) FILTER (WHERE event_class = '{event_class}')"


def _struct_type(schema: dict) -> str:
    fields = (
        f"{identifier(name)}: {_struct_type(field_type) if isinstance(field_type, dict) else field_type}"
        for name, field_type in schema.items()
    )
    return f"STRUCT<{', '.join(fields)}>"
