"""Rebuild Spark event logs from indexed documents."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.archive.editing import members
from emberwatch.functions.json_text import string_value, with_json_object
from emberwatch.operators.documents import EVENT_DOC_TYPE
from emberwatch.operators.events import CLASS_PREFIX, SCHEDULER_CLASSES, classify_lines
from emberwatch.plans import sizes
from emberwatch.plans.chunks import sample_chunks
from emberwatch.plans.grouping import aggregate, spread
from emberwatch.plans.joins import merge_join
from emberwatch.plans.scans import (
    last_non_null,
    with_row_number,
    with_running_aggregates,
)
from emberwatch.session import truncate_lineage
from emberwatch.sinks.files import SharedFiles
from emberwatch.sinks.tables import Table

_STORAGE_ORDER = ("stored_ts", "doc_id")

# Sanitize application IDs that are not safe file names, appending a hash to avoid collisions.
_LOG_NAME = r"""IF(application_id RLIKE r'\A[\w-]{1,100}\z', application_id,
    left(regexp_replace(application_id, r'[^\w-]', '_'), 67) || '-' || left(sha2(application_id, 256), 32))"""


def restore_event_logs(documents: DataFrame, output: str) -> DataFrame:
    """Write a rolling event log for each application under ``<output>/logs`` and return the events.

    Duplicate events are collapsed into one line and counted in ``copies``. Lines are ordered by event
    time, never by the envelope timestamp, whose year may be wrong. Missing event times are
    forward-filled in storage order. Invalid documents are written to the table
    ``<output>/unusable`` with a ``reason``. Restoring a log again replaces the previous version,
    which is backed up under ``<output>/replaced``.
    """
    spark = documents.sparkSession
    parsed = truncate_lineage(
        _with_events(documents.filter(f"doc_type = '{EVENT_DOC_TYPE}'"))
    )
    invalid_docs = parsed.filter("reason IS NOT NULL").select(
        "doc_id", "reason", "doc_json"
    )
    Table(spark, f"{output}/unusable").replace(invalid_docs)

    valid_docs = parsed.filter("reason IS NULL")
    events = aggregate(
        valid_docs,
        ["application_id", "sha2(line_text, 256)", "event_class", "own_ms"],
        "count(*) AS copies",
        "min(struct(stored_ts, doc_id)) AS earliest",
    ).select("application_id", "event_class", "own_ms", "copies", "earliest.*")
    chunks = sample_chunks(valid_docs, ["application_id"], _STORAGE_ORDER)
    timestamped = with_running_aggregates(
        events,
        ["application_id"],
        chunks,
        _STORAGE_ORDER,
        ms=last_non_null("IF(own_ms > 0, own_ms, NULL)"),
    )
    timestamped = truncate_lineage(
        timestamped.selectExpr(
            "*", "coalesce(timestamp_millis(ms), stored_ts) AS event_ts"
        )
    )
    numbered = with_row_number(
        timestamped, ["application_id"], ["event_ts", *_STORAGE_ORDER], "line_no"
    )
    restored = merge_join(
        numbered, valid_docs.select("doc_id", "line_text"), ["doc_id"]
    ).select(
        "application_id",
        "line_no",
        "doc_id",
        "copies",
        "event_class",
        "event_ts",
        "line_text",
    )
    restored = Table(spark, f"{output}/events").replace(restored)
    _write_logs(restored, str(output))
    return restored


def _with_events(documents: DataFrame) -> DataFrame:
    """Extract each document's ``application_id`` and event. Invalid documents get a ``reason`` and keep their JSON."""

    @F.arrow_udf("ARRAY<STRING>")
    def extract_events_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_scheduler_events, texts.to_pylist()), pa.list_(pa.string())
        )

    parsed = with_json_object(
        documents, "doc_json", "STRUCT<applicationId: VARIANT>", "envelope"
    )
    extracted = parsed.withColumn(
        "events", extract_events_udf(F.expr("IF(envelope IS NULL, '{}', doc_json)"))
    ).selectExpr(
        "doc_id",
        "stored_ts",
        f"{string_value('envelope.applicationId')} AS application_id",
        """CASE WHEN envelope IS NULL THEN 'unreadable' WHEN nvl(application_id, '') = '' THEN 'no_application'
                WHEN size(events) = 0 THEN 'no_event' WHEN size(events) > 1 THEN 'several_events' END AS reason""",
        "IF(reason IS NULL, events[0], NULL) AS line_text",
        "IF(reason IS NULL, NULL, doc_json) AS doc_json",
    )
    return classify_lines(extracted, ["own_ms"])


def _extract_scheduler_events(text: str) -> list[str]:
    """Return the raw JSON of each top-level member that is a scheduler event."""
    objects = (member for member in members(text) if isinstance(member.value, dict))
    events = (
        member for member in objects if isinstance(member.value.get("Event"), str)
    )
    return [
        text[event.value_span]
        for event in events
        if event.value["Event"].removeprefix(CLASS_PREFIX) in SCHEDULER_CLASSES
    ]


def _write_logs(events: DataFrame, output: str) -> None:
    """Write log files to a staging directory from executors, then publish each log with a single move."""
    run = uuid.uuid4().hex
    staging_dir = f"{output}/staging/{run}"
    fs = SharedFiles(events.sparkSession, output)
    lines = events.selectExpr(
        f"{_LOG_NAME} AS log",
        f"line_no div {sizes.CHUNK_ROWS} + 1 AS number",
        "line_no",
        # Safe to replace: in valid JSON, a raw newline can only be whitespace.
        r"replace(line_text, '\n', ' ') AS line_text",
    )
    partitioned = spread(
        lines.repartition("log", "number"), ["log", "number"], events.count()
    )
    sorted_lines = partitioned.sortWithinPartitions("log", "number", "line_no").drop(
        "line_no"
    )
    if mount_path := fs.mounted(output):
        staged = truncate_lineage(
            sorted_lines.mapInArrow(
                partial(_stage_logs, mount_path, run), "folder STRING, replaces BOOLEAN"
            )
        )
        staged.foreach(lambda row: _publish_log(mount_path, run, *row))
        return

    # Tasks can only write to unmounted storage through Spark, which cannot set file names, so rename on the driver.
    sorted_lines.write.partitionBy("log", "number").option("maxRecordsPerFile", 0).text(
        staging_dir
    )
    for partition in (
        name for name in fs.names(staging_dir) if name.startswith("log=")
    ):
        log_name = partition.removeprefix("log=")
        log_dir = f"eventlog_v2_{log_name}"
        for subpartition in fs.names(f"{staging_dir}/{partition}"):
            (part_file,) = fs.names(f"{staging_dir}/{partition}/{subpartition}")
            name = f"events_{subpartition.removeprefix('number=')}_{log_name}"
            fs.move(
                f"{staging_dir}/{partition}/{subpartition}/{part_file}",
                f"{staging_dir}/{log_dir}/{name}",
            )
        if fs.exists(f"{output}/logs/{log_dir}"):
            fs.move(f"{output}/logs/{log_dir}", f"{output}/replaced/{run}/{log_dir}")
        fs.move(f"{staging_dir}/{log_dir}", f"{output}/logs/{log_dir}")


def _stage_logs(
    output: str, run: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write sorted lines to staging files. Yield each log's ``folder`` once, and whether it ``replaces`` an existing log."""
    staging_dir = Path(output, "staging", run)
    staged_logs = []
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for (log_name, file_number), lines in groupby(rows, lambda row: row[:2]):
        log_dir = staging_dir / f"eventlog_v2_{log_name}"
        temp_file = staging_dir / f"{uuid.uuid4().hex}.draft"
        log_dir.mkdir(parents=True, exist_ok=True)
        with temp_file.open("xb") as stream:
            stream.writelines(f"{text}\n".encode() for *_, text in lines)
        temp_file.replace(log_dir / f"events_{file_number}_{log_name}")
        if file_number == 1:
            staged_logs.append(
                {
                    "folder": log_dir.name,
                    "replaces": Path(output, "logs", log_dir.name).exists(),
                }
            )
    if staged_logs:
        yield pa.RecordBatch.from_pylist(staged_logs)


def _publish_log(output: str, run: str, log_dir: str, replaces_existing: bool) -> None:
    """Back up any existing log and move the staged log into place. Task retries skip completed moves."""
    published_path = Path(output, "logs", log_dir)
    backup_moves = (
        [(published_path, Path(output, "replaced", run, log_dir))]
        if replaces_existing
        else []
    )
    for source, target in [
        *backup_moves,
        (Path(output, "staging", run, log_dir), published_path),
    ]:
        if not target.exists():
            target.parent.mkdir(parents=True, exist_ok=True)
            source.rename(target)
