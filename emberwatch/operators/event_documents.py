"""Build documents from scheduler events, enriched with their time, application, host and executor.

Enrichment runs on a narrow projection. The raw line text is attached only at the end, so it
is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from emberwatch.functions.json_text import drop_member, trim_json
from emberwatch.functions.quoting import literals
from emberwatch.operators.documents import (
    EVENT_ENVELOPE,
    LEGACY_FORMAT,
    DocumentFormat,
    build_index_action,
    render_documents,
)
from emberwatch.operators.events import (
    APPLICATION_CLASSES,
    EVENT_MS,
    JOB_CLASSES,
    SCHEDULER_CLASSES,
    STAGE_CLASSES,
    prefilter_lines,
    parse_distinct_events,
    plan_log_chunks,
)
from emberwatch.plans.chunks import Chunking
from emberwatch.plans.grouping import spread
from emberwatch.plans.joins import lookup_join
from emberwatch.plans.scans import last_non_null, with_running_aggregates

# Event fields required for enrichment.
LABEL_FIELDS = ("own_ms", "host_name", "executor_id", "given_id", "given_name")

# Document keys for completed stages: the legacy misspelling and the correct spelling.
LEGACY_STAGE_KEY = "stageComleted"
STAGE_KEY = "stageCompleted"

DOCUMENT_COLUMNS = (
    "log_id",
    "seq",
    "event_key",
    "event_ts",
    "application_id",
    "application_name",
    "host_name",
    "executor_id",
    "document",
)


def event_key(event_class: str, form: DocumentFormat = LEGACY_FORMAT) -> str:
    """Return the document key for an event's payload: its class name in lower camel case."""
    key = event_class[0].lower() + event_class[1:]
    return LEGACY_STAGE_KEY if form.legacy and key == STAGE_KEY else key


def attach_application(
    events: DataFrame, configs: DataFrame, chunking: Chunking
) -> DataFrame:
    """Add ``application_id``, ``application_name`` and ``driver_host`` to deduplicated events.

    The ID and name are each forward-filled from the log's ``ApplicationStart`` events (``given_id``,
    ``given_name``), falling back to the configured value and then to an empty string.
    """
    forward_filled = with_running_aggregates(
        events,
        ["log_id"],
        chunking,
        ["seq"],
        last_id=last_non_null("given_id"),
        last_name=last_non_null("given_name"),
    )
    app_configs = configs.selectExpr("log_id", "app_id", "app_name", "driver_host")
    return lookup_join(forward_filled, app_configs, ["log_id"], "left").selectExpr(
        "* EXCEPT (given_id, given_name, last_id, last_name, app_id, app_name)",
        "coalesce(last_id, app_id, '') AS application_id",
        "coalesce(last_name, app_name, '') AS application_name",
    )


def enrich_events(
    events: DataFrame,
    configs: DataFrame,
    chunking: Chunking,
    form: DocumentFormat = LEGACY_FORMAT,
) -> DataFrame:
    """Add key, timestamp and envelope columns to deduplicated events with ``ingest_ts`` and ``LABEL_FIELDS``.

    Application, job and stage events are attributed to the ``driver``. Other events carry their own
    host and executor. Unknown values, such as the host of a removed executor, become empty strings.
    """
    is_driver_event = f"event_class IN ({literals((*APPLICATION_CLASSES, *JOB_CLASSES, *STAGE_CLASSES))})"
    key_cases = " ".join(
        f"WHEN '{name}' THEN '{event_key(name, form)}'" for name in SCHEDULER_CLASSES
    )
    return attach_application(events, configs, chunking).selectExpr(
        "* EXCEPT (own_ms, ingest_ts, host_name, executor_id, driver_host)",
        f"CASE event_class {key_cases} END AS event_key",
        f"timestamp_millis({EVENT_MS}) AS event_ts",
        f"coalesce(IF({is_driver_event}, driver_host, host_name), '') AS host_name",
        f"coalesce(IF({is_driver_event}, 'driver', executor_id), '') AS executor_id",
    )


def strip_properties(events: DataFrame) -> DataFrame:
    """Replace ``line_text`` with ``payload``: the raw event JSON without job and stage properties.

    Property names contain dots, which an index either rejects or interprets as nested fields.
    """
    has_properties = "event_class IN ('JobStart', 'StageSubmitted')"
    return events.selectExpr(
        "* EXCEPT (line_text)", f"{trim_json('line_text')} AS _object"
    ).selectExpr(
        "* EXCEPT (_object)",
        f"IF({has_properties}, {drop_member('_object', 'Properties')}, _object) AS payload",
    )


def with_documents(
    enriched_events: DataFrame,
    lines: DataFrame,
    chunking: Chunking,
    form: DocumentFormat = LEGACY_FORMAT,
    line_count: int = 0,
) -> DataFrame:
    """Add ``document`` and ``_chunk`` to deduplicated, enriched events, taking each payload from its raw line.

    Events and lines are unioned and sorted, so ``lag`` matches each line to its event and leaves duplicates
    unmatched. Unlike a join, this keeps each log chunk in one partition, where its bulk bodies can be built.
    An approximate ``line_count`` keeps the partitions small enough to sort in memory.
    """
    unioned = enriched_events.selectExpr(
        "log_id", "seq", "struct(* EXCEPT (log_id, seq)) AS _label"
    ).unionByName(
        lines.selectExpr("log_id", "seq", "line_text", "true AS _is_line"),
        allowMissingColumns=True,
    )
    previous_label = (
        "lag(_label) OVER (PARTITION BY log_id, _chunk ORDER BY seq, _is_line)"
    )
    repartitioned = spread(chunking(unioned), ["log_id", "_chunk"], line_count)
    with_labels = repartitioned.selectExpr(
        "log_id", "seq", "_chunk", "line_text", f"{previous_label} AS _found"
    )
    payloads = strip_properties(
        with_labels.filter("_found IS NOT NULL").selectExpr(
            "* EXCEPT (_found)", "_found.*"
        )
    )
    return render_documents(
        payloads, EVENT_ENVELOPE, "event_ts", "event_key", form
    ).drop("event_class")


def event_documents(
    lines: DataFrame,
    configs: DataFrame,
    classes: Sequence[str] = SCHEDULER_CLASSES,
    form: DocumentFormat = LEGACY_FORMAT,
) -> DataFrame:
    """Build one enriched document per distinct event of the given ``classes``."""
    events = parse_distinct_events(
        lines, sorted({*classes, "ApplicationStart"}), "ingest_ts", *LABEL_FIELDS
    )
    chunking = plan_log_chunks(lines)
    enriched_events = enrich_events(events, configs, chunking, form).filter(
        f"event_class IN ({literals(classes)})"
    )
    documents = with_documents(
        enriched_events, prefilter_lines(lines, classes), chunking, form, lines.count()
    )
    return documents.selectExpr(*DOCUMENT_COLUMNS)


def event_bulk_lines(documents: DataFrame) -> DataFrame:
    """Add ``action_line``. It has no metadata because the request URL sets the document type for all events."""
    return documents.selectExpr("*", f"{build_index_action()} AS action_line")
