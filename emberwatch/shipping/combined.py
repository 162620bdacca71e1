"""Load events and metrics together, keyed by origin so that reloads are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.functions.quoting import literal
from emberwatch.functions.times import utc_day
from emberwatch.operators.documents import CURRENT, EVENT_DOC_TYPE, build_index_action
from emberwatch.operators.event_documents import event_documents, strip_properties
from emberwatch.operators.events import (
    EVENT_MS,
    SCHEDULER_CLASSES,
    parse_distinct_events,
)
from emberwatch.operators.metric_documents import (
    enrich_readings,
    metric_documents,
    metric_payload_expr,
    get_payload_field_exprs,
)
from emberwatch.plans.grouping import aggregate, spread
from emberwatch.sinks.bulk import DEFAULT_REQUEST_SIZE, write_bulk_by_partition
from emberwatch.sinks.index import DEFAULT_TARGET, IndexTarget
from emberwatch.sinks.senders import Sender
from emberwatch.sinks.tables import Table

_EVENT_ORIGIN = "concat('event:', log_id, ':', seq) AS origin"
_METRIC_ORIGIN = "concat('metric:', reading_id) AS origin"


def ship_current_format(
    lines: DataFrame,
    configs: DataFrame,
    readings: DataFrame,
    sender: Sender,
    target: IndexTarget = DEFAULT_TARGET,
    request_size: int = DEFAULT_REQUEST_SIZE,
) -> DataFrame:
    """Deliver events and readings to a current-format index and return the journal entries.

    Each action has an id derived from the document's origin, so resending a document (for example,
    after an executor is lost mid-request) is idempotent.
    """
    sender.require_index(target, CURRENT)
    events = event_documents(lines, configs, form=CURRENT).selectExpr(
        _EVENT_ORIGIN,
        "event_key AS payload_key",
        "event_ts AS ts",
        "application_id",
        "document",
    )
    max_cases = " ".join(
        f"WHEN '{kind}' THEN {get_payload_field_exprs(kind, CURRENT)['max']}"
        for kind in ("histogram", "timer")
    )
    metrics = metric_documents(
        spread(readings, ["reading_id"], readings.count()), form=CURRENT
    ).selectExpr(
        _METRIC_ORIGIN,
        "metric_key AS payload_key",
        "ts",
        "application_id",
        "document",
        f"CASE kind {max_cases} END AS payload_max",
    )
    documents = events.unionByName(metrics, allowMissingColumns=True).selectExpr(
        "*",
        "origin AS doc_id",
        f"{literal(target.bulk_url())} AS url",
        f"{build_index_action(_id='origin')} AS action_line",
    )
    return write_bulk_by_partition(
        documents, ["doc_id"], sender, request_size=request_size
    )


def upsert_documents(lines: DataFrame, readings: DataFrame, path: str) -> DataFrame:
    """Upsert one batch into the document store at ``path`` and return the whole store.

    The store is partitioned by day, and only partitions present in the batch are rewritten.
    Existing documents are replaced, so batches may overlap or be replayed.
    Documents are written by the same tasks that deduplicate them, so their text is shuffled once.
    """
    events = strip_properties(
        parse_distinct_events(
            lines, SCHEDULER_CLASSES, "own_ms", "ingest_ts", "line_text"
        )
    ).selectExpr(
        _EVENT_ORIGIN,
        f"timestamp_millis({EVENT_MS}) AS ts",
        f"'{EVENT_DOC_TYPE}' AS doc_type",
        "log_id AS source",
        "payload",
    )
    metrics = enrich_readings(
        spread(readings, ["reading_id"], readings.count()).distinct()
    ).selectExpr(
        _METRIC_ORIGIN,
        "ts",
        "metric_key AS doc_type",
        "metric_name AS source",
        f"{metric_payload_expr(CURRENT)} AS payload",
    )
    store = Table(lines.sparkSession, path, ["doc_day"], bulky=True)
    store.merge(
        events.union(metrics).selectExpr(
            "*", f"{utc_day('unix_millis(ts)')} AS doc_day"
        ),
        ["origin"],
    )
    return store.read()


def summarise_store(store: DataFrame) -> DataFrame:
    """Return the document count and timestamp range per day and document type."""
    return aggregate(
        store,
        ["doc_day", "doc_type"],
        "count(*) AS documents",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )
