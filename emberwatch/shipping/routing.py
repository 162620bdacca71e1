"""Route each application's telemetry to its configured index.

Each index is set up once, before any data is sent. If setup fails or the index rejects a document,
the affected documents are saved to the ``<output_dir>/withheld`` table and retried on the next run.
Other indexes are not blocked.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from emberwatch.operators.batching import DEFAULT_FLUSH_POLICY, FlushPolicy
from emberwatch.operators.documents import LEGACY_FORMAT, DocumentFormat
from emberwatch.operators.event_documents import with_documents
from emberwatch.operators.events import plan_log_chunks
from emberwatch.operators.metric_documents import assemble_report, enrich_readings
from emberwatch.operators.settings import resolve_application_sinks
from emberwatch.plans import sizes
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join, merge_join
from emberwatch.session import truncate_lineage
from emberwatch.shipping.events import (
    ONE_REQUEST_PER_BATCH,
    address_events,
    label_and_batch,
)
from emberwatch.shipping.metrics import ONE_REQUEST_PER_REPORT, address_reports
from emberwatch.sinks.bulk import BulkLayout, write_bulk
from emberwatch.sinks.index import index_url
from emberwatch.sinks.senders import Sender, get_journal_items
from emberwatch.sinks.tables import Table


def route_events(
    lines: DataFrame,
    configs: DataFrame,
    output_dir: str,
    sender: Sender,
    doc_format: DocumentFormat = LEGACY_FORMAT,
    flush_policy: FlushPolicy = DEFAULT_FLUSH_POLICY,
) -> DataFrame:
    """Deliver each log's events; return the setup outcome and the log, delivered and withheld counts per index.

    Settings missing from a log fall back to their defaults.
    """
    routes = configs.selectExpr("log_id", "event_host", "event_port", "event_index")
    chunks = plan_log_chunks(lines)
    metadata = label_and_batch(
        lines, configs, chunks, output_dir, doc_format, flush_policy
    )
    routed = lookup_join(metadata, routes, ["log_id"], "left").selectExpr(
        *metadata.columns,
        f"{index_url('event_host', 'event_port', 'event_index')} AS index_url",
    )

    def render(df: DataFrame) -> DataFrame:
        return address_events(
            with_documents(df, prune_lines(df), chunks, doc_format, lines.count()),
            "index_url",
            doc_format,
        )

    def prune_lines(df: DataFrame) -> DataFrame:
        log_ids = truncate_lineage(df.select("log_id").distinct())
        can_broadcast = log_ids.count() <= sizes.BROADCAST_ENTRIES
        return (
            lookup_join(lines, log_ids.hint("broadcast"), ["log_id"], "left_semi")
            if can_broadcast
            else lines
        )

    return _deliver(
        routed,
        render,
        ONE_REQUEST_PER_BATCH,
        "count(DISTINCT log_id) AS logs",
        output_dir,
        sender,
        doc_format,
    )


def route_metrics(
    readings: DataFrame,
    configs: DataFrame,
    output_dir: str,
    sender: Sender,
    doc_format: DocumentFormat = LEGACY_FORMAT,
) -> DataFrame:
    """Deliver each application's readings; return a per-index summary like that of ``route_events``.

    A metrics sink has no default host or port. Readings without a usable sink are withheld and
    reported under a null index with the outcome ``unconfigured``.
    """
    routed = lookup_join(
        enrich_readings(readings.distinct(), doc_format),
        resolve_application_sinks(configs),
        ["application_id"],
        "left",
    )

    def render(df: DataFrame) -> DataFrame:
        return address_reports(assemble_report(df), "index_url", doc_format)

    source_count_expr = "count(DISTINCT application_id) AS applications"
    return _deliver(
        routed,
        render,
        ONE_REQUEST_PER_REPORT,
        source_count_expr,
        output_dir,
        sender,
        doc_format,
    )


def _deliver(
    metadata: DataFrame,
    render: Callable[[DataFrame], DataFrame],
    layout: BulkLayout,
    source_count_expr: str,
    output_dir: str,
    sender: Sender,
    doc_format: DocumentFormat,
) -> DataFrame:
    """Send or withhold the documents in ``metadata``, plus previously withheld documents that are not in it.

    Filtering runs on the narrow metadata rows. ``render`` turns a subset of them into documents with target URLs.
    """
    id_cols = list(layout.identity)
    summary_cols = [*layout.request, "index_url"]
    columns = dict.fromkeys(
        [
            *id_cols,
            *summary_cols,
            *layout.order,
            layout.stretch,
            "url",
            "action_line",
            "document",
        ]
    )
    metadata, withheld = truncate_lineage(metadata), Table(
        metadata.sparkSession, f"{output_dir}/withheld"
    )
    input_ids = metadata.select(*id_cols)
    retry_dfs = (
        [merge_join(withheld.read(), input_ids, id_cols, "left_anti")]
        if withheld.exists()
        else []
    )

    def build_documents(filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            map(filter_fn, retry_dfs),
            render(filter_fn(metadata)).select(*columns),
        )

    all_rows = reduce(
        DataFrame.union, (df.select(*summary_cols) for df in [metadata, *retry_dfs])
    )
    totals = truncate_lineage(
        aggregate(all_rows, ["index_url"], source_count_expr, "count(*) AS documents")
    )
    outcomes = sender.set_up(totals.select("index_url").dropna(), doc_format).select(
        "index_url", "outcome"
    )
    ready_indexes = outcomes.filter("outcome != 'failed'")
    pending = build_documents(
        lambda df: lookup_join(df, ready_indexes, ["index_url"], "left_semi")
    )
    rejected_ids = get_journal_items(
        write_bulk(pending.drop("index_url"), layout, sender), stored=False
    ).select(*id_cols)

    def select_undelivered(df: DataFrame) -> DataFrame:
        return lookup_join(df, ready_indexes, ["index_url"], "left_anti").unionByName(
            df.join(rejected_ids, id_cols, "left_semi")
        )

    withheld_counts = aggregate(
        withheld.replace(build_documents(select_undelivered)),
        ["index_url"],
        "count(*) AS kept_back",
    )
    return lookup_join(
        lookup_join(totals, withheld_counts, ["index_url"], "left"),
        outcomes,
        ["index_url"],
        "left",
    ).selectExpr(
        "index_url",
        "coalesce(outcome, 'unconfigured') AS outcome",
        totals.columns[1],
        "documents - coalesce(kept_back, 0) AS delivered",
        "documents - delivered AS withheld",
    )
