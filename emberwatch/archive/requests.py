"""Unpack recorded bulk requests, audit their delivery and replay failed documents.

Only newline-terminated lines are parsed. Consecutive lines form action/document pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.functions.json_text import string_value, with_json_object
from emberwatch.functions.times import utc_day
from emberwatch.operators.documents import (
    LEGACY_FORMAT,
    DocumentFormat,
    build_index_action,
)
from emberwatch.plans.grouping import aggregate, shared
from emberwatch.plans.joins import lookup_join, merge_join
from emberwatch.plans.sizes import CHUNK_ROWS
from emberwatch.session import truncate_lineage
from emberwatch.sinks.bulk import BulkLayout, require_delivered, write_bulk
from emberwatch.sinks.index import is_stored_expr, is_retryable_expr
from emberwatch.sinks.senders import Sender
from emberwatch.sinks.tables import Table

# URL format: http://<host>:<port>/<index>/<type>/_bulk. The type may be empty or omitted.
_URL_INDEX = "split_part(url, '/', 4)"
_URL_TYPE = (
    "IF(split_part(url, '/', 6) = '', NULL, nullif(split_part(url, '/', 5), ''))"
)
_INDEX_URL = "substring_index(url, '/', 4) || '/' AS index_url"

_PAIR_COUNT = r"int((octet_length(request_body) - octet_length(replace(request_body, '\n'))) div 2)"
_RESPONSE_SCHEMA = "STRUCT<items: ARRAY<STRUCT<index: STRUCT<status: INT, error: STRUCT<type: STRING>>>>>"
_RECORDED_LAYOUT = BulkLayout(
    ("source_id", "item_no"),
    request=("source_id",),
    order=("item_no",),
    stretch="stretch",
)


def unpack_bulk_requests(requests: DataFrame) -> DataFrame:
    """Return one row per document in each distinct request, with its index, type and application ID."""
    pairs = _with_doc_type(
        _explode_pairs(
            _split_bodies(requests.selectExpr("request_id", "url", "request_body"))
        )
    )
    return with_json_object(
        pairs, "document", "STRUCT<applicationId: VARIANT>", "envelope"
    ).selectExpr(
        "request_id",
        "item_no",
        f"{_URL_INDEX} AS index_name",
        f"coalesce(action_type, {_URL_TYPE}) AS doc_type",
        f"{string_value('envelope.applicationId')} AS application_id",
        "document",
    )


def unpaired_lines(requests: DataFrame) -> DataFrame:
    """Return the lines that unpacking skips: unpaired (``leftover``) or unterminated (``cut_off``)."""
    unpaired_sql = """stack(2, 'leftover', size(lines) - 2, IF(size(lines) % 2 = 0, get(lines, size(lines) - 2), NULL),
                        'cut_off', size(lines) - 1, nullif(element_at(lines, -1), ''))"""
    return (
        requests.selectExpr("request_id", "url", r"split(request_body, '\n') AS lines")
        .selectExpr(
            "request_id", "url", f"{unpaired_sql} AS (reason, line_no, line_text)"
        )
        .filter("line_text IS NOT NULL")
        .distinct()
    )


def write_unpacked_requests(requests: DataFrame, output: str) -> DataFrame:
    """Unpack requests into the ``documents`` and ``unpaired_lines`` tables under ``output``, and return ``documents``."""
    Table(requests.sparkSession, f"{output}/unpaired_lines").replace(
        unpaired_lines(requests)
    )
    return Table(requests.sparkSession, f"{output}/documents").replace(
        unpack_bulk_requests(requests)
    )


def bulk_delivery_audit(requests: DataFrame) -> DataFrame:
    """Count document delivery outcomes per index and day.

    A non-200 response marks all documents in the request as *refused*. With HTTP 200, each document is
    *stored* or *rejected* according to its item status. Without a parseable response it is *unconfirmed*.
    """
    request_statuses = _with_item_responses(requests).selectExpr(
        "request_id",
        f"{_URL_INDEX} AS index_name",
        f"{utc_day('unix_millis(sent_ts)')} AS sent_day",
        "http_status",
        f"{_PAIR_COUNT} AS documents",
        "array_compact(slice(coalesce(answers.status, array()), 1, documents)) AS statuses",
    )
    # Deduplicate only after reducing each request to a few counts, to keep the shuffle small.
    outcome_counts = request_statuses.selectExpr(
        "* EXCEPT (statuses)",
        f"size(filter(statuses, status -> {is_stored_expr('status')})) AS stored",
        "size(statuses) - stored AS rejected",
        "IF(http_status != 200, documents, 0) AS refused",
    ).distinct()
    return aggregate(
        outcome_counts,
        ["index_name", "sent_day"],
        "count(*) AS requests",
        "count_if(http_status IS DISTINCT FROM 200) AS failed_requests",
        *(
            f"sum({name}) AS {name}"
            for name in ("documents", "stored", "rejected", "refused")
        ),
        "sum(documents - stored - rejected - refused) AS unconfirmed",
    )


def find_failed_documents(requests: DataFrame) -> DataFrame:
    """Return documents not confirmed as stored, each with a ``disposition`` of ``retry`` or ``dead``."""
    with_responses = _with_item_responses(_split_bodies(requests.drop("sent_ts")))
    pairs = _explode_pairs(
        shared(with_responses.drop("response_json")), "get(answers, i) AS answer"
    ).selectExpr(
        "request_id",
        "item_no",
        "IF(http_status = 200, answer.status, http_status) AS status",
        f"IF({is_retryable_expr('status')}, 'retry', 'dead') AS disposition",
        "IF(status IS NULL, NULL, answer.error.type) AS error_type",
        "action_line",
        "document",
        "url",
    )
    return pairs.filter(f"{is_stored_expr('status')} IS NOT TRUE")


def replay_failed_documents(
    requests: DataFrame,
    output: str,
    sender: Sender,
    doc_format: DocumentFormat = LEGACY_FORMAT,
) -> DataFrame:
    """Resend retryable documents, merge the rest into the dead-letter table ``<output>/dead``, and return both.

    Target indexes are set up for ``doc_format`` first. Nothing is sent unless all of them are ready.
    """
    failed = truncate_lineage(find_failed_documents(requests))
    Table(requests.sparkSession, f"{output}/dead").merge(
        failed.filter("disposition = 'dead'"), ["request_id", "item_no"]
    )
    retryable = failed.filter("disposition = 'retry'").selectExpr("*", "0L AS piece_no")
    sender.require_indexes(retryable.selectExpr(_INDEX_URL).distinct(), doc_format)
    require_delivered(_resend_pairs(retryable, sender))
    return failed.drop("url")


def post_bulk_requests(
    requests: DataFrame,
    output: str,
    sender: Sender,
    doc_format: DocumentFormat = LEGACY_FORMAT,
) -> DataFrame:
    """Post prepared or recorded bulk bodies to their URLs and return a per-request delivery report.

    Each index is set up for ``doc_format`` first, with the result reported in ``setup``. Indexes that
    fail setup are skipped. The report splits each request's ``documents`` count into ``stored`` (by
    this or an earlier run), ``rejected`` (permanently) and ``outstanding``.
    Lines that do not form a complete pair are written to the table ``<output>/unpaired_lines``.
    """
    chunks = _as_single_chunks(requests).selectExpr(
        "request_id", "piece_no", "url", "request_body", _INDEX_URL
    )
    Table(requests.sparkSession, f"{output}/unpaired_lines").replace(
        unpaired_lines(chunks)
    )
    setup_results = sender.set_up(
        chunks.select("index_url").distinct(), doc_format
    ).selectExpr("index_url", "outcome AS setup")
    # Broadcast the setup results: there are few indexes, while requests only look small because they compress well.
    setup_results = setup_results.hint("broadcast")
    ready_chunks = lookup_join(
        chunks, setup_results.filter("setup != 'failed'"), ["index_url"], "left_semi"
    )
    journal_entries = _resend_pairs(_explode_pairs(_split_bodies(ready_chunks)), sender)

    def count_items_sql(condition: str) -> str:
        return f"sum(size(filter(item_statuses, status -> {condition})))"

    delivery_stats = aggregate(
        journal_entries,
        ["items[0].source_id AS request_id"],
        "max(http_status) AS http_status",
        "max(attempts) AS attempts",
        f"{count_items_sql(is_retryable_expr('status'))} AS unanswered",
        f"{count_items_sql(is_stored_expr('status') + ' IS NOT TRUE')} AS missing",
    )
    pair_counts = chunks.selectExpr(
        "* EXCEPT (request_body)", f"{_PAIR_COUNT} AS pairs"
    ).distinct()
    doc_counts = aggregate(
        pair_counts, ["request_id", "url", "index_url"], "sum(pairs) AS documents"
    )
    return lookup_join(
        merge_join(doc_counts, delivery_stats, ["request_id"], "left"),
        setup_results,
        ["index_url"],
    ).selectExpr(
        "request_id",
        "url",
        "setup",
        "coalesce(attempts, 0) AS attempts",
        "http_status",
        "documents",
        "IF(setup = 'failed', 0, documents - coalesce(missing, 0)) AS stored",
        "coalesce(missing - unanswered, 0) AS rejected",
        "documents - stored - rejected AS outstanding",
    )


def _resend_pairs(pairs: DataFrame, sender: Sender) -> DataFrame:
    """Send pairs idempotently, deriving any missing document ID from the request ID and item position."""
    position_sql = "piece_no + item_no"
    doc_id_sql = f"coalesce({string_value('action.index._id')}, concat('request:', request_id, ':', {position_sql}))"
    documents = _with_doc_type(pairs).selectExpr(
        "request_id AS source_id",
        f"{position_sql} AS item_no",
        f"({position_sql}) div {CHUNK_ROWS} AS stretch",
        "url",
        f"{build_index_action(_type='action_type', _id=doc_id_sql)} AS action_line",
        "document",
    )
    return write_bulk(documents, _RECORDED_LAYOUT, sender)


def _as_single_chunks(requests: DataFrame) -> DataFrame:
    """Add ``piece_no = 0`` if the column is missing, treating each recorded request as a single chunk."""
    return (
        requests
        if "piece_no" in requests.columns
        else requests.selectExpr("*", "0L AS piece_no")
    )


def _split_bodies(requests: DataFrame) -> DataFrame:
    """Deduplicate chunks and split each body into ``lines``. The last element is the text after the final newline."""
    deduplicated = _as_single_chunks(requests).dropDuplicates(
        ["request_id", "piece_no"]
    )
    return deduplicated.selectExpr(
        "* EXCEPT (request_body)", r"split(request_body, '\n') AS lines"
    )


def _explode_pairs(requests: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode pairs into ``item_no``, ``action_line``, ``document`` and ``extra_exprs`` (SQL over pair index ``i``)."""
    fields_sql = ", ".join(
        [
            "i AS item_no",
            "lines[2 * i] AS action_line",
            "lines[2 * i + 1] AS document",
            *extra_exprs,
        ]
    )
    positions_sql = "sequence(0, int((size(lines) - 1) div 2) - 1)"
    return requests.selectExpr(
        "*",
        f"inline(IF(size(lines) > 2, transform({positions_sql}, i -> struct({fields_sql})), NULL))",
    )


def _with_item_responses(requests: DataFrame) -> DataFrame:
    """Add ``answers``, the per-item status and error, for requests with a parseable HTTP 200 response."""
    parsed = with_json_object(
        requests,
        "IF(http_status = 200, response_json, NULL)",
        _RESPONSE_SCHEMA,
        "response",
    )
    return parsed.selectExpr("* EXCEPT (response)", "response.items.index AS answers")


def _with_doc_type(pairs: DataFrame) -> DataFrame:
    parsed = with_json_object(
        pairs,
        "action_line",
        "STRUCT<index: STRUCT<_type: VARIANT, _id: VARIANT>>",
        "action",
    )
    return parsed.selectExpr(
        "*", f"{string_value('action.index._type')} AS action_type"
    )
