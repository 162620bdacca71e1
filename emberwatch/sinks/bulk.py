"""Build and send bulk requests, delivering each document once.

A request can be arbitrarily large, so its body is stored as a sequence of *pieces*: rows of bounded
size that share a ``request_id`` and are ordered by ``piece_no``. Most requests have a single piece.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.quoting import literal
from emberwatch.operators.documents import build_index_action
from emberwatch.plans import sizes
from emberwatch.plans.joins import merge_join
from emberwatch.sinks.index import is_retryable_expr
from emberwatch.sinks.senders import Sender

DEFAULT_REQUEST_SIZE = 1000
_REQUESTS_PER_BUCKET = 5

# The low 33 bits of these ids hold the row index within the partition.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33}"

# Whether a journal entry failed or has a retryable item.
NEEDS_RETRY = (
    f"(failed OR exists(item_statuses, status -> {is_retryable_expr('status')}))"
)


class DeliveryError(RuntimeError):
    """Raised when requests get no response or are rejected. Rerunning sends the undelivered documents."""


@dataclass(frozen=True)
class BulkLayout:
    """The columns that identify a document, assign it to a request and order it within that request.

    Each request is built by one task. For requests too large for that, ``stretch`` names a column that is
    non-decreasing in ``order``, and each of its values is built separately. If documents are already grouped
    by request, ``place`` names the column with their zero-based position, and the shuffle and sort are skipped.
    """

    identity: Sequence[str]
    request: Sequence[str]
    order: Sequence[str]
    stretch: str | None = None
    place: str | None = None


def bulk_requests(documents: DataFrame, layout: BulkLayout, run: str = "") -> DataFrame:
    """Build one row per request piece: ``request_id``, ``piece_no``, ``url``, ``request_body`` and ``items``.

    ``documents`` must have ``url``, ``action_line`` and ``document``. Its other columns are kept in
    ``items``, in body order, so that the journal records the contents of each request. The request
    id is a hash of the request columns, the URL and ``run``.
    """
    chunk_cols = [layout.stretch] if layout.stretch else []
    excluded_cols = ("url", "action_line", "document", layout.stretch, layout.place)
    metadata_cols = [name for name in documents.columns if name not in excluded_cols]
    if layout.place:
        ordered = documents.withColumnRenamed(layout.place, "_place")
    else:
        partition_cols = [*layout.request, "url", *chunk_cols]
        position_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(layout.order)}) - 1"
        ordered = documents.selectExpr(
            "*", f"{position_expr} AS _place"
        ).sortWithinPartitions(*partition_cols, *layout.order)
    line_pairs = ordered.selectExpr(
        "_place = 0 AS opens",
        f"shiftleft(bigint({layout.stretch or 0}), 32) + _place AS piece_no",
        "url",
        r"concat(action_line, '\n', document, '\n') AS request_body",
        f"struct({', '.join(metadata_cols)}) AS item",
    )
    schema = line_pairs.selectExpr(
        "piece_no", "url", "request_body", "array(IF(opens, item, NULL)) AS items"
    ).schema
    request_id_exprs = [
        *(f"items[0].{column} AS {column}" for column in layout.request),
        "url",
        f"{literal(run)} AS run",
    ]
    pieces = line_pairs.mapInArrow(
        partial(_concat_line_pairs, sizes.PIECE_BYTES), schema.toNullable()
    )
    return pieces.selectExpr(
        f"{_fingerprint_expr(request_id_exprs)} AS request_id", "*"
    )


def write_bulk(
    documents: DataFrame, layout: BulkLayout, sender: Sender, journal_partition: int = 0
) -> DataFrame:
    """Send the distinct ``documents`` not yet recorded as stored in the journal; return the new entries."""
    return send_documents(
        filter_undelivered(documents, layout, sender, journal_partition),
        layout,
        sender,
        journal_partition,
    )


def write_bulk_by_partition(
    documents: DataFrame,
    id_cols: Sequence[str],
    sender: Sender,
    journal_partition: int = 0,
    request_size: int = DEFAULT_REQUEST_SIZE,
) -> DataFrame:
    """Like ``write_bulk``, for documents that share one ``url`` and can be batched arbitrarily.

    Each task splits its own partition into requests, so batching needs no extra shuffle.
    """
    if request_size < 1:
        raise ValueError("a request must have room for a document")
    layout = BulkLayout(id_cols, ["lane", "request_no"], order=(), place="_place")
    pending = filter_undelivered(documents, layout, sender, journal_partition)
    indexed = pending.selectExpr(
        "*",
        "bigint(spark_partition_id()) AS lane",
        f"{_ROW_INDEX_IN_PARTITION} AS _row",
    )
    request_exprs = (
        f"_row div {request_size} AS request_no",
        f"_row % {request_size} AS _place",
    )
    return send_documents(
        indexed.selectExpr("* EXCEPT (_row)", *request_exprs),
        layout,
        sender,
        journal_partition,
    )


def filter_undelivered(
    documents: DataFrame, layout: BulkLayout, sender: Sender, journal_partition: int = 0
) -> DataFrame:
    """Return the ``documents`` (or their metadata rows) that the journal does not record as stored at their ``url``.

    The check is per document, so it stays correct when later input shifts request boundaries. Ids increase
    over time, so only entries whose id range overlaps that of ``documents`` are read.
    """
    if not sender.has_sent(journal_partition):
        return documents
    min_id, max_id = documents.agg(
        F.min(layout.identity[0]), F.max(layout.identity[0])
    ).first()
    stored = sender.stored_items(
        journal_partition,
        (F.col("first_key") <= F.lit(max_id)) & (F.col("last_key") >= F.lit(min_id)),
    )
    join_keys = [*layout.identity, "url"]
    return merge_join(
        documents, stored.select(*join_keys), join_keys, "left_anti"
    ).select(*documents.columns)


def send_documents(
    documents: DataFrame, layout: BulkLayout, sender: Sender, journal_partition: int = 0
) -> DataFrame:
    """Send all ``documents`` and return their journal entries."""
    if sender.may_repeat:
        documents = _with_document_ids(documents, layout.identity)
    keys = f"items.{layout.identity[0]}"
    requests = bulk_requests(documents, layout, str(sender.journal.version()))
    with_key_range = requests.selectExpr(
        "*", f"array_min({keys}) AS first_key", f"array_max({keys}) AS last_key"
    )
    return sender.send(with_key_range, journal_partition)


def pack_requests(
    documents: DataFrame,
    id_cols: Sequence[str],
    max_documents: int,
    request_size: int = DEFAULT_REQUEST_SIZE,
) -> tuple[DataFrame, BulkLayout]:
    """Assign documents to requests, assuming that any with the same ``url`` can be batched together.

    ``max_documents`` is an upper bound on the total document count. Documents are hashed evenly into
    buckets of a few requests each, and each bucket is split into requests.
    """
    if request_size < 1:
        raise ValueError("a request must have room for a document")
    keys = ", ".join(id_cols)
    bucket_expr = f"pmod(xxhash64({keys}), {max_documents // (_REQUESTS_PER_BUCKET * request_size) + 1})"
    position_expr = f"row_number() OVER (PARTITION BY lane, url ORDER BY {keys}) - 1"
    packed = documents.selectExpr("*", f"{bucket_expr} AS lane").selectExpr(
        "*", f"({position_expr}) div {request_size} AS request_no"
    )
    return packed, BulkLayout(id_cols, ["lane", "request_no"], id_cols)


def require_delivered(entries: DataFrame) -> None:
    """Raise ``DeliveryError`` if any of these journal entries failed or has a retryable item.

    Permanently rejected documents do not raise an error. Their status is recorded in the journal.
    """
    retryable = entries.filter(NEEDS_RETRY).select("request_id")
    if retryable.count():
        count = retryable.distinct().count()
        raise DeliveryError(
            f"{count} bulk requests were not fully delivered; see the sender's journal"
        )


def _with_document_ids(documents: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Fill in missing action ids with a hash of ``id_cols``, so that resending is idempotent."""
    action = build_index_action(
        _type="_given._type", _id=f"coalesce(_given._id, {_fingerprint_expr(id_cols)})"
    )
    parsed = documents.selectExpr(
        "*", "from_json(action_line, 'index MAP<STRING, STRING>').index AS _given"
    )
    return parsed.selectExpr(
        "* EXCEPT (action_line, _given)", f"{action} AS action_line"
    )


def _fingerprint_expr(columns: Sequence[str]) -> str:
    return f"sha2(to_json(struct({', '.join(columns)}), map('timeZone', 'UTC')), 224)"


def _concat_line_pairs(
    piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate line pairs into pieces, splitting at request and batch boundaries or after about ``piece_bytes``."""
    for batch in batches:
        size_buckets = (
            np.cumsum(pc.binary_length(batch["request_body"]).to_numpy()) // piece_bytes
        )
        starts = np.flatnonzero(
            batch["opens"].to_numpy(zero_copy_only=False)
            | (np.diff(size_buckets, prepend=-1) > 0)
        )
        offsets = np.append(starts, len(batch)).astype(np.int32)
        bodies = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["request_body"]), ""
        )
        pieces = (
            batch.select(["piece_no", "url"])
            .take(starts)
            .append_column("request_body", bodies)
        )
        yield pieces.append_column(
            "items", pa.ListArray.from_arrays(offsets, batch["item"])
        )
