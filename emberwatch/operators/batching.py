"""Split each application's events into bulk batches.

Each batch boundary depends on the previous one, but no single task has to read an entire large log.
A batch carried over into a chunk ends within that chunk's first ``max_events`` rows, which bounds the
number of possible start offsets and allows three passes:

1. Compute each chunk's end state for every possible start offset, in parallel.
2. Scan these summaries sequentially to resolve each chunk's actual start offset.
3. Assign batch numbers within each chunk from that offset, in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from emberwatch.plans.chunks import NO_CHUNKING, Chunking
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import merge_join

# Arrival time substituted for ApplicationEnd events. It exceeds every deadline, so it closes the batch.
_SENTINEL_ARRIVAL_MS = 2**62

_CHUNK_SUMMARY_SCHEMA = "log_id STRING, chunk BIGINT, head ARRAY<BIGINT>, closed ARRAY<BIGINT>, held ARRAY<BIGINT>, opened ARRAY<BIGINT>"
_CHUNK_OFFSET_SCHEMA = (
    "log_id STRING, chunk BIGINT, first_batch BIGINT, inherited BIGINT"
)
_BATCH_ASSIGNMENT_SCHEMA = "log_id STRING, seq ARRAY<BIGINT>, arrival_ms ARRAY<BIGINT>, ends ARRAY<BOOLEAN>, batch_no ARRAY<BIGINT>"


@dataclass(frozen=True)
class FlushPolicy:
    """Size and time limits for a batch. An ``ApplicationEnd`` event always closes its batch.

    A batch closes once it has ``max_events`` events, or after an event that arrives more than
    ``deadline_ms`` later than its first event.
    """

    max_events: int = 1002
    deadline_ms: int = 30_000

    def __post_init__(self) -> None:
        if self.max_events < 1 or self.deadline_ms < 0:
            raise ValueError(
                "a batch needs room for an event and a deadline that is not negative"
            )


DEFAULT_FLUSH_POLICY = FlushPolicy()


def assign_bulk_batches(
    events: DataFrame, chunking: Chunking, rule: FlushPolicy = DEFAULT_FLUSH_POLICY
) -> DataFrame:
    """Assign zero-based batch numbers to each log's events in ``seq`` order.

    ``events`` must have ``log_id``, ``seq``, ``event_class`` and ``ingest_ts``, and may contain duplicates.
    The result has one row per event: ``log_id``, ``seq``, ``arrival_ms``, ``ends`` and ``batch_no``.
    """
    event_struct = "struct(seq, unix_millis(ingest_ts) AS arrival_ms, event_class = 'ApplicationEnd' AS ends)"
    chunks = aggregate(
        chunking(events),
        ["log_id", "_chunk AS chunk"],
        f"sort_array(collect_set({event_struct})) AS events",
    ).selectExpr("log_id", "chunk", "events.seq", "events.arrival_ms", "events.ends")
    if chunking is NO_CHUNKING:
        with_offsets = chunks.selectExpr("*", "0L AS first_batch", "0L AS inherited")
    else:
        offsets = (
            chunks.mapInPandas(partial(_summarise_chunks, rule), _CHUNK_SUMMARY_SCHEMA)
            .repartition("log_id")
            .sortWithinPartitions("log_id", "chunk")
            .mapInPandas(partial(_compute_chunk_offsets, rule), _CHUNK_OFFSET_SCHEMA)
        )
        with_offsets = merge_join(chunks, offsets, ["log_id", "chunk"], "left")
    return with_offsets.mapInPandas(
        partial(_assign_batch_numbers, rule), _BATCH_ASSIGNMENT_SCHEMA
    ).selectExpr("log_id", "inline(arrays_zip(seq, arrival_ms, ends, batch_no))")


def summarise_batches(
    batched_events: DataFrame,
    rule: FlushPolicy = DEFAULT_FLUSH_POLICY,
    *extra_aggs: str,
) -> DataFrame:
    """Return one row per batch with its bounds, size, ``extra_aggs``, flush reason and wait time."""
    batches = aggregate(
        batched_events,
        ["log_id", "batch_no"],
        "min(seq) AS first_seq",
        "max(seq) AS last_seq",
        "count(*) AS events",
        "timestamp_millis(min_by(arrival_ms, seq)) AS opened_ts",
        "max_by(arrival_ms, seq) - min_by(arrival_ms, seq) AS waited",
        "bool_or(ends) AS ended",
        *extra_aggs,
    )
    reason = f"""CASE WHEN events = {rule.max_events} THEN 'count' WHEN waited > {rule.deadline_ms} THEN 'deadline'
                      WHEN ended THEN 'end' ELSE 'open' END"""
    return batches.selectExpr(
        "* EXCEPT (waited, ended)",
        f"{reason} AS closed_by",
        "IF(closed_by = 'open', NULL, waited) AS wait_ms",
    )


def _find_batch_ends(
    arrival_ms: np.ndarray, is_app_end: np.ndarray, rule: FlushPolicy
) -> np.ndarray:
    """Return the inclusive end index of a batch starting at each event, or the array length if it stays open.

    Arrival times may be out of order, so the search uses binary lifting over a sparse table of range maxima.
    """
    num_events = len(arrival_ms)
    levels = min(num_events, rule.max_events).bit_length()
    range_max = [
        np.append(
            np.where(is_app_end, _SENTINEL_ARRIVAL_MS, arrival_ms),
            np.full(2**levels, _SENTINEL_ARRIVAL_MS),
        )
    ]
    for level in range(levels - 1):
        range_max.append(
            np.maximum(range_max[-1][: -(2**level)], range_max[-1][2**level :])
        )
    batch_starts = np.arange(num_events)
    deadlines = arrival_ms + rule.deadline_ms
    batch_ends = batch_starts.copy()
    for level in reversed(range(levels)):
        batch_ends += (range_max[level][batch_ends] <= deadlines) * 2**level
    return np.minimum(batch_ends, batch_starts + rule.max_events - 1)


def _summarise_chunks(
    rule: FlushPolicy, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Compute each chunk's closed batch count and trailing open batch for every possible start offset."""
    for chunks in batches:
        summaries = []
        for log_id, chunk_id, arrival_ms, is_app_end in zip(
            chunks.log_id, chunks.chunk, chunks.arrival_ms, chunks.ends, strict=True
        ):
            num_events = len(arrival_ms)
            batch_ends = np.append(
                _find_batch_ends(arrival_ms, is_app_end, rule), num_events
            )
            closed_counts = (batch_ends < num_events).astype(np.int64)
            last_starts = np.where(
                batch_ends < num_events, batch_ends + 1, np.arange(num_events + 1)
            )
            while closed_counts[last_starts].any():
                closed_counts = closed_counts + closed_counts[last_starts]
                last_starts = last_starts[last_starts]
            num_offsets = rule.max_events + 1
            open_starts = last_starts[:num_offsets]
            head = np.where(is_app_end, _SENTINEL_ARRIVAL_MS, arrival_ms)[
                : rule.max_events
            ]
            summaries.append(
                (
                    log_id,
                    chunk_id,
                    head,
                    closed_counts[:num_offsets],
                    num_events - open_starts,
                    np.append(arrival_ms, 0)[open_starts],
                )
            )
        yield pd.DataFrame(
            summaries, columns=["log_id", "chunk", "head", "closed", "held", "opened"]
        )


def _compute_chunk_offsets(
    rule: FlushPolicy, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Scan chunks in order for each one's first batch number and how many of its events join a carried-over batch."""
    log_id = None
    for summaries in batches:
        offsets = []
        for summary in summaries.itertuples(index=False):
            if summary.log_id != log_id:
                log_id = summary.log_id
                batch_no = 0
                pending_count = 0
                opened_ms = 0
            start_offset, closes_batch = 0, False
            if pending_count:
                candidate_arrivals = summary.head[: rule.max_events - pending_count]
                past_deadline = candidate_arrivals > opened_ms + rule.deadline_ms
                start_offset = (
                    int(past_deadline.argmax()) + 1
                    if past_deadline.any()
                    else len(candidate_arrivals)
                )
                closes_batch = (
                    bool(past_deadline.any())
                    or pending_count + start_offset == rule.max_events
                )
            offsets.append((log_id, summary.chunk, batch_no, start_offset))
            if pending_count and not closes_batch:
                pending_count += start_offset
            else:
                batch_no += closes_batch + int(summary.closed[start_offset])
                pending_count = int(summary.held[start_offset])
                opened_ms = int(summary.opened[start_offset])
        yield pd.DataFrame(
            offsets, columns=["log_id", "chunk", "first_batch", "inherited"]
        )


def _assign_batch_numbers(
    rule: FlushPolicy, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Assign a batch number to every event in each chunk."""
    for chunks in batches:
        batch_numbers = []
        for chunk in chunks.itertuples(index=False):
            batch_ends = _find_batch_ends(chunk.arrival_ms, chunk.ends, rule)
            boundary_flags = np.zeros(len(batch_ends), dtype=np.int64)
            batch_start = chunk.inherited
            while batch_start < len(batch_ends):
                boundary_flags[batch_start] = batch_start > 0
                batch_start = batch_ends[batch_start] + 1
            batch_numbers.append(chunk.first_batch + boundary_flags.cumsum())
        yield chunks[["log_id", "seq", "arrival_ms", "ends"]].assign(
            batch_no=pd.Series(batch_numbers, dtype=object)
        )
