"""Per-key running totals, ranks and trailing aggregates, without sorting a whole key in one task.

``Window.partitionBy(key)`` sends all rows of a key to one task. Here, windows run within each chunk
of a key, and a second window over one summary row per chunk carries state across chunks. Keys must
not be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from emberwatch.functions.times import HOUR_MS
from emberwatch.plans.chunks import NO_CHUNKING, Chunking, sample_chunks_with_count
from emberwatch.plans.grouping import aggregate, spread
from emberwatch.plans.joins import merge_join

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a key's ordered rows, defined by three SQL templates.

    ``summary`` aggregates one chunk. ``carry`` combines the column ``{summary}`` of other chunks
    over the window ``{chunks}``. ``result`` combines ``{carry}``, which may be null, with the window
    ``{rows}`` inside the chunk.
    """

    summary: str
    carry: str
    result: str


def running_sum(value: str, before: bool = False) -> WindowAggregate:
    """Build a running sum, excluding the current row if ``before`` is set. An empty frame yields 0."""
    return WindowAggregate(
        f"sum({value})",
        f"sum({{summary}}) OVER ({{chunks}} {_PRECEDING_FRAME})",
        f"coalesce({{carry}}, 0) + coalesce(sum({value}) OVER ({{rows}} {_PRECEDING_FRAME if before else _CUMULATIVE_FRAME}), 0)",
    )


def sum_over_key(value: str) -> WindowAggregate:
    """Build an aggregate for the sum over all rows of the key."""
    return WindowAggregate(
        f"sum({value})",
        f"sum({{summary}}) OVER ({{chunks}} {_UNBOUNDED_FRAME})",
        f"coalesce({{carry}}, sum({value}) OVER ({{rows}} {_UNBOUNDED_FRAME}))",
    )


def min_over_key(value: str) -> WindowAggregate:
    """Build an aggregate for the minimum over all rows of the key."""
    return WindowAggregate(
        f"min({value})",
        f"min({{summary}}) OVER ({{chunks}} {_UNBOUNDED_FRAME})",
        f"coalesce({{carry}}, min({value}) OVER ({{rows}} {_UNBOUNDED_FRAME}))",
    )


def max_before(value: str) -> WindowAggregate:
    """Build a running maximum that excludes the current row."""
    return WindowAggregate(
        f"max({value})",
        f"max({{summary}}) OVER ({{chunks}} {_PRECEDING_FRAME})",
        f"greatest({{carry}}, max({value}) OVER ({{rows}} {_PRECEDING_FRAME}))",
    )


def last_non_null(value: str, before: bool = False) -> WindowAggregate:
    """Build a forward fill of the last non-null value, excluding the current row if ``before`` is set."""
    return WindowAggregate(
        f"max_by({value}, {{order}}) FILTER (WHERE {value} IS NOT NULL)",
        f"last({{summary}}, true) OVER ({{chunks}} {_PRECEDING_FRAME})",
        f"coalesce(last({value}, true) OVER ({{rows}} {_PRECEDING_FRAME if before else _CUMULATIVE_FRAME}), {{carry}})",
    )


def decayed_sum(value: str, timestamp_ms: str, lifetime_ms: int) -> WindowAggregate:
    """Build an exponentially decayed running sum, weighting each value by ``exp(-age / lifetime_ms)``.

    Requires ``hourly(timestamp_ms)`` chunking and a lifetime of at least ten seconds: values are
    scaled to the start of their hour to avoid overflow. Hours more than a hundred lifetimes old have
    a weight below 1e-43 and are skipped.
    """
    scale_factor = f"exp(({timestamp_ms} - _chunk * {HOUR_MS}) / {lifetime_ms})"
    lookback_hours = 100 * lifetime_ms // HOUR_MS + 1
    preceding_summaries = (
        "collect_list(struct(_chunk AS hour, {summary} AS total))"
        f" OVER ({{chunks}} RANGE BETWEEN {lookback_hours} PRECEDING AND 1 PRECEDING)"
    )
    decayed_total = f"coalesce(past.total, 0) * exp((past.hour - _chunk) * {HOUR_MS} / {lifetime_ms})"
    return WindowAggregate(
        f"sum({value} * {scale_factor})",
        f"aggregate({preceding_summaries}, 0D, (so_far, past) -> so_far + {decayed_total})",
        f"({{carry}} + coalesce(sum({value} * {scale_factor}) OVER ({{rows}} {_CUMULATIVE_FRAME}), 0)) / {scale_factor}",
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    chunks: Chunking,
    order: Sequence[str],
    row_count: int = 0,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed per key in ``order``. An approximate ``row_count`` keeps tasks small."""
    key_list = ", ".join(keys)
    order_list = ", ".join(order)
    clauses = {
        "order": order_list if len(order) == 1 else f"struct({order_list})",
        "chunks": f"PARTITION BY {key_list} ORDER BY _chunk",
        "rows": f"PARTITION BY {key_list}, _chunk ORDER BY {order_list}",
    }
    summary_exprs = []
    carry_exprs = []
    result_exprs = []
    for name, agg in aggregates.items():
        placeholders = {
            **clauses,
            "summary": f"_summary_{name}",
            "carry": "NULL" if chunks is NO_CHUNKING else f"_carry_{name}",
        }
        summary_exprs.append(f"{agg.summary.format(**placeholders)} AS _summary_{name}")
        carry_exprs.append(f"{agg.carry.format(**placeholders)} AS _carry_{name}")
        result_exprs.append(f"{agg.result.format(**placeholders)} AS {name}")

    chunked = chunks(rows)
    if chunks is NO_CHUNKING:
        chunked = spread(chunked, keys, row_count)
    else:
        chunk_keys = [*keys, "_chunk"]
        carry_df = aggregate(chunked, chunk_keys, *summary_exprs).selectExpr(
            *chunk_keys, *carry_exprs
        )
        # The window already needs the rows sorted by chunk, so a sort-merge join adds no shuffle for them.
        chunked = merge_join(
            spread(chunked, chunk_keys, row_count), carry_df, chunk_keys
        )
    return chunked.selectExpr(*rows.columns, *result_exprs)


def with_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    chunks: Chunking,
    order: Sequence[str],
    frame_size: int,
    **aggregates: str,
) -> DataFrame:
    """Add one column per aggregate, computed per key over up to ``frame_size`` immediately preceding rows."""
    chunked = chunks(rows).selectExpr("*", "false AS _borrowed")
    if chunks is not NO_CHUNKING:
        chunked = chunked.unionByName(
            _get_overlap_rows(chunked, keys, order, frame_size, rows.columns)
        )
    window = f"OVER (PARTITION BY {', '.join(keys)}, _chunk ORDER BY {', '.join(order)} {_trailing_frame(frame_size)})"
    aggregated = chunked.selectExpr(
        "*", *(f"{agg} {window} AS {name}" for name, agg in aggregates.items())
    )
    return aggregated.filter("NOT _borrowed").drop("_chunk", "_borrowed")


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    deduplicate: bool = False,
) -> DataFrame:
    """Add a zero-based row number per key as ``output_col``. This function allows null keys.

    If ``deduplicate`` is set, duplicate rows are dropped, reusing the same shuffle when no key is large.
    """
    chunks, row_count = sample_chunks_with_count(rows, keys, order)
    return with_chunked_row_number(
        rows, keys, chunks, order, row_count, output_col, deduplicate
    )


def with_chunked_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    chunks: Chunking,
    order: Sequence[str],
    row_count: int,
    output_col: str,
    deduplicate: bool = False,
) -> DataFrame:
    """Add row numbers like ``with_row_number``, using a precomputed ``sample_chunks_with_count`` result.

    Only ``NO_CHUNKING`` keeps each key in a single task.
    """
    if chunks is NO_CHUNKING:
        partitioned = spread(
            rows.repartition(*keys) if deduplicate else rows, keys, row_count
        )
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
        return (partitioned.distinct() if deduplicate else partitioned).selectExpr(
            "*", f"{row_number_expr} - 1L AS {output_col}"
        )
    if deduplicate:
        rows = spread(rows, [*keys, *order], row_count).distinct()
    keyed = rows.selectExpr("*", f"struct({', '.join(keys)}) AS _key")
    return with_running_aggregates(
        keyed,
        ["_key"],
        chunks,
        order,
        row_count,
        **{output_col: running_sum("1", before=True)},
    ).drop("_key")


def _trailing_frame(frame_size: int) -> str:
    return f"ROWS BETWEEN {frame_size} PRECEDING AND 1 PRECEDING"


def _get_overlap_rows(
    chunked: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    frame_size: int,
    columns: Sequence[str],
) -> DataFrame:
    """Return copies of the ``frame_size`` rows preceding each chunk, assigned to that chunk."""
    key_list = ", ".join(keys)
    descending_order = ", ".join(f"{column} DESC" for column in order)
    last_rows = chunked.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {key_list}, _chunk ORDER BY {descending_order}) AS _from_end",
    ).filter(f"_from_end <= {frame_size}")
    sortable_row = f"struct({', '.join(order)}, struct({', '.join(columns)}) AS _row)"
    tails = aggregate(
        last_rows, [*keys, "_chunk"], f"collect_list({sortable_row}) AS _tail"
    )
    # Every chunk has at least one row, so looking back frame_size chunks is always enough.
    preceding_rows = f"flatten(collect_list(_tail) OVER (PARTITION BY {key_list} ORDER BY _chunk {_trailing_frame(frame_size)}))"
    return tails.selectExpr(
        "_chunk",
        f"slice(sort_array({preceding_rows}, false), 1, {frame_size}) AS _latest",
    ).selectExpr("inline(_latest._row)", "_chunk", "true AS _borrowed")
