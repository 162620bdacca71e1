"""Split each key's ordered rows into *chunks*: contiguous ranges small enough for one task.

A ``Chunking`` adds a numeric ``_chunk`` column that is non-decreasing in sort order. Both the rows per chunk
and the chunks per key must stay small. Fixed-width ranges only guarantee this for dense ordering columns,
such as time. Ids can have arbitrary gaps, so their chunk boundaries are sampled from the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from emberwatch.functions.times import HOUR_MS
from emberwatch.plans import sizes
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join
from emberwatch.session import truncate_lineage

Chunking = Callable[[DataFrame], DataFrame]

# Rows sampled per full chunk. Oversampling and using every nth sample as a boundary balances chunk sizes.
_SAMPLES_PER_CHUNK = 10

# The minimum sample count for splitting a key, and the chunk count it must reach before its chunks grow.
_MIN_SAMPLES = 4
_TARGET_CHUNK_COUNT = 64


def chunk_by(chunk_expr: str) -> Chunking:
    """Return a chunking that computes the chunk number from a SQL expression."""
    return lambda df: df.selectExpr("*", f"{chunk_expr} AS _chunk")


# Used when every key is small enough to fit in a single chunk.
NO_CHUNKING = chunk_by("0L")


def chunk_by_hour(ms_column: str) -> Chunking:
    """Return an hourly chunking, suitable for keys with at most one or two rows per millisecond."""
    return chunk_by(f"{ms_column} div {HOUR_MS}")


def sample_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Chunking:
    """Plan chunks of up to about ``sizes.CHUNK_ROWS`` distinct rows, or return ``NO_CHUNKING`` if no key is large.

    Boundaries are sampled by row hash, so chunks are balanced for any distribution of ``order_by`` values.
    Only the key and ordering columns are read, and only sampled rows are shuffled. The result applies to
    any DataFrame with these columns, so boundaries can be sampled from a table before it is parsed.
    """
    return sample_chunks_with_count(df, keys, order_by)[0]


def sample_chunks_with_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[Chunking, int]:
    """Return the ``sample_chunks`` result and a distinct row count estimated from the same sample."""
    row_hash = f"xxhash64({', '.join([*keys, *order_by])})"
    hash_threshold = (
        min(2**64, 2**64 * _SAMPLES_PER_CHUNK // sizes.CHUNK_ROWS) - 2**63 - 1
    )
    samples = df.selectExpr(*keys, *order_by).filter(f"{row_hash} <= {hash_threshold}")
    sample_counts = aggregate(samples, keys, f"size(collect_set({row_hash})) AS draws")
    total_samples, max_samples = sample_counts.selectExpr(
        "coalesce(sum(draws), 0)", "coalesce(max(draws), 0)"
    ).first()
    chunking = (
        NO_CHUNKING
        if max_samples < _MIN_SAMPLES
        else _chunk_by_boundaries(samples, keys, order_by)
    )
    return chunking, total_samples * max(sizes.CHUNK_ROWS // _SAMPLES_PER_CHUNK, 1)


def _chunk_by_boundaries(
    samples: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Chunking:
    sort_key = f"struct({', '.join(order_by)})"
    partition_by = f"PARTITION BY {', '.join(keys)}"
    ranked = samples.distinct().selectExpr(
        "*",
        f"row_number() OVER ({partition_by} ORDER BY {sort_key}) AS _draw",
        f"count(*) OVER ({partition_by}) AS _draws",
    )
    stride = f"least(_draws div {_TARGET_CHUNK_COUNT} + 1, {_SAMPLES_PER_CHUNK})"
    boundary_rows = ranked.filter(
        f"_draws >= {_MIN_SAMPLES} AND pmod(_draw, {stride}) = 0"
    )
    boundaries = truncate_lineage(
        aggregate(
            boundary_rows, keys, f"sort_array(collect_list({sort_key})) AS _borders"
        )
    )
    total_boundaries, max_boundaries = boundaries.selectExpr(
        "sum(size(_borders))", "max(size(_borders))"
    ).first()
    if not total_boundaries:
        return NO_CHUNKING
    if total_boundaries <= sizes.BROADCAST_ENTRIES:
        boundaries = boundaries.hint("broadcast")

    # Unroll the binary search so it runs in the join's generated code and reads the boundaries
    # in place. A higher-order function would copy the boundary array into every row.
    search_steps, chunk_index = [], "0"
    for bit in reversed(range(max_boundaries.bit_length())):
        probe = f"{chunk_index} + {2**bit}"
        search_steps.append(
            f"IF(get(_borders, {probe} - 1) <= {sort_key}, {probe}, {chunk_index}) AS _passed_{bit}"
        )
        chunk_index = f"_passed_{bit}"

    def assign_chunks(df: DataFrame) -> DataFrame:
        indexed = lookup_join(df, boundaries, keys, "left").selectExpr(
            *df.columns, *search_steps
        )
        return indexed.selectExpr(*df.columns, f"bigint({chunk_index}) AS _chunk")

    return assign_chunks
