"""Compute exact corpus-wide counts of hashed n-grams and return them to each contributing block.

Each *owner* (a source of counts) partitions its counts by hash prefix into *parts*. Parts from a bounded
number of owners are grouped by *shard*, the prefix value, and merged. With more owners, this becomes a tree
aggregation: each merged table acts as an owner and is partitioned by a longer prefix. Regardless of corpus
size or key skew, a task therefore processes a bounded number of parts and about one block's worth of n-grams.
N-grams are shuffled as packed arrays because one row per n-gram would be several times larger than the text.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberwatch.llm import limits
from emberwatch.llm.frames import stored
from emberwatch.llm.words import run_bounds

_SHARD_KEY_SCHEMA = "owner BIGINT, length INT, shard BIGINT"
PARTIAL_COUNTS_SCHEMA = f"{_SHARD_KEY_SCHEMA}, grams BINARY, counts ARRAY<BINARY>"
_TOTALS_SCHEMA = f"{_SHARD_KEY_SCHEMA}, counts ARRAY<BINARY>, new_grams BIGINT"


def shard_bits(num_owners: int) -> int:
    """Return the number of hash prefix bits used to shard the counts of ``num_owners`` owners."""
    return max(min(num_owners, limits.MERGED_PARTS) - 1, 1).bit_length()


def partition_counts(
    owner: int, length: int, ngrams: np.ndarray, counts: np.ndarray, bits: int
) -> pa.Table:
    """Partition ``ngrams`` of one ``length`` by hash prefix into ``PARTIAL_COUNTS_SCHEMA`` rows.

    ``ngrams`` must be sorted in ascending order. ``counts`` has one row per metric.
    """
    shard_ids = (ngrams >> 64 - bits).view(np.int64)
    bounds = run_bounds(shard_ids)
    shard_slices = [slice(*endpoints) for endpoints in pairwise(bounds)]
    return pa.table(
        {
            "owner": np.full(len(shard_slices), owner),
            "length": np.full(len(shard_slices), length, np.int32),
            "shard": shard_ids[bounds[:-1]],
            "grams": [
                pack(np.diff(ngrams[shard_slice], prepend=np.uint64(0)))
                for shard_slice in shard_slices
            ],
            "counts": [
                list(map(pack, counts[:, shard_slice])) for shard_slice in shard_slices
            ],
        }
    )


def aggregate_counts(parts: DataFrame, num_owners: int, bits: int) -> DataFrame:
    """Return the corpus-wide totals for each row of ``parts``, preserving its n-gram order.

    Summing ``new_grams`` over all output rows of a ``length`` gives the number of distinct n-grams.
    """
    if num_owners <= limits.MERGED_PARTS:
        return parts.groupBy("length", "shard").applyInArrow(
            _compute_totals, _TOTALS_SCHEMA
        )
    num_groups = -(-num_owners // limits.MERGED_PARTS)
    extra_bits = shard_bits(num_groups)

    def merge_and_reshard(group: pa.Table) -> pa.Table:
        ngrams, counts, _ = _merge_partial_counts(group)
        return partition_counts(
            group["team"][0].as_py(),
            group["length"][0].as_py(),
            ngrams,
            counts,
            bits + extra_bits,
        )

    bucketed_parts = stored(
        parts.selectExpr("*", f"pmod(xxhash64(owner), {num_groups}) AS team"), "counts"
    )
    grouped_parts = bucketed_parts.groupBy("team", "length", "shard")
    totals = stored(
        aggregate_counts(
            grouped_parts.applyInArrow(merge_and_reshard, PARTIAL_COUNTS_SCHEMA),
            num_groups,
            bits + extra_bits,
        ),
        "counts",
    )
    grouped_totals = totals.selectExpr(
        "*", f"shiftright(shard, {extra_bits}) AS wider"
    ).groupBy("owner", "length", "wider")
    return grouped_parts.cogroup(grouped_totals).applyInArrow(
        _propagate_totals, _TOTALS_SCHEMA
    )


def concat_totals(answers: pa.Table) -> np.ndarray:
    """Concatenate the per-shard totals for one count table, in its n-gram order."""
    return _unpack_counts(answers.sort_by("shard"))


def pack(values: np.ndarray) -> bytes:
    """Split 64-bit integers into byte planes and compress them, omitting all-zero high-order planes."""
    num_planes = max(1, (int(values.view(np.uint64).max()).bit_length() + 7) // 8)
    plane_bytes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, 8)[:, :num_planes]
        .T.tobytes()
    )
    return np.array([num_planes, len(values)], np.uint32).tobytes() + pa.compress(
        plane_bytes, "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` as signed 64-bit integers."""
    num_planes, num_values = np.frombuffer(packed, np.uint32, 2).tolist()
    plane_bytes = np.frombuffer(
        pa.decompress(packed[8:], num_planes * num_values, "zstd"), np.uint8
    )
    values = np.zeros((num_values, 8), np.uint8)
    for plane_idx, plane in enumerate(plane_bytes.reshape(num_planes, num_values)):
        values[:, plane_idx] = plane
    return values.view(np.int64).ravel()


def _unpack_counts(table: pa.Table) -> np.ndarray:
    return np.hstack(
        [list(map(unpack, packed)) for packed in table["counts"].to_pylist()]
    )


def _merge_partial_counts(
    parts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct n-grams in ``parts``, their summed counts, and each part's indices into them."""
    ngrams = [
        np.cumsum(unpack(deltas).view(np.uint64))
        for deltas in parts["grams"].to_pylist()
    ]
    unique_ngrams, inverse = np.unique(np.concatenate(ngrams), return_inverse=True)
    totals = np.array(
        [np.bincount(inverse, counts) for counts in _unpack_counts(parts)], np.int64
    )
    return (
        unique_ngrams,
        totals,
        np.split(inverse, np.cumsum([len(part_ngrams) for part_ngrams in ngrams])[:-1]),
    )


def _compute_totals(parts: pa.Table) -> pa.Table:
    ngrams, totals, part_indices = _merge_partial_counts(parts)
    return _build_totals_table(parts, part_indices, totals, len(ngrams))


def _propagate_totals(parts: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_totals_table(
        parts,
        _merge_partial_counts(parts)[2],
        concat_totals(answers),
        sum(answers["new_grams"].to_pylist()),
    )


def _build_totals_table(
    parts: pa.Table,
    part_indices: list[np.ndarray],
    totals: np.ndarray,
    distinct_count: int,
) -> pa.Table:
    packed_counts = pa.array(
        [
            [pack(metric_totals[indices]) for metric_totals in totals]
            for indices in part_indices
        ]
    )
    keyed_totals = parts.select(["owner", "length", "shard"]).append_column(
        "counts", packed_counts
    )
    return keyed_totals.append_column(
        "new_grams", pa.array([distinct_count] + [0] * (len(parts) - 1))
    )
