"""Pairwise correlations between gauges within an application.

To avoid a self-join on readings, each task pivots a bounded subset of a process's readings into a
sample-by-metric matrix and computes partial moments for each metric pair. Spark then merges the
partial moments. Samples are hash-partitioned into *shards*, and metrics into *tiles*.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from emberwatch.monitoring.gauges import PROCESS_KEYS, extract_numeric_gauges
from emberwatch.plans import sizes
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join
from emberwatch.session import truncate_lineage

_PAIR_KEYS = ("application_id", "metric_a", "metric_b")
_MOMENTS_SCHEMA = (
    "application_id STRING, metric_a STRING, metric_b STRING, n BIGINT, products DOUBLE, "
    + ", ".join(
        f"{moment}_{side} DOUBLE"
        for moment in ("mean", "squares", "low", "high")
        for side in "ab"
    )
)

# Coefficients below this magnitude are treated as floating-point noise.
_VARIANCE_TOLERANCE = 1e-9


def gauge_correlations(readings: DataFrame, min_samples: int = 10) -> DataFrame:
    """Compute the Pearson correlation of each pair of gauges that an application's processes report together.

    The correlation is null if either gauge is constant over their common samples.
    """
    numeric = extract_numeric_gauges(readings).selectExpr(
        *PROCESS_KEYS, "metric", "ms", "value"
    )
    # A pair cannot have more samples than either of its metrics, so drop rare metrics before pairing.
    metric_keys = ["application_id", "metric"]
    frequent_metrics = aggregate(numeric, metric_keys, "count(*) AS readings").filter(
        f"readings >= {min_samples}"
    )
    gauges = truncate_lineage(
        lookup_join(numeric, frequent_metrics, metric_keys, "left_semi")
    )
    partition_counts = aggregate(
        gauges,
        PROCESS_KEYS,
        f"ceil(count(*) / {sizes.CHUNK_ROWS}) AS shards",
        f"ceil(count(DISTINCT metric) / {sizes.TILE_METRICS}) AS tiles",
    )
    replicated = lookup_join(gauges, partition_counts, PROCESS_KEYS).selectExpr(
        "*",
        "pmod(xxhash64(metric), tiles) AS tile",
        "explode(sequence(0L, tiles - 1)) AS partner",
    )
    sharded = replicated.selectExpr(
        *PROCESS_KEYS,
        "pmod(xxhash64(ms), shards) AS shard",
        "least(tile, partner) AS low_tile",
        "greatest(tile, partner) AS high_tile",
        "ms",
        "metric",
        "value",
        "int(sign(tile - partner)) AS side",
    )
    tile_keys = [*PROCESS_KEYS, "shard", "low_tile", "high_tile"]
    tiles = aggregate(
        sharded.repartition(*tile_keys),
        tile_keys,
        "collect_list(struct(ms, metric, value, side)) AS cells",
    )
    partial_moments = tiles.mapInArrow(_tile_moments, _MOMENTS_SCHEMA)

    pair_window = f"OVER (PARTITION BY {', '.join(_PAIR_KEYS)})"
    shifts = (
        f"mean_{side} - sum(n * mean_{side}) {pair_window} / sum(n) {pair_window} AS shift_{side}"
        for side in "ab"
    )
    denominator = " * ".join(
        f"sqrt(sum(squares_{side} + n * shift_{side} * shift_{side}))" for side in "ab"
    )
    both_vary = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    pairs = aggregate(
        partial_moments.selectExpr("*", *shifts),
        _PAIR_KEYS,
        "sum(n) AS samples",
        f"IF({both_vary}, try_divide(sum(products + n * shift_a * shift_b), {denominator}), NULL) AS r",
    )
    return pairs.filter(f"samples >= {min_samples}").selectExpr(
        *_PAIR_KEYS,
        "samples",
        f"IF(abs(r) < {_VARIANCE_TOLERANCE}D, 0, r) AS correlation",
    )


def _tile_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial moments for the metric pairs in each tile pair."""
    names = [column.split()[0] for column in _MOMENTS_SCHEMA.split(", ")]
    for batch in batches:
        for application_id, cells in zip(
            batch["application_id"], batch["cells"], strict=True
        ):
            matrix, metrics, sides = _pivot_to_matrix(cells.values)
            results = zip(
                *(
                    _pair_moments(matrix, sides, left_index)
                    for left_index in range(len(metrics))
                ),
                strict=True,
            )
            left_indices, right_indices, counts, moments = (
                np.concatenate(arrays, axis=-1) for arrays in results
            )
            pairs = [
                pa.repeat(application_id, len(counts)),
                metrics.take(left_indices),
                metrics.take(right_indices),
            ]
            yield pa.record_batch([*pairs, counts, *moments], names=names)


def _pivot_to_matrix(cells: pa.StructArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return a time-by-metric matrix (NaN for missing values), its sorted metric names and each column's side."""
    ms, metric, value, side = cells.flatten()
    metrics = metric.unique().sort()
    columns = pc.index_in(metric, metrics).to_numpy()
    times, rows = np.unique(ms.to_numpy(), return_inverse=True)
    matrix = np.full((len(times), len(metrics)), np.nan)
    sides = np.empty(len(metrics), int)
    matrix[rows, columns], sides[columns] = value.to_numpy(), side.to_numpy()
    return matrix, metrics, sides


def _pair_moments(
    matrix: np.ndarray, sides: np.ndarray, left_index: int
) -> tuple[np.ndarray, ...]:
    """Pair column ``left_index`` with later columns; return indices, and counts and moments over common samples.

    Metrics are paired if their sides sum to zero: both 0 within a tile, or -1 and 1 across two tiles.
    """
    samples = matrix[~np.isnan(matrix[:, left_index])]
    valid = ~np.isnan(samples)
    right_indices = np.flatnonzero(
        (np.arange(len(sides)) > left_index)
        & (sides == -sides[left_index])
        & valid.any(axis=0)
    )
    valid = valid[:, right_indices]
    pair_values = np.stack(
        np.broadcast_arrays(samples[:, [left_index]], samples[:, right_indices])
    )
    counts = valid.sum(axis=0)
    means = pair_values.sum(axis=1, where=valid) / counts
    centred = np.where(valid, pair_values - means[:, None, :], 0)
    moments = np.vstack(
        [
            centred.prod(axis=0).sum(axis=0),
            means,
            (centred**2).sum(axis=1),
            pair_values.min(axis=1, where=valid, initial=np.inf),
            pair_values.max(axis=1, where=valid, initial=-np.inf),
        ]
    )
    return np.full(len(right_indices), left_index), right_indices, counts, moments
