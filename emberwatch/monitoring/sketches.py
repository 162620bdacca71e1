"""Approximate fleet-wide statistics using mergeable sketches and reservoir sampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from emberwatch.functions.names import (
    extract_application_id,
    is_full_name,
    extract_metric_name,
    extract_process_id,
)
from emberwatch.functions.times import HOUR_MS, SECOND_MS, floor_to, utc_day
from emberwatch.operators.distributions import DEFAULT_DECAY
from emberwatch.operators.events import SUCCEEDED, get_finished_tasks
from emberwatch.operators.reports import filter_valid_updates
from emberwatch.plans.grouping import aggregate, deduplicate_rows
from emberwatch.plans.joins import lookup_join
from emberwatch.sinks.tables import Table
from emberwatch.sources.tables import HAS_STATISTICS, QUANTILES, SERIES_KEY

# Sizes of KLL sketches (Karnin, Lang and Liberty, FOCS 2016). Their rank errors stay below about
# 0.02 % and 0.3 % with 99 % confidence.
_FINE_SKETCH_SIZE = 16_384
_DAILY_SKETCH_SIZE = 1_024

# HyperLogLog with 2^15 registers has a standard error of 0.6 %.
_HLL_PRECISION = 15

_TASK_QUANTILES = {"p50_ms": 0.5, "p75_ms": 0.75, "p95_ms": 0.95}

# The per-histogram reservoir size commonly used by metrics libraries.
RESERVOIR_SIZE = 1028


def approx_fleet_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate hourly quantiles of each histogram and timer across all processes, within 0.1 % rank error."""
    updates = (
        filter_valid_updates(observations)
        .filter(HAS_STATISTICS)
        .selectExpr(
            f"{extract_metric_name()} AS metric",
            "kind",
            f"timestamp_millis({floor_to('ms', HOUR_MS)}) AS hour_start",
            "update_id",
            "amount",
        )
    )
    sketches = aggregate(
        updates.distinct(),
        ["metric", "kind", "hour_start"],
        "count(*) AS samples",
        f"kll_sketch_agg_bigint(amount, {_FINE_SKETCH_SIZE}) AS sketch",
    )
    return _extract_quantiles(sketches, QUANTILES)


def write_duration_summaries(lines: DataFrame, path: str) -> DataFrame:
    """Write KLL sketches of successful task durations per host and day to ``path`` and return the table.

    Only the partitions for days with tasks in ``lines`` are overwritten.
    """
    summaries = aggregate(
        get_finished_tasks(
            lines, "host_name", where=f"{SUCCEEDED} AND host_name IS NOT NULL"
        ),
        ["host_name", f"{utc_day('finish_ms')} AS finish_day"],
        "count(*) AS tasks",
        f"kll_sketch_agg_bigint(duration_ms, {_DAILY_SKETCH_SIZE}) AS sketch",
    )
    table = Table(lines.sparkSession, path, ["finish_day"])
    table.replace_partitions(summaries)
    return table.read()


def trailing_duration_quantiles(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Merge daily sketches into task duration quantiles over the trailing ``days``, per host and active day."""
    exploded = summaries.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
    merged = aggregate(
        exploded,
        ["host_name", "date_add(finish_day, age) AS last_day"],
        "min(age) AS age",
        "sum(tasks) AS tasks",
        f"kll_merge_agg_bigint(sketch, {_DAILY_SKETCH_SIZE}) AS sketch",
    )
    active_days = merged.filter("age = 0").selectExpr(
        "host_name", "last_day AS finish_day", "tasks", "sketch"
    )
    return _extract_quantiles(active_days, _TASK_QUANTILES)


def approx_series_cardinality(readings: DataFrame) -> DataFrame:
    """Estimate daily distinct metric names, processes and applications, plus cumulative distinct names."""
    daily = aggregate(
        readings.filter(is_full_name()),
        [f"{utc_day('unix_millis(ts)')} AS report_day"],
        f"hll_sketch_agg(xxhash64(metric_name), {_HLL_PRECISION}) AS names",
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64({extract_process_id()}), {_HLL_PRECISION})) AS processes",
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64({extract_application_id()}), {_HLL_PRECISION})) AS applications",
    )
    # An unpartitioned window is safe here: there is only one 32 KB sketch per calendar day.
    return daily.selectExpr(
        "report_day",
        "hll_sketch_estimate(names) AS metric_names",
        "processes",
        "applications",
        "hll_sketch_estimate(hll_union_agg(names) OVER (ORDER BY report_day)) AS metric_names_so_far",
    )


def decaying_reservoir_sample(
    observations: DataFrame,
    size: int = RESERVOIR_SIZE,
    decay: float = DEFAULT_DECAY,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` updates per histogram and timer, weighted by ``exp(decay * time in seconds)``.

    Taking the top updates by log-weight plus Gumbel noise gives a weighted sample without replacement.
    The noise is derived from a hash of the update ID, so the sample is independent of row order and retries.
    The noise range is 26 wide, so at the default decay an update never outranks one that is half an hour newer.
    """
    updates = deduplicate_rows(
        filter_valid_updates(observations).filter(HAS_STATISTICS).drop("value_json")
    )
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}, update_id), 32) + 0.5D) / {2**32}"
    )
    candidates = lookup_join(
        updates, aggregate(updates, SERIES_KEY, "count(*) AS updates"), SERIES_KEY
    ).selectExpr(
        "*",
        f"{decay / SECOND_MS}D * ms - ln(-ln({uniform_expr})) AS priority",
        f"pmod(hash(update_id), ceil(sqrt(updates / {size}))) AS lane",
    )
    # Handle skew with a top-k per salt (lane), then per series. Each sorts at most sqrt(updates * size) rows together.
    for partition_keys in ((*SERIES_KEY, "lane"), SERIES_KEY):
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY priority DESC, update_id)"
        candidates = (
            candidates.selectExpr("*", f"{rank_expr} AS place")
            .filter(f"place <= {size}")
            .drop("place")
        )
    sample_expr = "sort_array(collect_list(struct(update_id, amount))) AS drawn"
    return aggregate(candidates, [*SERIES_KEY, "updates"], sample_expr).selectExpr(
        *SERIES_KEY,
        "updates",
        "size(drawn) AS sample_size",
        "drawn.update_id AS update_ids",
        "drawn.amount AS amounts",
    )


def _extract_quantiles(
    sketches: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    ranks = ", ".join(f"{quantile}D" for quantile in quantiles.values())
    return sketches.selectExpr(
        "*", f"kll_sketch_get_quantile_bigint(sketch, array({ranks})) AS estimates"
    ).selectExpr(
        "* EXCEPT (sketch, estimates)",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)),
    )
