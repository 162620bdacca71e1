"""Driver and executor heap analyses: memory pressure, total usage and growth trends."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.functions.times import MINUTE_MS, SECOND_MS, next_multiple
from emberwatch.monitoring.gauges import PROCESS_KEYS, extract_numeric_gauges
from emberwatch.plans.chunks import chunk_by_hour
from emberwatch.plans.grouping import aggregate, shared
from emberwatch.plans.joins import lookup_join
from emberwatch.plans.scans import with_running_aggregates, running_sum

HEAP_USED = "jvm.heap.used"
HEAP_MAX = "jvm.heap.max"

# How long a reading can be forward-filled before it is considered stale.
MAX_STALENESS_MS = MINUTE_MS

# Slopes below this magnitude, in bytes per second, are treated as zero.
_FLAT_SLOPE_THRESHOLD = 0.001


def heap_pressure_episodes(readings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Find runs of consecutive samples in which a process's heap utilisation is at least ``threshold``."""
    used = f"max(value) FILTER (WHERE metric = '{HEAP_USED}')"
    limit = f"max(value) FILTER (WHERE metric = '{HEAP_MAX}' AND value > 0)"
    utilisation = aggregate(
        extract_numeric_gauges(readings, HEAP_USED, HEAP_MAX),
        [*PROCESS_KEYS, "ms"],
        f"{used} / {limit} AS fill",
    )
    samples = shared(utilisation).filter("fill IS NOT NULL")
    # Gaps and islands: the running count of below-threshold samples is constant within an episode.
    numbered = with_running_aggregates(
        samples,
        PROCESS_KEYS,
        chunk_by_hour("ms"),
        ["ms"],
        episode=running_sum(f"int(fill < {threshold}D)"),
    )
    return aggregate(
        numbered.filter(f"fill >= {threshold}D"),
        [*PROCESS_KEYS, "episode"],
        "timestamp_millis(min(ms)) AS start_ts",
        "timestamp_millis(max(ms)) AS end_ts",
        "count(*) AS samples",
        "max(fill) AS peak_fill",
    ).drop("episode")


def application_heap_timeline(
    readings: DataFrame, step_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Resample each application's heap usage to a time grid, summing its processes' latest non-stale readings."""
    grid_start = next_multiple("ms - 1", step_ms)
    candidates = (
        extract_numeric_gauges(readings, HEAP_USED)
        .filter(f"{grid_start} < ms + {MAX_STALENESS_MS}")
        .selectExpr(
            *PROCESS_KEYS,
            "ms",
            "value",
            f"explode(sequence({grid_start}, ms + {MAX_STALENESS_MS - 1}, {step_ms})) AS grid_ms",
        )
    )
    return aggregate(
        aggregate(candidates, [*PROCESS_KEYS, "grid_ms"], "max_by(value, ms) AS value"),
        ["application_id", "timestamp_millis(grid_ms) AS grid_ts"],
        "count(*) AS processes",
        "sum(value) AS heap_used",
        "max(value) AS largest_heap",
    )


def heap_growth_trends(readings: DataFrame, min_samples: int = 5) -> DataFrame:
    """Fit a least-squares trend to each process's heap usage and estimate the time until it reaches the limit."""
    gauges = extract_numeric_gauges(readings, HEAP_USED, HEAP_MAX)
    is_heap_used = f"metric = '{HEAP_USED}'"
    latest = aggregate(
        gauges,
        PROCESS_KEYS,
        f"max(ms) FILTER (WHERE {is_heap_used}) AS last_ms",
        f"max_by(value, ms) FILTER (WHERE {is_heap_used}) AS last_used",
        f"max_by(value, ms) FILTER (WHERE NOT {is_heap_used} AND value > 0) AS heap_limit",
    )
    # Use the latest reading as the origin to avoid losing precision on large epoch times and byte counts.
    points = lookup_join(gauges.filter(is_heap_used), latest, PROCESS_KEYS).selectExpr(
        "*", f"(ms - last_ms) / {SECOND_MS} AS x", "value - last_used AS y"
    )
    trends = aggregate(
        points,
        [*PROCESS_KEYS, "heap_limit"],
        "count(*) AS samples",
        "regr_slope(y, x) AS slope",
        "max(last_used) + regr_intercept(y, x) AS fitted_heap",
    )
    return trends.filter(f"samples >= {min_samples}").selectExpr(
        *PROCESS_KEYS,
        "samples",
        f"IF(abs(slope) < {_FLAT_SLOPE_THRESHOLD}D, 0, slope) AS bytes_per_second",
        "fitted_heap",
        "heap_limit",
        "IF(bytes_per_second > 0 AND heap_limit IS NOT NULL, greatest((heap_limit - fitted_heap) / slope, 0), NULL)"
        " AS seconds_to_full",
    )
