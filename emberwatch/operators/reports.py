"""Metric reports computed from individual updates.

A report at time T covers the updates before T. It contains each gauge's latest value, cumulative counts
for the other metric kinds, statistics over recent histogram and timer values, and meter and timer rates.

Moving rates are exponentially weighted moving averages (EWMA), like Unix load averages. Each series is
divided into 5 s *ticks* starting at its first update. The first tick initialises the average, and each
later tick's rate is blended in with smoothing factor ``1 - exp(-5 s / window)``. This recurrence expands
to an exponentially decayed sum over the updates, so ticks do not have to be processed sequentially.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.names import (
    extract_application_id,
    is_full_name,
    extract_process_id,
)
from emberwatch.functions.times import MINUTE_MS, SECOND_MS, epoch_ms, next_multiple
from emberwatch.functions.units import DEFAULT_PERIOD_MS
from emberwatch.operators.distributions import (
    DEFAULT_DECAY,
    HORIZON_MS,
    trailing_distributions,
)
from emberwatch.operators.settings import resolve_application_periods
from emberwatch.plans import sizes
from emberwatch.plans.chunks import chunk_by_hour
from emberwatch.plans.grouping import aggregate, deduplicate_rows, spread
from emberwatch.plans.joins import hint_hash_join, lookup_join, merge_join
from emberwatch.plans.quantiles import exact_quantiles
from emberwatch.plans.scans import (
    WindowAggregate,
    decayed_sum,
    last_non_null,
    with_running_aggregates,
    running_sum,
)
from emberwatch.session import truncate_lineage
from emberwatch.sources.tables import (
    HAS_RATES,
    HAS_STATISTICS,
    QUANTILES,
    SERIES_KEY,
    STATISTICS,
)

TICK_MS = 5 * SECOND_MS
RATE_WINDOWS_MS = {
    "m1_rate": MINUTE_MS,
    "m5_rate": 5 * MINUTE_MS,
    "m15_rate": 15 * MINUTE_MS,
}

# Moving rates that decay below this threshold are reported as 0.
_MIN_RATE = 1e-9

# An update's contribution to its series' count, and the end time of the tick containing it.
_COUNT_DELTA = f"CASE WHEN {HAS_STATISTICS} THEN 1 WHEN kind != 'gauge' THEN amount END"
_TICK_END = f"(first_ms + {next_multiple('ms - first_ms', TICK_MS)})"

# Wrap the value in a struct to distinguish a gauge set to null from one that was not set.
_LATEST_GAUGE = (
    "max_by(struct(value_json), struct(ms, update_id)) FILTER (WHERE kind = 'gauge')"
)
_COUNT_AND_GAUGE_AGGS = (f"sum({_COUNT_DELTA}) AS added", f"{_LATEST_GAUGE} AS set_to")

_REPORT_KEY = (*SERIES_KEY, "report_ts")
_UPDATE_COUNT_AGG = "count(*) AS updates"

# Number of full bands (ranges of update ids) per task. Narrower bands reduce skew between tasks.
_BANDS_PER_TASK = 30

# Labels that report documents inherit from their process's updates.
PROCESS_LABELS = ("host_name", "application_name")


def filter_valid_updates(observations: DataFrame, *columns: str) -> DataFrame:
    """Keep batch or streaming updates with a fully qualified name and, except for gauges, a non-null amount."""
    return observations.filter(
        f"{is_full_name()} AND (kind = 'gauge' OR amount IS NOT NULL)"
    ).selectExpr(
        "update_id",
        *SERIES_KEY,
        "unix_millis(ts) AS ms",
        "amount",
        "value_json",
        *columns,
    )


def repartition_updates(
    updates: DataFrame, update_count: int, copies: bool = False
) -> DataFrame:
    """Repartition about ``update_count`` updates into bounded-size partitions, deduplicating if ``copies`` is true.

    Updates in a series with adjacent ids are co-located, so partial aggregation shrinks the next shuffle.
    """
    banded = updates.selectExpr(
        "*", f"update_id div {math.ceil(sizes.TASK_ROWS / _BANDS_PER_TASK)} AS _band"
    )
    repartitioned = spread(banded, [*SERIES_KEY, "_band"], update_count)
    return (repartitioned.distinct() if copies else repartitioned).drop("_band")


def get_series_spans(updates: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return each series' first and last update times, ``first_ms`` and ``last_ms``, plus any ``agg_exprs``."""
    return aggregate(
        updates, SERIES_KEY, "min(ms) AS first_ms", "max(ms) AS last_ms", *agg_exprs
    )


def get_labelled_spans(updates: DataFrame) -> DataFrame:
    """Extend ``get_series_spans`` with an ``updates`` count and the earliest non-null ``PROCESS_LABELS`` values."""
    first_label_template = (
        "min(struct(ms, update_id, {0} AS label)) FILTER (WHERE {0} IS NOT NULL) AS {0}"
    )
    return get_series_spans(
        updates, _UPDATE_COUNT_AGG, *map(first_label_template.format, PROCESS_LABELS)
    )


def get_process_labels(spans: DataFrame) -> DataFrame:
    """Return the earliest non-null value of each label per ``process``, given ``get_labelled_spans`` output."""
    label_aggs = (f"min({name}).label AS {name}" for name in PROCESS_LABELS)
    return aggregate(spans, [f"{extract_process_id()} AS process"], *label_aggs)


def build_report_schedule(spans: DataFrame, period_ms: int | str) -> DataFrame:
    """Add ``from_ms`` and ``until_ms``, each series' first and last report times.

    Reports are aligned to multiples of ``period_ms``, a number or a column name. A series is reported from
    its first update through the last update of any series in its process, even if its own value is unchanged.
    """
    series = spans.selectExpr("*", f"{extract_process_id()} AS _process")
    processes = aggregate(series, ["_process"], "max(last_ms) AS process_last_ms")
    return lookup_join(series, processes, ["_process"]).selectExpr(
        *spans.columns,
        f"{next_multiple('first_ms', period_ms)} AS from_ms",
        f"{next_multiple('process_last_ms', period_ms)} AS until_ms",
    )


def build_scheduled_reports(
    updates: DataFrame,
    schedule: DataFrame,
    period_ms: int | str,
    previous_reports: DataFrame | None = None,
    update_count: int = 0,
) -> DataFrame:
    """Build the reports in ``schedule`` from deduplicated ``updates``, as input to ``finalize_reports``.

    ``period_ms`` is a number or a column of the schedule. A schedule may start partway through a series.
    In that case, ``previous_reports`` holds this function's output row for the period before ``from_ms``,
    and only updates from ``HORIZON_MS`` before that row onwards are used. The schedule's ``updates`` column
    is an upper bound on their count. ``update_count`` is an estimate across all series, used to size partitions.
    """
    report_count_expr = f"coalesce(sum((until_ms - from_ms) div {period_ms} + 1), 0)"
    series_count, max_updates, report_count = schedule.selectExpr(
        "count(*)", "coalesce(max(updates), 0)", report_count_expr
    ).first()
    # If the schedule is too large to broadcast, the join shuffles updates by series, so repartition afterwards.
    rows_to_repartition = update_count if series_count > sizes.BROADCAST_ENTRIES else 0
    scheduled_updates = _join_schedule(
        updates, hint_hash_join(schedule, series_count), period_ms, rows_to_repartition
    )
    statistics = trailing_distributions(
        scheduled_updates.filter(HAS_STATISTICS),
        most_updates=max_updates,
        update_count=update_count,
    )
    running_values = _levels(
        scheduled_updates, schedule, period_ms, previous_reports, report_count
    )
    join_keys = [*SERIES_KEY, "report_ms"]
    return merge_join(
        spread(running_values, join_keys, report_count),
        statistics.drop("samples"),
        join_keys,
        "left",
    )


def build_reports_from_spans(
    observations: DataFrame, spans: DataFrame, period_ms: int | str
) -> DataFrame:
    """Build all reports for the series in materialised ``spans``. ``period_ms`` is a number or a ``spans`` column."""
    schedule = truncate_lineage(build_report_schedule(spans, period_ms))
    update_count = observations.count()
    updates = repartition_updates(
        filter_valid_updates(observations), update_count, copies=True
    )
    return finalize_reports(
        build_scheduled_reports(updates, schedule, period_ms, update_count=update_count)
    )


def finalize_reports(reports: DataFrame) -> DataFrame:
    """Project reports to the output schema. Columns that do not apply to a kind are null; idle statistics are 0."""
    stat_columns = [name for name in STATISTICS if name in reports.columns]
    moving_rate_exprs = []
    for name, window_ms in RATE_WINDOWS_MS.items():
        # Sums are decayed to the report time, but rates only change per tick, so undo the decay since the last tick.
        rate = (
            f"faded_{name} * exp(pmod(report_ms - first_ms, {TICK_MS}) / {window_ms})"
        )
        moving_rate_exprs.append(
            f"IF({HAS_RATES}, IF({rate} >= {_MIN_RATE}D, {rate}, 0), NULL) AS {name}"
        )
    return reports.selectExpr(
        *SERIES_KEY,
        "timestamp_millis(report_ms) AS report_ts",
        "value_json",
        "total",
        *(
            f"IF({HAS_STATISTICS}, coalesce(double({name}), 0), NULL) AS {name}"
            for name in stat_columns
        ),
        f"IF({HAS_RATES}, total / ((report_ms - first_ms) / {SECOND_MS}), NULL) AS mean_rate",
        *moving_rate_exprs,
    )


def periodic_snapshots(
    observations: DataFrame, period_ms: int = DEFAULT_PERIOD_MS, series: str = "true"
) -> DataFrame:
    """Build one report per period for each series matching ``series``, a SQL predicate on name and kind."""
    return finalize_reports(
        build_scheduled_reports(
            *_prepare_updates_and_schedule(observations, period_ms, series), period_ms
        )
    )


def gauge_values(
    observations: DataFrame, period_ms: int = DEFAULT_PERIOD_MS
) -> DataFrame:
    """Return each gauge's latest value at every report time."""
    return _build_reports_without_statistics(
        observations, period_ms, "kind = 'gauge'"
    ).selectExpr(*_REPORT_KEY, "value_json")


def running_counts(
    observations: DataFrame, period_ms: int = DEFAULT_PERIOD_MS
) -> DataFrame:
    """Return the cumulative count of each counter, histogram, meter and timer at every report time."""
    return _build_reports_without_statistics(
        observations, period_ms, "kind != 'gauge'"
    ).selectExpr(*_REPORT_KEY, "total")


def mean_rates(
    observations: DataFrame, period_ms: int = DEFAULT_PERIOD_MS
) -> DataFrame:
    """Return the lifetime mean rate per second of each meter and timer at every report time."""
    return _build_reports_without_statistics(
        observations, period_ms, HAS_RATES
    ).selectExpr(*_REPORT_KEY, "mean_rate")


def moving_rates(
    observations: DataFrame, period_ms: int = DEFAULT_PERIOD_MS
) -> DataFrame:
    """Return the 1-, 5- and 15-minute moving rates of each meter and timer at every report time."""
    return _build_reports_without_statistics(
        observations, period_ms, HAS_RATES
    ).selectExpr(*_REPORT_KEY, *RATE_WINDOWS_MS)


def distribution_stats(
    observations: DataFrame, period_ms: int = DEFAULT_PERIOD_MS
) -> DataFrame:
    """Return the trailing-window min, max, mean and population standard deviation at every report time."""
    stat_columns = [name for name in STATISTICS if name not in QUANTILES]
    return periodic_snapshots(observations, period_ms, HAS_STATISTICS).selectExpr(
        *_REPORT_KEY, *stat_columns
    )


def distribution_quantiles(
    observations: DataFrame, period_ms: int = DEFAULT_PERIOD_MS
) -> DataFrame:
    """Return the six exact quantiles over the trailing window at every report time."""
    return periodic_snapshots(observations, period_ms, HAS_STATISTICS).selectExpr(
        *_REPORT_KEY, *QUANTILES
    )


def snapshot_at(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Build a point-in-time report, independent of the schedule, for every series updated before ``as_of``."""
    as_of_ms = epoch_ms(as_of)
    prior_updates = filter_valid_updates(
        observations.filter(f"ts < timestamp_millis({as_of_ms}L)")
    )
    updates = deduplicate_rows(prior_updates)
    is_recent = f"{HAS_STATISTICS} AND ms >= {as_of_ms - HORIZON_MS}L"
    aggregated = aggregate(
        lookup_join(updates, get_series_spans(prior_updates), SERIES_KEY),
        [*SERIES_KEY, "first_ms"],
        f"({_LATEST_GAUGE}).value_json AS value_json",
        f"sum({_COUNT_DELTA}) AS total",
        f"min(amount) FILTER (WHERE {is_recent}) AS min_value",
        f"max(amount) FILTER (WHERE {is_recent}) AS max_value",
        f"avg(amount) FILTER (WHERE {is_recent}) AS mean_value",
        f"stddev_pop(amount) FILTER (WHERE {is_recent}) AS stddev_value",
        *(
            f"sum({_rate_contribution_expr(window_ms, f'{as_of_ms}L')}) FILTER (WHERE {_TICK_END} <= {as_of_ms}L) AS faded_{name}"
            for name, window_ms in RATE_WINDOWS_MS.items()
        ),
    )
    quantiles = exact_quantiles(
        updates.filter(is_recent), SERIES_KEY, "amount", QUANTILES
    )
    return finalize_reports(
        merge_join(aggregated, quantiles, SERIES_KEY, "left").selectExpr(
            "*", f"{as_of_ms}L AS report_ms"
        )
    )


def configured_period_reports(observations: DataFrame, configs: DataFrame) -> DataFrame:
    """Report gauges and counters at each application's configured period."""
    updates = filter_valid_updates(observations).filter("kind IN ('gauge', 'counter')")
    spans = get_series_spans(updates).selectExpr(
        "*", f"{extract_application_id()} AS application_id"
    )
    periods = lookup_join(
        spans, resolve_application_periods(configs), ["application_id"], "left"
    ).selectExpr(
        *SERIES_KEY,
        "first_ms",
        "last_ms",
        f"coalesce(period_ms, {DEFAULT_PERIOD_MS}) AS period_ms",
    )
    schedule = truncate_lineage(
        build_report_schedule(periods.filter("period_ms > 0"), "period_ms")
    )
    scheduled_updates = lookup_join(
        updates.distinct(), schedule.selectExpr(*SERIES_KEY, "period_ms"), SERIES_KEY
    )
    changes = aggregate(
        scheduled_updates,
        [*SERIES_KEY, f"{next_multiple('ms', 'period_ms')} AS report_ms"],
        *_COUNT_AND_GAUGE_AGGS,
    )
    return _accumulate_to_reports(schedule, changes).selectExpr(
        *SERIES_KEY,
        "timestamp_millis(report_ms) AS report_ts",
        "period_ms",
        "value_json",
        "total",
    )


def decayed_distributions(
    observations: DataFrame,
    period_ms: int = DEFAULT_PERIOD_MS,
    decay: float = DEFAULT_DECAY,
) -> DataFrame:
    """Compute time-decayed histogram and timer statistics for every period that has recent values."""
    updates = (
        filter_valid_updates(observations).filter(HAS_STATISTICS).drop("value_json")
    )
    schedule = get_series_spans(updates).selectExpr(
        "*",
        f"{next_multiple('first_ms', period_ms)} AS from_ms",
        f"{next_multiple('last_ms', period_ms)} AS until_ms",
    )
    return trailing_distributions(
        _join_schedule(updates.distinct(), schedule, period_ms), decay
    ).selectExpr(
        *SERIES_KEY, "timestamp_millis(report_ms) AS report_ts", "samples", *STATISTICS
    )


def _rate_contribution_expr(window_ms: int, as_of_ms: str) -> str:
    """Build SQL for an update's contribution to a per-second EWMA, decayed from its tick's end to ``as_of_ms``."""
    alpha = f"IF(ms - first_ms < {TICK_MS}, 1D, {-math.expm1(-TICK_MS / window_ms)}D)"
    return f"{_COUNT_DELTA} / {TICK_MS / SECOND_MS}D * {alpha} * exp(({_TICK_END} - {as_of_ms}) / {window_ms})"


def _prepare_updates_and_schedule(
    observations: DataFrame, period_ms: int, series: str
) -> tuple[DataFrame, DataFrame]:
    # Build the schedule before filtering, because excluded series still count towards their process's end time.
    updates = filter_valid_updates(observations)
    schedule = build_report_schedule(
        truncate_lineage(get_series_spans(updates, _UPDATE_COUNT_AGG)), period_ms
    )
    return updates.filter(series).distinct(), truncate_lineage(schedule.filter(series))


def _build_reports_without_statistics(
    observations: DataFrame, period_ms: int, series: str
) -> DataFrame:
    updates, schedule = _prepare_updates_and_schedule(observations, period_ms, series)
    return finalize_reports(
        _levels(_join_schedule(updates, schedule, period_ms), schedule, period_ms)
    )


def _join_schedule(
    updates: DataFrame, schedule: DataFrame, period_ms: int | str, update_count: int = 0
) -> DataFrame:
    """Join updates to their series' schedule and drop those older than the lookback window."""
    schedule_bounds = schedule.selectExpr(
        *SERIES_KEY,
        "first_ms",
        "from_ms",
        "until_ms",
        f"bigint({period_ms}) AS period_ms",
    )
    scheduled_updates = lookup_join(updates, schedule_bounds, SERIES_KEY).filter(
        f"ms >= from_ms - period_ms - {HORIZON_MS}"
    )
    return truncate_lineage(repartition_updates(scheduled_updates, update_count))


def _levels(
    scheduled_updates: DataFrame,
    schedule: DataFrame,
    period_ms: int | str,
    previous_reports: DataFrame | None = None,
    report_count: int = 0,
) -> DataFrame:
    """Compute the gauge value, cumulative count and decayed rate sums for every scheduled report."""
    # An update affects counts from the first report after it, and rates from the first at or after its tick's end.
    # Kinds without rates are not grouped by tick, so a gauge has at most one change row per period.
    count_report_ms = next_multiple("ms", period_ms)
    rate_report_ms = (
        f"IF({HAS_RATES}, {next_multiple(f'{_TICK_END} - 1', period_ms)}, NULL)"
    )
    rate_aggs = ", ".join(
        f"sum({_rate_contribution_expr(window_ms, rate_report_ms)}) AS {name}"
        for name, window_ms in RATE_WINDOWS_MS.items()
    )
    period_totals = aggregate(
        scheduled_updates,
        [
            *SERIES_KEY,
            "from_ms",
            f"{count_report_ms} AS counted_ms",
            f"{rate_report_ms} AS rated_ms",
        ],
        *_COUNT_AND_GAUGE_AGGS,
        f"struct({rate_aggs}) AS rates",
    )
    unpivot_expr = "stack(2, counted_ms, added, set_to, NULL, rated_ms, NULL, NULL, rates) AS (report_ms, added, set_to, rates)"
    changes = period_totals.selectExpr(*SERIES_KEY, "from_ms", unpivot_expr).filter(
        "report_ms >= from_ms"
    )
    if previous_reports is not None:
        decayed_rate_fields = ", ".join(
            f"faded_{name} AS {name}" for name in RATE_WINDOWS_MS
        )
        changes = changes.union(
            previous_reports.selectExpr(
                *SERIES_KEY,
                "NULL",
                "report_ms",
                "total",
                "struct(value_json)",
                f"struct({decayed_rate_fields})",
            )
        )
    decayed_sums = {
        f"faded_{name}": decayed_sum(f"rates.{name}", "report_ms", window_ms)
        for name, window_ms in RATE_WINDOWS_MS.items()
    }
    schedule_with_period = schedule.withColumn(
        "period_ms", F.expr(f"bigint({period_ms})")
    )
    return _accumulate_to_reports(
        schedule_with_period, changes, report_count, **decayed_sums
    )


def _accumulate_to_reports(
    schedule: DataFrame,
    changes: DataFrame,
    report_count: int = 0,
    **window_aggs: WindowAggregate,
) -> DataFrame:
    """Return one row per scheduled report with the running count, latest gauge value and ``window_aggs``."""
    # Split long series into time ranges and distribute them across tasks before exploding into report rows.
    range_ms = f"period_ms * {sizes.CHUNK_ROWS}"
    time_ranges = schedule.selectExpr(
        "*", f"explode(sequence(from_ms, until_ms, {range_ms})) AS start_ms"
    )
    report_spine = spread(
        time_ranges.repartition(*SERIES_KEY, "start_ms"),
        [*SERIES_KEY, "start_ms"],
        report_count,
    ).selectExpr(
        *SERIES_KEY,
        "first_ms",
        "period_ms",
        f"explode(sequence(start_ms, least(until_ms, start_ms + {range_ms} - 1), period_ms)) AS report_ms",
        "true AS is_report",
    )
    # Change rows have a null is_report, so they sort before the report row for the same period.
    accumulated = with_running_aggregates(
        report_spine.unionByName(changes, allowMissingColumns=True),
        SERIES_KEY,
        chunk_by_hour("report_ms"),
        ["report_ms", "is_report"],
        report_count,
        counted=running_sum("added"),
        gauge=last_non_null("set_to"),
        **window_aggs,
    )
    return accumulated.filter("is_report").selectExpr(
        *SERIES_KEY,
        "report_ms",
        "first_ms",
        "period_ms",
        "gauge.value_json",
        "IF(kind = 'gauge', NULL, counted) AS total",
        *window_aggs,
    )
