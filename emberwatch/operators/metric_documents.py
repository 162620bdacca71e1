"""Build documents and reports from metric readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from emberwatch.functions.names import (
    ENVELOPE_MEMBERS,
    extract_application_id,
    extract_executor_id,
    flatten_metric_names,
    is_full_name,
    extract_metric_name,
)
from emberwatch.functions.quoting import literal, literals
from emberwatch.functions.units import convert_durations, convert_rates
from emberwatch.operators.documents import (
    LEGACY_FORMAT,
    METRIC_ENVELOPE,
    DocumentFormat,
    build_index_action,
    render_documents,
)
from emberwatch.plans import sizes
from emberwatch.plans.chunks import NO_CHUNKING, sample_chunks_with_count
from emberwatch.plans.grouping import spread
from emberwatch.plans.scans import with_chunked_row_number
from emberwatch.sources.tables import HAS_RATES, METRIC_KINDS, RATES, STATISTICS

# Payload field name for each rate and statistic column, in output order after "count".
RATE_FIELDS = {
    "mean_rate": "mean rate",
    "m1_rate": "1-minute rate",
    "m5_rate": "5-minute rate",
    "m15_rate": "15-minute rate",
}
STATISTIC_FIELDS = {
    "min_value": "min",
    "max_value": "max",
    "mean_value": "mean",
    "stddev_value": "stddev",
    "p50": "median",
    "p75": "75th percentile",
    "p95": "95th percentile",
    "p98": "98th percentile",
    "p99": "99th percentile",
    "p999": "999th percentile",
}

# Metric kinds whose payload is a JSON object.
_SUMMARY_KINDS = ("histogram", "meter", "timer")

# A report is the set of readings from one process at one timestamp.
REPORT_KEY = ("application_id", "executor_id", "host_name", "ts")


@dataclass(frozen=True)
class MetricFilter:
    """Filter criteria for metric readings. The default matches all readings.

    ``include`` and ``exclude`` are literal prefixes, matched against the metric name without its IDs.
    ``condition`` is an additional SQL predicate on the reading.
    """

    kinds: Sequence[str] = METRIC_KINDS
    include: Sequence[str] = ()
    exclude: Sequence[str] = ()
    full_names_only: bool = False
    condition: str = "true"

    def __post_init__(self) -> None:
        if not self.kinds or not set(self.kinds) <= set(METRIC_KINDS):
            raise ValueError(f"kinds must be some of {', '.join(METRIC_KINDS)}")


ALL_METRICS = MetricFilter()


def filter_metrics(
    readings: DataFrame, selection: MetricFilter = ALL_METRICS
) -> DataFrame:
    """Return the readings or updates that match ``selection``, unchanged."""

    def prefix_predicate(prefixes: Sequence[str]) -> str:
        return " OR ".join(
            f"startswith({extract_metric_name()}, {literal(prefix)})"
            for prefix in prefixes
        )

    conditions = [f"kind IN ({literals(selection.kinds)})", selection.condition]
    if selection.include:
        conditions.append(prefix_predicate(selection.include))
    if selection.exclude:
        conditions.append(f"NOT ({prefix_predicate(selection.exclude)})")
    if selection.full_names_only:
        conditions.append(is_full_name())
    return readings.filter(" AND ".join(f"({condition})" for condition in conditions))


def enrich_readings(
    readings: DataFrame, form: DocumentFormat = LEGACY_FORMAT
) -> DataFrame:
    """Add ``application_id``, ``executor_id`` and ``metric_key``, all derived from the metric name."""
    return readings.selectExpr(
        "*",
        f"{extract_application_id()} AS application_id",
        f"{extract_executor_id()} AS executor_id",
        f"{flatten_metric_names(extract_metric_name(), (*ENVELOPE_MEMBERS, form.timestamp_field))} AS metric_key",
    )


def get_payload_field_exprs(
    kind: str, form: DocumentFormat = LEGACY_FORMAT
) -> dict[str, str]:
    """Map the payload field names of a histogram, meter or timer to SQL expressions, in output order."""
    fields = {"count": "total"}
    if kind != "histogram":
        fields |= {
            name: convert_rates(column, form.rate_unit)
            for column, name in RATE_FIELDS.items()
        }
    if kind != "meter":
        unit = form.duration_unit if kind == "timer" or form.legacy else "nanoseconds"
        fields |= {
            name: convert_durations(column, unit)
            for column, name in STATISTIC_FIELDS.items()
        }
    return fields


def metric_payload_expr(form: DocumentFormat = LEGACY_FORMAT) -> str:
    """Return a SQL expression for a reading's JSON payload: a raw gauge value, a scalar count or an object."""
    cases = ["WHEN 'gauge' THEN value_json", "WHEN 'counter' THEN string(total)"]
    for kind in _SUMMARY_KINDS:
        struct_args = ", ".join(
            f"'{name}', {value}"
            for name, value in get_payload_field_exprs(kind, form).items()
        )
        cases.append(
            f"WHEN '{kind}' THEN to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"
        )
    return f"coalesce(CASE kind {' '.join(cases)} END, 'null')"


def with_metric_documents(
    enriched_readings: DataFrame, form: DocumentFormat = LEGACY_FORMAT
) -> DataFrame:
    """Add ``document`` to a batch or streaming DataFrame of enriched readings."""
    payloads = enriched_readings.selectExpr(
        "* EXCEPT (application_name)",
        "coalesce(application_name, '') AS application_name",
        f"{metric_payload_expr(form)} AS payload",
    )
    return render_documents(payloads, METRIC_ENVELOPE, "ts", "metric_key", form)


def metric_documents(
    readings: DataFrame,
    selection: MetricFilter = ALL_METRICS,
    form: DocumentFormat = LEGACY_FORMAT,
) -> DataFrame:
    """Filter, deduplicate and enrich readings, then add the ``document`` column."""
    return with_metric_documents(
        enrich_readings(filter_metrics(readings, selection).distinct(), form), form
    )


def assemble_report(
    enriched_readings: DataFrame,
    report_key: Sequence[str] = REPORT_KEY,
    copies: bool = False,
) -> DataFrame:
    """Add a zero-based ``item_no`` per report, ordered by kind, name and ID. Set ``copies`` to drop duplicates.

    Large inputs are repartitioned into bounded partitions of whole segments (``report_segment_expr``),
    so their documents can be rendered and concatenated into bulk bodies without another shuffle.
    """
    with_kind_order = enriched_readings.selectExpr(
        "*", f"array_position(array({literals(METRIC_KINDS)}), kind) AS _kind_no"
    )
    order_by = ["_kind_no", "metric_name", "reading_id"]
    chunking, row_count = sample_chunks_with_count(
        with_kind_order, report_key, order_by
    )
    numbered = with_chunked_row_number(
        with_kind_order, report_key, chunking, order_by, row_count, "_place", copies
    )
    items = numbered.selectExpr("* EXCEPT (_kind_no, _place)", "int(_place) AS item_no")
    return (
        items
        if chunking is NO_CHUNKING
        else spread(items, [*report_key, report_segment_expr()], row_count)
    )


def report_segment_expr() -> str:
    """Return a SQL expression for a reading's report segment. One task builds each segment's part of the bulk body."""
    return f"item_no div {sizes.CHUNK_ROWS}"


def metric_bulk_lines(
    documents: DataFrame, form: DocumentFormat = LEGACY_FORMAT
) -> DataFrame:
    """Add ``action_line``. The legacy format uses the metric key as the document type."""
    return documents.selectExpr(
        "*",
        f"{build_index_action(_type='metric_key') if form.legacy else build_index_action()} AS action_line",
    )


def payload_fields(
    readings: DataFrame, form: DocumentFormat = LEGACY_FORMAT
) -> DataFrame:
    """Unpivot histogram, meter and timer payloads to one row per field, for stores with flat schemas."""
    cases = []
    for kind in _SUMMARY_KINDS:
        fields = (
            f"named_struct('name', '{name}', 'value', CAST({value} AS DOUBLE))"
            for name, value in get_payload_field_exprs(kind, form).items()
        )
        cases.append(f"WHEN '{kind}' THEN array({', '.join(fields)})")
    return (
        readings.filter(f"kind IN ({literals(_SUMMARY_KINDS)})")
        .selectExpr(
            "reading_id", "metric_name", "kind", "ts", "total", *RATES, *STATISTICS
        )
        .distinct()
        .selectExpr(
            "reading_id",
            "metric_name",
            "ts",
            f"posexplode(CASE kind {' '.join(cases)} END) AS (field_no, field)",
        )
        .selectExpr(
            "reading_id",
            "field_no",
            "metric_name",
            "ts",
            "field.name AS field_name",
            "field.value AS field_value",
        )
    )


def convert_units(
    readings: DataFrame, duration_unit: str = "milliseconds", rate_unit: str = "seconds"
) -> DataFrame:
    """Return distinct meter and timer readings with rates and durations converted to the given units."""
    converted = readings.filter(HAS_RATES).selectExpr(
        "reading_id",
        "metric_name",
        "kind",
        "ts",
        "total",
        *(f"{convert_rates(rate, rate_unit)} AS {rate}" for rate in RATES),
        *(
            f"IF(kind = 'timer', {convert_durations(name, duration_unit)}, NULL) AS {name}"
            for name in STATISTICS
        ),
    )
    return converted.distinct()
