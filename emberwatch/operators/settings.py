"""Resolve each application's telemetry sinks and reporting period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.quoting import literal
from emberwatch.functions.times import DAY_MS, SECOND_MS
from emberwatch.functions.units import (
    DEFAULT_PERIOD,
    DEFAULT_UNIT,
    MAX_PERIOD,
    UNIT_NANOS,
    unit_nanos,
)
from emberwatch.operators.events import parse_events
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import merge_join
from emberwatch.sinks.index import index_url

# The Spark property prefix for the event sink, and the class name substring that identifies the metrics sink.
EVENT_PREFIX = "spark.elasticsearch"
_SINK_CLASS = "elasticsearch"
_SINK_OPTIONS = ("host", "port", "index", "period", "unit")

_PERIOD_EXPR = f"coalesce(sink_period, '{DEFAULT_PERIOD}')"
_UNIT_NANOS_EXPR = unit_nanos(f"coalesce(sink_unit, '{DEFAULT_UNIT}')")


def configs_from_logs(
    lines: DataFrame, event_prefix: str = EVENT_PREFIX, sink_prefix: str | None = None
) -> DataFrame:
    """Infer one ``app_configs`` row per log from its contents, for use when no stored configuration exists.

    Each setting takes the first non-null value in the log's Spark properties. The application id and name
    fall back to the application start event, and the id finally to the log id. The driver host falls back
    to the first block manager whose executor id is ``driver``.
    Event sink settings come from ``<event_prefix>.*`` and metrics sink settings from ``<sink_prefix>.*``.
    Without ``sink_prefix``, the first Elasticsearch sink by name in the metrics configuration is used,
    checking the ``driver`` instance before ``executor``. Instance options override those for ``*``.
    """

    def first_non_null(expr: str) -> str:
        return f"min_by({expr}, seq) FILTER (WHERE {expr} IS NOT NULL)"

    def setting_expr(name: str) -> str:
        return first_non_null(f"spark_properties[{literal(name)}]")

    def sink_setting_expr(option: str) -> str:
        return (
            setting_expr(f"{sink_prefix}.{option}")
            if sink_prefix
            else f"({first_non_null('sink')}).{option}"
        )

    classes = ("ApplicationStart", "BlockManagerAdded", "EnvironmentUpdate")
    events = parse_events(
        lines,
        classes,
        "given_id",
        "given_name",
        "executor_id",
        "host_name",
        "spark_properties",
    )
    inferred_configs = aggregate(
        events.selectExpr(
            "*",
            "IF(executor_id = 'driver', host_name, NULL) AS own_host",
            f"{_first_sink_expr()} AS sink",
        ),
        ["log_id"],
        f"coalesce({setting_expr('spark.app.id')}, {first_non_null('given_id')}) AS app_id",
        f"coalesce({setting_expr('spark.app.name')}, {first_non_null('given_name')}) AS app_name",
        f"coalesce({setting_expr('spark.driver.host')}, {first_non_null('own_host')}) AS driver_host",
        *(
            f"{setting_expr(f'{event_prefix}.{name}')} AS event_{name}"
            for name in ("host", "port", "index")
        ),
        *(f"{sink_setting_expr(option)} AS sink_{option}" for option in _SINK_OPTIONS),
    )
    configs = merge_join(
        lines.select("log_id").distinct(), inferred_configs, ["log_id"], "left"
    )
    return configs.withColumns(
        {
            "app_id": F.nvl("app_id", "log_id"),
            "driver_host": F.nvl("driver_host", F.lit("")),
        }
    )


def validate_sink_settings(configs: DataFrame) -> DataFrame:
    """Resolve each log's metrics sink, or set ``problem`` to the first error that prevents it from starting.

    Host and port are required. Index, period and unit have defaults. Whitespace is not trimmed.
    """
    validated = configs.selectExpr(
        "*",
        rf"IF({_PERIOD_EXPR} RLIKE r'\A\+?[0-9]+\z', try_cast({_PERIOD_EXPR} AS DOUBLE), 0) AS period",
        f"{_UNIT_NANOS_EXPR} AS unit_nanos",
        f"""CASE WHEN sink_host IS NULL THEN 'no_host' WHEN sink_port IS NULL THEN 'no_port'
                 WHEN period NOT BETWEEN 1 AND {MAX_PERIOD} THEN 'bad_period'
                 WHEN unit_nanos IS NULL THEN 'bad_unit' END AS problem""",
    )
    return validated.selectExpr(
        "log_id",
        "problem",
        f"IF(problem IS NULL, {index_url('sink_host', 'sink_port', 'sink_index')}, NULL) AS index_url",
        f"IF(problem IS NULL, period * unit_nanos / {UNIT_NANOS['seconds']}, NULL) AS period_seconds",
    )


def resolve_application_sinks(configs: DataFrame) -> DataFrame:
    """Return the metrics ``index_url`` from each application's latest attempt, or null if that sink is invalid."""
    attempts = merge_join(
        configs.select("log_id", "app_id"), validate_sink_settings(configs), ["log_id"]
    )
    return aggregate(
        attempts, ["app_id AS application_id"], "max_by(index_url, log_id) AS index_url"
    )


def resolve_application_periods(configs: DataFrame) -> DataFrame:
    """Return the reporting period from each application's latest attempt.

    ``period_ms`` is 0, which disables reporting, unless the period has at most nine digits, the unit is
    milliseconds or coarser, and the resulting duration is between one second and one day.
    """
    unit_ms = f"{_UNIT_NANOS_EXPR} div {UNIT_NANOS['milliseconds']}"
    periods = configs.selectExpr(
        "app_id",
        "log_id",
        rf"IF({_PERIOD_EXPR} RLIKE r'\A[0-9]{{1,9}}\z', try_cast({_PERIOD_EXPR} AS BIGINT), 0) * ({unit_ms}) AS ms",
    )
    valid_period_expr = f"IF(ms BETWEEN {SECOND_MS} AND {DAY_MS}, ms, 0)"
    return aggregate(
        periods,
        ["app_id AS application_id"],
        f"max_by({valid_period_expr}, log_id) AS period_ms",
    )


def resolve_reporting_settings(configs: DataFrame) -> DataFrame:
    """Return ``period_ms``, ``problem`` and ``index_url`` (null if invalid) from each application's latest attempt."""
    latest_sinks = aggregate(
        configs,
        ["app_id AS application_id"],
        "max_by(struct(sink_host, sink_port, sink_index), log_id) AS latest",
    )
    return merge_join(
        latest_sinks, resolve_application_periods(configs), ["application_id"]
    ).selectExpr(
        "application_id",
        "period_ms",
        """CASE WHEN latest.sink_host IS NULL THEN 'no_host' WHEN latest.sink_port IS NULL THEN 'no_port'
                WHEN period_ms = 0 THEN 'bad_period' END AS problem""",
        f"IF(problem IS NULL, {index_url('latest.sink_host', 'latest.sink_port', 'latest.sink_index')}, NULL)"
        " AS index_url",
    )


def _first_sink_expr() -> str:
    """Build SQL for the options struct of the first Elasticsearch sink in ``spark_properties``, or null if none."""

    def option_field_expr(name: str) -> str:
        instance_value, wildcard_value = (
            f"spark_properties[concat_ws('.', 'spark.metrics.conf', {instance}, 'sink', name, '{name}')]"
            for instance in ("instance", "'*'")
        )
        return f"'{name}', coalesce({instance_value}, {wildcard_value})"

    sink_names = "sort_array(transform(filter(map_keys(spark_properties), key -> key LIKE 'spark.metrics.conf.%.class'),"
    sink_names += " key -> split_part(key, '.', 6)))"
    options = (
        f"named_struct({', '.join(map(option_field_expr, ('class', *_SINK_OPTIONS)))})"
    )
    sinks = f"flatten(transform(array('driver', 'executor'), instance -> transform({sink_names}, name -> {options})))"
    return f"get(filter({sinks}, found -> contains(lower(found.class), '{_SINK_CLASS}')), 0)"
