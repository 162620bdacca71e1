"""Expressions for parsing and flattening metric names.

A *full* name has the form ``<application id>.<executor id>.<metric>``, where the metric may contain
more dots. All other names are *short*: they have no IDs, and the entire name is the metric.
"""

from __future__ import annotations

from collections.abc import Iterable

from emberwatch.functions.quoting import literals

# Members present in every document in addition to its payload.
ENVELOPE_MEMBERS = (
    "timestamp",
    "hostName",
    "applicationName",
    "applicationId",
    "executorId",
)


def extract_process_id(name: str = "metric_name") -> str:
    """Extract ``<application id>.<executor id>`` from a full name."""
    return f"substring_index({name}, '.', 2)"


def is_full_name(name: str = "metric_name") -> str:
    """Check whether the name contains at least two dots."""
    return f"({extract_process_id(name)} != {name})"


def extract_application_id(name: str = "metric_name") -> str:
    """Extract the application ID, or return null for a short name."""
    return f"IF({is_full_name(name)}, substring_index({name}, '.', 1), NULL)"


def extract_executor_id(name: str = "metric_name") -> str:
    """Extract the executor ID, or return null for a short name."""
    return f"IF({is_full_name(name)}, substring_index({extract_process_id(name)}, '.', -1), NULL)"


def extract_metric_name(name: str = "metric_name") -> str:
    """Return the name without its application and executor IDs."""
    return f"IF({is_full_name(name)}, substr({name}, length({extract_process_id(name)}) + 2), {name})"


def split_metric_names(name: str = "metric_name") -> list[str]:
    """Return select expressions for ``application_id``, ``executor_id`` and ``metric``."""
    return [
        f"{extract_application_id(name)} AS application_id",
        f"{extract_executor_id(name)} AS executor_id",
        f"{extract_metric_name(name)} AS metric",
    ]


def collides_with_envelope(
    metric: str, reserved: Iterable[str] = ENVELOPE_MEMBERS
) -> str:
    """Check whether the flattened metric name collides with a reserved document member."""
    return f"(replace({metric}, '.', '_') IN ({literals(reserved)}))"


def flatten_metric_names(
    metric: str, reserved: Iterable[str] = ENVELOPE_MEMBERS
) -> str:
    """Build a metric's document key: replace dots with underscores and prefix reserved names with ``metric_``."""
    return f"concat(IF({collides_with_envelope(metric, reserved)}, 'metric_', ''), replace({metric}, '.', '_'))"
