"""Time unit conversions for report periods, durations and rates."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

# Nanoseconds per unit, for each unit supported in settings.
UNIT_NANOS = {
    "nanoseconds": 1,
    "microseconds": 1_000,
    "milliseconds": 1_000_000,
    "seconds": 1_000_000_000,
    "minutes": 60_000_000_000,
    "hours": 3_600_000_000_000,
    "days": 86_400_000_000_000,
}

# Default and maximum metric reporting period.
DEFAULT_PERIOD = 10
DEFAULT_UNIT = "seconds"
MAX_PERIOD = 2**31 - 1


def nanos_per(unit: str) -> int:
    """Return the number of nanoseconds in ``unit`` (case-insensitive)."""
    if unit.lower() not in UNIT_NANOS:
        raise ValueError(
            f"unknown time unit {unit!r}; use one of {', '.join(UNIT_NANOS)}"
        )
    return UNIT_NANOS[unit.lower()]


def period_in_ms(period: int | str = DEFAULT_PERIOD, unit: str = DEFAULT_UNIT) -> int:
    """Validate a report period and convert it to milliseconds, the resolution of report timestamps."""
    if (
        not re.fullmatch(r"\+?[0-9]+", str(period))
        or not 1 <= int(period) <= MAX_PERIOD
    ):
        raise ValueError(
            f"the period must be a whole number from 1 to {MAX_PERIOD}, not {period!r}"
        )
    period_ms, remainder = divmod(
        int(period) * nanos_per(unit), UNIT_NANOS["milliseconds"]
    )
    if remainder:
        raise ValueError(f"{period} {unit} is not a whole number of milliseconds")
    return period_ms


DEFAULT_PERIOD_MS = period_in_ms()


def unit_nanos(unit_col: str) -> str:
    """Map a column of unit names (case-insensitive) to nanoseconds per unit, or null for unknown units."""
    cases = " ".join(
        f"WHEN '{name}' THEN {nanos}L" for name, nanos in UNIT_NANOS.items()
    )
    return f"CASE translate({unit_col}, '{ascii_uppercase}', '{ascii_lowercase}') {cases} END"


def convert_durations(nanos: str, unit: str = "milliseconds") -> str:
    """Convert a duration from nanoseconds to ``unit``."""
    return f"({nanos} / {nanos_per(unit)}D)"


def convert_rates(per_second: str, unit: str = "seconds") -> str:
    """Convert a per-second rate to a rate per ``unit``."""
    return f"({per_second} * {nanos_per(unit) / UNIT_NANOS['seconds']}D)"
