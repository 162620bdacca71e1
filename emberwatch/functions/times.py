"""Epoch arithmetic and timestamp parsing and formatting, always in UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from emberwatch.functions.quoting import literal

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Document timestamp format, e.g. 2024-12-30T00:00:07.000+0000.
TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
_FULL_TIMESTAMP_REGEX = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}\z"

# Date format accepted by an index: yyyy[-MM[-dd[THH[:mm[:ss[.fraction]]][offset]]]].
_TIME_REGEX = r"T([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?"
_OFFSET_REGEX = r"Z|[+-]\d\d(:?[0-5]\d)?"
_OPTIONAL_TIME_REGEX = (
    rf"\A(?!0000)\d{{4}}(-\d\d(-\d\d({_TIME_REGEX}({_OFFSET_REGEX})?)?)?)?\z"
)
_TIMESTAMP_DEFAULTS = "0001-01-01T00:00:00.000"


def epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def floor_to(value: str, width: int | str) -> str:
    """Round ``value`` down to a multiple of ``width``."""
    return f"({value} - pmod({value}, {width}))"


def next_multiple(value: str, width: int | str) -> str:
    """Return the smallest multiple of ``width`` strictly greater than ``value``."""
    return f"({floor_to(value, width)} + {width})"


def bucket_index(value: str, width: int) -> str:
    """Return the index of the bucket of size ``width`` that contains ``value``. Bucket 0 starts at 0."""
    return f"({floor_to(value, width)} div {width})"


def utc_day(ms: str) -> str:
    """Convert epoch milliseconds to a UTC date."""
    return f"date_from_unix_date(CAST({bucket_index(ms, DAY_MS)} AS INT))"


def format_timestamps(timestamp: str) -> str:
    """Format a timestamp for documents. Uses ``to_json`` because ``date_format`` does not accept a time zone."""
    options = f"map('timestampFormat', {literal(TIMESTAMP_PATTERN)}, 'timeZone', 'UTC')"
    return f"""IF({timestamp} IS NULL, NULL, btrim(to_json(array({timestamp}), {options}), '["]'))"""


def parse_optional_time(text: str) -> str:
    """Parse an ISO date with optional time and offset, truncated to milliseconds, or return null if invalid.

    Omitted fields default to their lowest value, and the offset defaults to UTC.
    """
    local_datetime = f"regexp_extract({text}, '^[0-9-]+(T[0-9:.]+)?', 0)"
    padded = f"left(overlay('{_TIMESTAMP_DEFAULTS}' PLACING {local_datetime} FROM 1), {len(_TIMESTAMP_DEFAULTS)})"
    offset = f"regexp_extract(concat({text}, 'TZ'), 'T[0-9:.T]*(Z|[+-][0-9:]+)', 1)"
    timestamp = f"try_cast(concat({padded}, {offset}) AS TIMESTAMP_LTZ)"
    return f"IF({text} RLIKE {literal(_OPTIONAL_TIME_REGEX)}, {timestamp}, NULL)"


def parse_full_timestamp(text: str) -> str:
    """Parse a timestamp in the exact document format, with any offset, or return null if invalid."""
    return f"IF({text} RLIKE {literal(_FULL_TIMESTAMP_REGEX)}, {parse_optional_time(text)}, NULL)"
