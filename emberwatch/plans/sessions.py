"""Gap-based sessionization of activity spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def sessionize(spans: DataFrame, keys: Sequence[str], gap_ms: int | str) -> DataFrame:
    """Add ``session_ms``, the session start time, to each span ``[start_ms, end_ms]``.

    Spans with the same key share a session if they overlap or are at most ``gap_ms`` apart.
    Pre-aggregate events into time buckets of ``gap_ms``. A bucket never contains two sessions, and the
    row count per key is then bounded by the number of buckets it spans, regardless of event volume.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY start_ms RANGE BETWEEN UNBOUNDED PRECEDING AND"
    max_previous_end = f"max(end_ms) OVER ({window} 1 PRECEDING)"
    return spans.selectExpr(
        "*", f"IF(start_ms - {max_previous_end} <= {gap_ms}, NULL, start_ms) AS _opens"
    ).selectExpr(
        *spans.columns, f"max(_opens) OVER ({window} CURRENT ROW) AS session_ms"
    )
