"""Point-in-interval range joins, and splitting intervals at calendar boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from emberwatch.functions.times import floor_to, bucket_index

# Cell widths: about 4 seconds, 2 minutes, 70 minutes, 37 hours and 50 days. Each spans 32 cells of the level below.
_FAN_OUT = 32
_CELL_MS = tuple(4096 * _FAN_OUT**level for level in range(5))


def split_intervals(
    intervals: DataFrame, start: str, end: str, width_ms: int
) -> DataFrame:
    """Split each non-empty interval ``[start, end)`` at multiples of ``width_ms``, returning one row per segment."""
    boundaries = f"sequence({floor_to(start, width_ms)}, {end} - 1, {width_ms})"
    return intervals.selectExpr("*", f"explode({boundaries}) AS _border").selectExpr(
        f"* EXCEPT ({start}, {end}, _border)",
        f"greatest({start}, _border) AS {start}",
        f"least({end}, _border + {width_ms}) AS {end}",
    )


def explode_boundaries(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Emit two rows per interval, giving the ``change`` (1 or -1) in the open interval count at ``at_ms``."""
    boundaries = f"array(named_struct('at_ms', {start}, 'change', 1), named_struct('at_ms', {end}, 'change', -1))"
    return intervals.selectExpr(*keys, f"inline({boundaries})")


def explode_points_to_cells(points: DataFrame, timestamp_ms: str) -> DataFrame:
    """Explode each point into one row per ``level``, with the ``cell`` that contains it.

    Aggregate the result by ``level``, ``cell`` and ``exact_ms``, which is set only on the finest
    level, and join it to ``explode_intervals_to_cells`` on ``level`` and ``cell``. After dropping the
    rows whose ``exact_ms`` is outside the interval, each point of an interval is in exactly one row.
    An interval of any length therefore joins to a few dozen pre-aggregated rows instead of every point.
    """
    cells = ", ".join(bucket_index(timestamp_ms, width) for width in _CELL_MS)
    return points.selectExpr(
        "*", f"posexplode(array({cells})) AS (level, cell)"
    ).selectExpr("*", f"IF(level = 0, {timestamp_ms}, NULL) AS exact_ms")


def explode_intervals_to_cells(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Cover each interval ``[start, end]`` with the fewest cells; only finest-level cells may extend past it."""

    def is_contained_expr(cell: str, width: int) -> str:
        return f"({cell} * {width} >= {start} AND ({cell} + 1) * {width} - 1 <= {end})"

    level_exprs = []
    for level, width in enumerate(_CELL_MS):
        first = bucket_index(start, width)
        last = bucket_index(end, width)
        is_eligible = is_contained_expr("c", width) if level else "true"
        if width == _CELL_MS[-1]:
            level_exprs.append(f"filter(sequence({first}, {last}), c -> {is_eligible})")
        else:
            edge_cells = (
                f"array_union(sequence({first}, least({last}, {first} + {_FAN_OUT})),"
                f" sequence(greatest({first}, {last} - {_FAN_OUT}), {last}))"
            )
            covered_by_parent = is_contained_expr(
                bucket_index("c", _FAN_OUT), width * _FAN_OUT
            )
            level_exprs.append(
                f"filter({edge_cells}, c -> {is_eligible} AND NOT {covered_by_parent})"
            )
    return (
        intervals.filter(f"{start} <= {end}")
        .selectExpr(
            "*", f"posexplode(array({', '.join(level_exprs)})) AS (level, _cells)"
        )
        .selectExpr("* EXCEPT (_cells)", "explode(_cells) AS cell")
    )
