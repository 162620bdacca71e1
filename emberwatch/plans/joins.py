"""Skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.plans import sizes


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small and otherwise splits skewed partitions. Skew
    join optimization requires a dedicated shuffle on both sides and no operator that depends on the
    join's partitioning, so it is lost when an adjacent step groups by the same keys. A null-safe
    comparison partitions by derived expressions, so the join always qualifies.
    """
    aliases = {key: f"_key_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def hint_hash_join(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Hint a hash join for the lookup side of a ``lookup_join``, which has at most ``row_count`` rows.

    The large side is then streamed. Without the hint, Spark would sort it once ``lookup_df`` is too large to broadcast.
    """
    return lookup_df.hint(
        "broadcast" if row_count <= sizes.BROADCAST_ENTRIES else "shuffle_hash"
    )


def merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two inputs that both scale with data volume, on evenly distributed keys.

    Spark underestimates the size of compressed telemetry, so the hint prevents it from broadcasting either side.
    """
    return left.join(right.hint("merge"), list(keys), how)
