"""Aggregation, repartitioning and deduplication helpers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.plans import sizes


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and apply ``agg_exprs``, both given as SQL expressions as in ``selectExpr``."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def spread(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by the SQL expressions in ``keys``, with enough partitions for about ``row_count`` rows.

    Spark sizes partitions by compressed bytes. Telemetry compresses so well that this would leave one
    partition per core, each growing with the input. A subsequent step that groups by ``keys`` reuses this
    shuffle. Small inputs are returned unchanged and rely on that step's own shuffle.
    """
    if row_count <= sizes.TASK_ROWS:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        math.ceil(row_count / (sizes.TASK_ROWS * cores)) * cores, *map(F.expr, keys)
    )


def shared(shuffled: DataFrame) -> DataFrame:
    """Block predicate pushdown so all consumers of a shuffled DataFrame reuse the same shuffle files.

    Spark only reuses an exchange when the plans below it are identical. Filters pushed down from
    different consumers make them differ, so each consumer would scan and parse the source again.
    Passing the rows through a no-op generator prevents this, as filters on its output cannot be pushed down.
    """
    return shuffled.selectExpr("inline(array(struct(*)))")


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows using a single shuffle shared by all consumers.

    Map-side partial aggregation removes duplicates before the shuffle, so heavily repeated rows cause no skew.
    """
    return shared(df.distinct())
