"""Apply a lightweight sequential function to many groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def walk_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    step: Callable[[Iterator[tuple]], Iterator[tuple]],
    results: str,
) -> DataFrame:
    """Stream each group's rows through ``step`` in ``order``; return the grouping and ``results`` columns.

    ``step`` takes tuples of the non-grouping columns and yields tuples matching the DDL schema
    ``results``. Unlike ``applyInPandas``, this never materializes a group in memory and has no fixed
    per-group overhead. Spark does the partitioning and sorting.
    """
    schema = StructType(
        [*(rows.schema[name] for name in group), *StructType.fromDDL(results)]
    )
    arrow_schema = to_arrow_schema(schema)
    num_key_cols = len(group)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            )
        )
        output_rows = (
            (*key, *result)
            for key, group_rows in groupby(input_rows, lambda row: row[:num_key_cols])
            for result in step(row[num_key_cols:] for row in group_rows)
        )
        for output_batch in batched(output_rows, _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(zip(*output_batch, strict=True)), schema=arrow_schema
            )

    reordered = rows.selectExpr(*group, f"* EXCEPT ({', '.join(group)})")
    return (
        reordered.repartition(*group)
        .sortWithinPartitions(*group, *order)
        .mapInArrow(process_partition, schema)
    )
