"""Span replacement in text columns."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of ``text`` with ``replacement``. ``spans`` must be sorted, disjoint code point ranges.

    Uses a Python UDF because Spark's ``substring`` rescans the text from the start for every span. Texts
    without spans are not sent to the Python worker.
    """

    def replace_in_text(value: str, row_spans: list[dict]) -> str:
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(value)]
        return replacement.join(
            value[start:end] for start, end in zip(starts, ends, strict=True)
        )

    @F.arrow_udf("string")
    def replace(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        return pa.array(
            [
                None if value is None else replace_in_text(value, row_spans)
                for value, row_spans in rows
            ],
            pa.string(),
        )

    return F.coalesce(replace(F.when(F.size(spans) > 0, text), spans), text)
