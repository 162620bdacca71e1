"""Parse stored document timestamps as the index does, and repair week-based years."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.archive.editing import edit_members
from emberwatch.functions.json_text import string_value, with_json_object
from emberwatch.functions.times import (
    DAY_MS,
    parse_full_timestamp,
    parse_optional_time,
    utc_day,
)
from emberwatch.plans.grouping import shared
from emberwatch.plans.joins import merge_join
from emberwatch.session import truncate_lineage
from emberwatch.sinks.tables import Table

# A timestamp this far from stored_ts has the wrong year, rather than just being late or early.
_YEAR_SKEW_THRESHOLD_MS = 300 * DAY_MS


def parse_document_timestamps(documents: DataFrame) -> DataFrame:
    """Parse each ``timestamp`` as a date with optional time, with status ok, invalid, missing or unreadable."""
    parsed = _with_timestamp_text(documents).selectExpr(
        "*", f"{parse_optional_time('old_text')} AS parsed_ts"
    )
    status = """CASE WHEN envelope IS NULL THEN 'unreadable'
                     WHEN envelope.timestamp IS NULL OR is_variant_null(envelope.timestamp) THEN 'missing'
                     WHEN parsed_ts IS NULL THEN 'invalid' ELSE 'ok' END"""
    return parsed.selectExpr("doc_id", f"{status} AS status", "parsed_ts")


def with_repaired_year(documents: DataFrame) -> DataFrame:
    """Add the timestamp as ``old_text`` and, if it used the week-based year, its corrected value as ``new_text``.

    The week containing New Year belongs to a single week-based year, so its December dates are
    formatted with the next year, or its January dates with the previous year.
    """
    month_day = "substr(old_text, 6, 5)"
    skew_ms = (
        f"unix_millis({parse_full_timestamp('old_text')}) - unix_millis(stored_ts)"
    )
    shift = f"""CASE WHEN {month_day} BETWEEN '12-26' AND '12-31' AND {skew_ms} > {_YEAR_SKEW_THRESHOLD_MS} THEN -1
                     WHEN {month_day} BETWEEN '01-01' AND '01-03' AND {skew_ms} < -{_YEAR_SKEW_THRESHOLD_MS} THEN 1 END"""
    repaired = "concat(format_string('%04d', int(left(old_text, 4)) + shift), substr(old_text, 5))"
    with_shift = shared(_with_timestamp_text(documents).drop("envelope")).selectExpr(
        "*", f"{shift} AS shift"
    )
    return with_shift.selectExpr(
        "* EXCEPT (shift)", f"IF(shift IS NULL, NULL, {repaired}) AS new_text"
    )


def replace_timestamp(json_col: str) -> Column:
    """Set the timestamp in ``json_col`` to ``new_text`` where non-null. Only those documents are sent to Python."""

    @F.arrow_udf("STRING")
    def set_timestamps(texts: pa.Array, timestamps: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), timestamps.to_pylist(), strict=True)
        return pa.array(
            [text and _set_timestamp(text, timestamp) for text, timestamp in pairs],
            pa.string(),
        )

    return F.coalesce(
        set_timestamps(F.expr(f"IF(new_text IS NULL, NULL, {json_col})"), "new_text"),
        json_col,
    )


def repair_week_year_timestamps(documents: DataFrame, path: str) -> DataFrame:
    """Maintain a repaired copy of ``documents`` at ``path``, and return the repairs.

    The table is partitioned by ``stored_day``. Missing documents are appended first. The repairs
    are then upserted by ``doc_id``, which rewrites only the partitions around New Year.
    """
    stored_columns = [
        *documents.columns,
        f"{utc_day('unix_millis(stored_ts)')} AS stored_day",
    ]
    target = Table(documents.sparkSession, path, ["stored_day"])
    new_documents = documents
    if target.exists():
        new_documents = merge_join(
            documents, target.read().select("doc_id"), ["doc_id"], "left_anti"
        )
    target.append(new_documents.selectExpr(*stored_columns))
    repairs = truncate_lineage(
        with_repaired_year(documents).filter("new_text IS NOT NULL")
    )
    target.merge(
        repairs.withColumn("doc_json", replace_timestamp("doc_json")).selectExpr(
            *stored_columns
        ),
        ["doc_id"],
    )
    return repairs.selectExpr(
        "doc_id",
        "old_text",
        "new_text",
        f"{parse_full_timestamp('new_text')} AS repaired_ts",
    )


def _with_timestamp_text(documents: DataFrame) -> DataFrame:
    parsed = with_json_object(
        documents, "doc_json", "STRUCT<timestamp: VARIANT>", "envelope"
    )
    return parsed.selectExpr("*", f"{string_value('envelope.timestamp')} AS old_text")


def _set_timestamp(text: str, timestamp: str) -> str:
    return edit_members(
        text,
        lambda name, value: (
            name,
            json.dumps(timestamp) if name == "timestamp" else value,
        ),
    )
