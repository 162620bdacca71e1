"""Parse, migrate and deduplicate documents stored in the legacy format."""

from __future__ import annotations

import math
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.archive.editing import edit_members
from emberwatch.functions.json_text import number_value, string_value, with_json_object
from emberwatch.functions.quoting import literal
from emberwatch.functions.times import parse_full_timestamp
from emberwatch.functions.units import nanos_per
from emberwatch.operators.documents import (
    EVENT_DOC_TYPE,
    LEGACY_FORMAT,
    build_index_action,
)
from emberwatch.operators.event_documents import LEGACY_STAGE_KEY, STAGE_KEY
from emberwatch.operators.metric_documents import RATE_FIELDS, STATISTIC_FIELDS
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join
from emberwatch.session import truncate_lineage
from emberwatch.sinks.bulk import DEFAULT_REQUEST_SIZE, bulk_requests, pack_requests
from emberwatch.sinks.index import DEFAULT_HOST, DEFAULT_PORT, bulk_path, index_url
from emberwatch.sinks.tables import Table

# Divisor that was applied to the statistics in legacy documents.
_DURATION_SCALE = nanos_per(LEGACY_FORMAT.duration_unit)


def restore_metric_readings(documents: DataFrame) -> DataFrame:
    """Parse stored metric documents into typed readings, restoring statistics to their original scale.

    Documents do not record their metric type, so ``shape`` is inferred from the payload structure.
    """
    metrics = _with_payload(
        documents.filter(f"doc_type != '{EVENT_DOC_TYPE}'")
    ).selectExpr(
        "*",
        "IF(shape IN ('timer', 'histogram', 'meter'), payload, NULL) AS summary",
        f"{string_value('members.timestamp')} AS time_text",
    )
    return metrics.filter(
        "payload IS NOT NULL AND NOT is_variant_null(payload)"
    ).selectExpr(
        "doc_id",
        "doc_type",
        "shape",
        f"{string_value('members.applicationId')} AS application_id",
        f"{string_value('members.executorId')} AS executor_id",
        f"{parse_full_timestamp('time_text')} AS ts",
        f"{number_value('payload')} AS number_value",
        f"{number_value(_variant_field_sql('summary', 'count'), 'BIGINT')} AS total",
        *(
            f"{number_value(_variant_field_sql('summary', name))} AS {column}"
            for column, name in RATE_FIELDS.items()
        ),
        *(
            f"{number_value(_variant_field_sql('summary', name))} * {_DURATION_SCALE} AS {column}"
            for column, name in STATISTIC_FIELDS.items()
        ),
    )


def correct_documents(documents: DataFrame) -> DataFrame:
    """Add the required ``correction`` type and the corrected ``document``. Both are null for unparseable documents.

    Renames the misspelt stage key and restores the original histogram scale. All other text is preserved verbatim.
    """

    @F.arrow_udf("STRING")
    def correct_document_udf(texts: pa.Array, histogram_names: pa.Array) -> pa.Array:
        return pa.array(
            map(_correct_document, texts.to_pylist(), histogram_names.to_pylist()),
            pa.string(),
        )

    def rescaled_statistic_sql(name: str) -> str:
        value_sql = number_value(_variant_field_sql("payload", name))
        return f"IF(correction = 'rescaled', {value_sql} * {_DURATION_SCALE}, NULL) AS histogram_{name}"

    classified = _with_payload(documents).selectExpr(
        *documents.columns,
        f"""CASE WHEN members IS NULL THEN NULL WHEN map_contains_key(members, '{LEGACY_STAGE_KEY}') THEN 'renamed'
                 WHEN shape = 'histogram' THEN 'rescaled' ELSE 'none' END AS correction""",
        rescaled_statistic_sql("mean"),
        rescaled_statistic_sql("max"),
        "IF(shape = 'histogram', doc_type, NULL) AS _histogram",
    )
    # Pass JSON to the Python UDF only for documents that need correction.
    corrected_json = correct_document_udf(
        F.expr("IF(correction != 'none', doc_json, NULL)"), "_histogram"
    )
    unchanged_json = F.expr("IF(correction = 'none', doc_json, NULL)")
    return classified.withColumn(
        "document", F.coalesce(corrected_json, unchanged_json)
    ).drop("_histogram")


def migrate_stored_documents(
    documents: DataFrame,
    output: str,
    host: str = DEFAULT_HOST,
    port: str | int = DEFAULT_PORT,
    request_size: int = DEFAULT_REQUEST_SIZE,
) -> DataFrame:
    """Prepare an export for reindexing into indexes of the same name on a current-version server.

    Writes three tables under ``output``: ``documents`` (returned), ``requests`` (bulk bodies whose
    actions have IDs but no types) and ``unreadable``. A rerun starts from the export and overwrites
    all three, so corrections are never applied twice.
    """
    spark = documents.sparkSession
    corrected = truncate_lineage(
        correct_documents(documents).withColumn(
            "doc_json", F.expr("IF(correction IS NULL, doc_json, NULL)")
        )
    )
    Table(spark, f"{output}/unreadable").replace(
        corrected.filter("correction IS NULL").selectExpr(*documents.columns)
    )
    migrated = Table(spark, f"{output}/documents").replace(
        corrected.filter("correction IS NOT NULL").selectExpr(
            "doc_id",
            "index_name",
            "correction",
            "histogram_mean",
            "histogram_max",
            "document",
        )
    )
    pairs = build_reindex_pairs(
        migrated, index_url(literal(host), literal(str(port)), "index_name")
    )
    requests_table = Table(spark, f"{output}/requests", bulky=True)
    packed = pack_requests(pairs, ["doc_id"], migrated.count(), request_size)
    requests_table.replace(
        bulk_requests(*packed, run=f"{requests_table.path} {requests_table.version()}")
    )
    return migrated


def build_reindex_pairs(documents: DataFrame, index_url_sql: str) -> DataFrame:
    """Build bulk action/document pairs, with an ID but no type, for the index at SQL expression ``index_url_sql``."""
    return documents.selectExpr(
        "doc_id",
        f"concat({index_url_sql}, '{bulk_path()}') AS url",
        f"{build_index_action(_id='doc_id')} AS action_line",
        # Safe to replace: in valid JSON, a raw newline can only be whitespace.
        r"replace(document, '\n', ' ') AS document",
    )


def remove_resent_documents(documents: DataFrame, output: str) -> DataFrame:
    """Deduplicate identical documents, keeping the earliest, and return one summary row per group.

    Writes the ``kept`` and ``removed`` tables under ``output``. Each removed row includes its ``kept_doc_id``.
    """
    groups, duplicates = find_duplicate_documents(documents)
    removed = Table(documents.sparkSession, f"{output}/removed").replace(duplicates)
    Table(documents.sparkSession, f"{output}/kept").replace(
        documents.join(removed, "doc_id", "left_anti")
    )
    return groups.selectExpr(
        "kept_doc_id AS doc_id", "index_name", "doc_type", "copies", "last_stored_ts"
    )


def find_duplicate_documents(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the groups of identical documents and a mapping from each duplicate ``doc_id`` to its ``kept_doc_id``.

    The earliest document in each group is kept. Documents are compared by SHA-256 hash to avoid
    shuffling their text. A document with null text is never a duplicate.
    """
    dedup_keys = ["index_name", "doc_type", "fingerprint"]
    fingerprints = truncate_lineage(
        documents.selectExpr(
            "* EXCEPT (doc_json)",
            "coalesce(sha2(doc_json, 256), string(doc_id)) AS fingerprint",
        )
    )
    groups = aggregate(
        fingerprints,
        dedup_keys,
        "min(struct(stored_ts, doc_id)).doc_id AS kept_doc_id",
        "count(*) AS copies",
        "max(stored_ts) AS last_stored_ts",
    )
    duplicates = lookup_join(
        fingerprints, groups.filter("copies > 1"), dedup_keys
    ).filter("doc_id != kept_doc_id")
    return groups, duplicates.select("doc_id", "kept_doc_id")


def _variant_field_sql(variant: str, name: str) -> str:
    return f"""try_variant_get({variant}, '$["{name}"]')"""


def _with_payload(documents: DataFrame) -> DataFrame:
    """Add each document's top-level ``members``, its ``payload`` (keyed by ``doc_type``) and the payload ``shape``."""
    has_statistics = (
        f"{_variant_field_sql('payload', STATISTIC_FIELDS['p50'])} IS NOT NULL"
    )
    has_rates = f"{_variant_field_sql('payload', RATE_FIELDS['mean_rate'])} IS NOT NULL"
    shape_sql = f"""CASE WHEN {number_value('payload')} IS NOT NULL THEN 'number'
                     WHEN {has_statistics} AND {has_rates} THEN 'timer'
                     WHEN {has_statistics} THEN 'histogram' WHEN {has_rates} THEN 'meter' ELSE 'other' END"""
    parsed = with_json_object(documents, "doc_json", "MAP<STRING, VARIANT>", "members")
    return parsed.selectExpr(
        "*", "try_element_at(members, doc_type) AS payload", f"{shape_sql} AS shape"
    )


def _correct_document(text: str | None, histogram_name: str | None) -> str | None:
    def correct_member(name: str, value: str) -> tuple[str, str]:
        scaled = (
            edit_members(value, _rescale_statistic) if name == histogram_name else value
        )
        return STAGE_KEY if name == LEGACY_STAGE_KEY else name, scaled

    return None if text is None else edit_members(text, correct_member)


def _rescale_statistic(name: str, value: str) -> tuple[str, str]:
    if name not in STATISTIC_FIELDS.values() or value[0] not in "-0123456789":
        return name, value
    scaled = float(value) * _DURATION_SCALE
    return name, (
        repr(scaled)
        if math.isfinite(scaled)
        else f"{Decimal(value) * _DURATION_SCALE:E}"
    )
