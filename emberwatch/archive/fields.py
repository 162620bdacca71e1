"""Analyse the indexed fields of stored documents: types, mapping conflicts and terms.

Field paths use dot notation, and arrays are flattened into their elements. No built-in Spark
expression traverses arbitrarily nested documents, so a small UDF extracts each document's
fields. Counting, ranking and comparison run natively in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.archive.editing import parse_json_object
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join
from emberwatch.session import truncate_lineage

# The only member mapped as a date. All other strings are indexed as exact terms.
_DATE_MEMBER = "timestamp"
_TYPE_NAMES = {
    dict: "object",
    str: "string",
    bool: "boolean",
    int: "long",
    Decimal: "long",
    float: "double",
}


def infer_field_types(documents: DataFrame) -> DataFrame:
    """Infer the mapped types of leaf fields per index and document type, with counts and first-seen timestamps."""
    return aggregate(
        _explode_fields(documents, _extract_leaf_types, "field_type"),
        ["index_name", "doc_type", "field_path", "field_type"],
        "count(*) AS documents",
        "min(stored_ts) AS first_stored_ts",
    )


def field_type_conflicts(documents: DataFrame) -> DataFrame:
    """Find fields whose type conflicts with the index mapping set by the first document containing that path."""
    field_keys = ["index_name", "field_path"]
    field_types = truncate_lineage(
        _explode_fields(documents, _extract_value_types, "found_type").drop("doc_type")
    )
    first_seen = aggregate(
        field_types,
        [*field_keys, "found_type"],
        "min(struct(stored_ts, doc_id, found_type)) AS sighting",
    )
    conflicts = aggregate(
        first_seen, field_keys, "min(sighting) AS mapped", "count(*) AS types"
    ).filter("types > 1")
    return (
        lookup_join(field_types, conflicts, field_keys)
        .filter("found_type != mapped.found_type")
        .selectExpr(
            "doc_id",
            "field_path",
            "found_type",
            "index_name",
            "mapped.found_type AS mapped_type",
            "mapped.doc_id AS first_doc_id",
        )
    )


def exact_term_facets(documents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` terms per index and string field, ranked by document frequency.

    Spark also applies the limit before the shuffle, so a high-cardinality field cannot overload a single task.
    """
    term_counts = aggregate(
        _explode_fields(documents, _extract_terms, "term"),
        ["index_name", "field_path", "term"],
        "count(*) AS documents",
    )
    rank_sql = "row_number() OVER (PARTITION BY index_name, field_path ORDER BY documents DESC, term)"
    return term_counts.selectExpr(
        "index_name", "field_path", f"{rank_sql} AS term_rank", "term", "documents"
    ).filter(f"term_rank <= {top_n}")


def _explode_fields(
    documents: DataFrame,
    extract: Callable[[dict], Iterator[tuple[str, str]]],
    value_col: str,
) -> DataFrame:
    """Return one row per parseable document and distinct extracted pair, as ``field_path`` and ``value_col``."""

    @F.arrow_udf("ARRAY<ARRAY<STRING>>")
    def extract_fields_udf(texts: pa.Array) -> pa.Array:
        pairs_per_doc = (
            set(extract(parse_json_object(text) or {})) for text in texts.to_pylist()
        )
        # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
        encoded = [
            [[part.encode(errors="replace") for part in pair] for pair in pairs]
            for pairs in pairs_per_doc
        ]
        return pa.array(encoded, pa.list_(pa.list_(pa.string())))

    return documents.withColumn(
        "_fact", F.explode(extract_fields_udf("doc_json"))
    ).selectExpr(
        "* EXCEPT (doc_json, _fact)",
        "_fact[0] AS field_path",
        f"_fact[1] AS {value_col}",
    )


def _walk_fields(
    document: dict, excluded_name: str | None = None
) -> Iterator[tuple[str, str, object]]:
    """Yield (path, member name, value), flattening arrays and skipping nulls and subtrees named ``excluded_name``."""
    stack = [(name, name, value) for name, value in document.items()]
    while stack:
        path, name, value = stack.pop()
        if value is None or name == excluded_name:
            continue
        if isinstance(value, list):
            stack.extend((path, name, element) for element in value)
            continue
        yield path, name, value
        if isinstance(value, dict):
            stack.extend(
                (f"{path}.{child_name}", child_name, child)
                for child_name, child in value.items()
            )


def _extract_leaf_types(document: dict) -> Iterator[tuple[str, str]]:
    for path, name, value in _walk_fields(document):
        if not isinstance(value, dict):
            yield path, "date" if name == _DATE_MEMBER else _TYPE_NAMES[type(value)]


def _extract_value_types(document: dict) -> Iterator[tuple[str, str]]:
    return (
        (path, _TYPE_NAMES[type(value)])
        for path, _, value in _walk_fields(document, _DATE_MEMBER)
    )


def _extract_terms(document: dict) -> Iterator[tuple[str, str]]:
    return (
        (path, value)
        for path, name, value in _walk_fields(document)
        if isinstance(value, str) and name != _DATE_MEMBER
    )
