"""Strict parsing and format-preserving editing of JSON strings.

Payloads remain strings from source to sink. Parsing and reserializing them would turn ``2.0`` into
``2``, changing the type that an index infers for the field.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.quoting import literal

_WHITESPACE = literal(" \t\r\n")
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Accept only standard JSON, but lift the parser's depth and length limits.
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'bad', "
    + ", ".join(
        f"'{limit}', '{2**31 - 1}'"
        for limit in ("maxNestingDepth", "maxNumLen", "maxStringLen")
    )
    + ")"
)

# The parser's limit of 50,000 UTF-16 code units per member name is not configurable. This many characters always fit.
_MAX_NAME_LENGTH = 25_000
_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'


def with_json_object(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` with ``schema``, a struct or map type, and add the result as ``output_col``.

    The result is null unless the input is exactly one complete JSON object. Spark's parser ignores
    anything after the first value, so the input is wrapped in an array between two sentinels. These
    hold a hash of the input, so the input cannot forge them. A member with an unexpected type becomes
    null without affecting the others. Names of any length are valid, but are truncated to 25,000 characters.
    """
    is_struct = schema.startswith("STRUCT<")
    element_type = schema.replace("<", "<_seal: BIGINT, ", 1) if is_struct else schema
    truncated = _truncate_long_names(json_col)
    wrapped = f"""concat('{{"found":[{{"_seal":', _seal, '}},', {truncated}, ',{{"_seal":', _seal, '}}]}}')"""
    wrapper_schema = literal(f"found ARRAY<{element_type}>, bad STRING")

    def has_sentinels(elements: str) -> str:
        checks = (
            f"try_cast(get({elements}, {index})['_seal'] AS BIGINT) = _seal"
            for index in (0, 2)
        )
        return " AND ".join([f"size({elements}) = 3", *checks])

    # After a parse error, accept the partial result only if the input parses cleanly with its members skipped.
    syntax_check = f"from_json(_json.bad, 'found ARRAY<STRUCT<_seal: BIGINT>>, bad STRING', {_STRICT_JSON_OPTIONS})"
    is_valid = f"{has_sentinels('_json.found')} AND (_json.bad IS NULL OR {syntax_check}.bad IS NULL)"
    # The generator blocks predicate pushdown, which would otherwise reparse the JSON for each filter.
    parsed = df.selectExpr("*", f"xxhash64({json_col}) AS _seal").selectExpr(
        "*",
        f"explode(array(from_json({wrapped}, {wrapper_schema}, {_STRICT_JSON_OPTIONS}))) AS _json",
    )
    value = F.expr("_json.found[1]")
    value = F.when(F.expr(is_valid), value.dropFields("_seal") if is_struct else value)
    return parsed.withColumn(output_col, value).drop("_json", "_seal")


def _truncate_long_names(text: str) -> str:
    """Truncate overlong member names. The result is valid JSON if and only if ``text`` is."""
    long_name = (
        rf'("{_CHARACTER_PATTERN}{{{_MAX_NAME_LENGTH}}}+){_CHARACTER_PATTERN}++("\s*+:)'
    )
    # Match other strings too, even unterminated ones, so a closing quote is never mistaken for an opening quote.
    pattern = literal(f"{long_name}|({_STRING_PATTERN}?)")
    return f"IF(octet_length({text}) > {_MAX_NAME_LENGTH}, regexp_replace({text}, {pattern}, '$1$2$3'), {text})"


def string_value(variant: str) -> str:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return (
        f"IF(schema_of_variant({variant}) = 'STRING', CAST({variant} AS STRING), NULL)"
    )


def number_value(variant: str, sql_type: str = "DOUBLE") -> str:
    """Cast the variant to ``sql_type`` if it is a JSON number, otherwise return null."""
    is_number = f"substring_index(schema_of_variant({variant}), '(', 1) IN ('BIGINT', 'DOUBLE', 'DECIMAL')"
    return f"IF({is_number}, try_cast({variant} AS {sql_type}), NULL)"


def parse_json_number(json: str) -> str:
    """Parse valid, compact JSON as a double, or return null if it is not a number."""
    return f"IF(contains('-0123456789', left({json}, 1)), try_cast({json} AS DOUBLE), NULL)"


def json_string(text: str) -> str:
    """Encode text as a quoted JSON string, preserving nulls."""
    return f"IF({text} IS NULL, NULL, btrim(to_json(array({text})), '[]'))"


def trim_json(json: str) -> str:
    """Strip leading and trailing whitespace from JSON text."""
    may_need_trim = f"ascii({json}) <= 32 OR NOT endswith({json}, '}}')"
    return f"IF({may_need_trim}, btrim({json}, {_WHITESPACE}), {json})"


def drop_member(json_object: str, member: str) -> str:
    """Remove a top-level ``member`` from a valid, trimmed JSON object, leaving the rest unchanged.

    The text is split on commas outside strings and scanned while tracking nesting depth, so nested
    members with the same name and matches inside strings are preserved. The common case, where the
    member comes last and holds a flat object, uses a single regex as a fast path.
    """
    quoted = f'"{member}"'
    fast_path_pattern = literal(
        rf',{re.escape(quoted)}:\{{(?:[^"{{}}]++|{_STRING_PATTERN})*+\}}\}}\z'
    )
    fast_path = f"regexp_replace({json_object}, {fast_path_pattern}, '}}')"

    body = f"substr({json_object}, 2, length({json_object}) - 2)"
    segments = f"""regexp_extract_all({body}, {literal(f'(?:[^",]++|{_STRING_PATTERN})++')}, 0)"""
    open_count = f"""length(regexp_replace(piece, {literal(_STRING_PATTERN + r'|[^"{\[]++')}, ''))"""
    close_count = f"""length(regexp_replace(piece, {literal(_STRING_PATTERN + r'|[^"}\]]++')}, ''))"""
    segment_key = (
        f"get_json_object(regexp_extract(piece, {literal(_STRING_PATTERN)}, 0), '$')"
    )
    should_drop = (
        f"IF(walk.depth = 0, {segment_key} <=> {literal(member)}, walk.dropping)"
    )
    slow_path = f"""aggregate(
        {segments},
        named_struct('depth', 0, 'dropping', false, 'kept', ''),
        (walk, piece) -> named_struct(
            'depth', walk.depth + {open_count} - {close_count},
            'dropping', {should_drop},
            'kept', IF({should_drop}, walk.kept, concat(walk.kept, ',', piece))),
        walk -> concat('{{', substr(walk.kept, 2), '}}'))"""
    # Characters in the name may also be written as Unicode escapes.
    candidate_pattern = literal(rf"{re.escape(quoted)}|\\u00[2-7]")
    return f"IF({fast_path} RLIKE {candidate_pattern}, {slow_path}, {fast_path})"


def object_with_payload(members: Mapping[str, str], key: str, payload: str) -> str:
    """Build a compact JSON object with the string ``members`` in order, then the raw JSON ``payload`` under ``key``."""
    entries = ", ".join(f"{literal(name)}, {value}" for name, value in members.items())
    # Serialize the key with a null placeholder, then strip the placeholder and the closing brace.
    with_null = f"binary(to_json(map({entries}, {key}, NULL)))"
    prefix = f"string(substr({with_null}, 1, length({with_null}) - length('null}}')))"
    return f"concat({prefix}, coalesce({payload}, 'null'), '}}')"
