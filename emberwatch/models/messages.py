"""Template mining for failure messages, to group failures that differ only in variable values.

Recognisable values, such as paths, hosts and numbers, are masked by regex first. The remaining
variable tokens are learnt from the messages: a position with many distinct tokens between the same
neighbours becomes a wildcard. No pairwise comparison of messages is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.functions.quoting import literal
from emberwatch.operators.events import failed_tasks
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join
from emberwatch.session import truncate_lineage

_UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_HEXADECIMAL = r"0x\p{XDigit}+|(?=\d*[a-f])(?=[a-f]*\d)[0-9a-f]{8,}"

# Maps each placeholder to the regex it replaces. Earlier entries take precedence.
_MASKS = {
    "<url>": r"\b[A-Za-z][\w+.-]{0,30}://[^\s,;)]+",
    "<text>": r""""[^"\n]*"|(?<!\w)'[^'\n]*'""",
    "<path>": r"(?<![\w/])/[^\s,;:()]+",
    "<id>": rf"\b(?:{_UUID}|{_HEXADECIMAL})\b",
    "<host>": r"(?<![\w.-])(?:[a-z0-9-]++\.(?=\w)){2,}+[a-z0-9-]++(?!\w)(?::\d+)?",
    "<n>": r"(?<!\w)-\d+(?:\.\d+)?|\d+(?:\.\d+)?",
}
_WILDCARD = "<*>"

# A stack trace's root-cause exception, and the method that threw it (without package or line number).
_LAST_CAUSE = "substring_index(stack_trace, 'Caused by: ', -1)"
_ROOT_CLASS = rf"nullif(regexp_extract({_LAST_CAUSE}, r'\A[\w.$]+', 0), '')"
_ORIGIN = (
    rf"substring_index(regexp_extract({_LAST_CAUSE}, r'\sat ([^\s(]+)\(', 1), '.', -2)"
)

_FAULT_KEYS = ("reason", "class_name", "root_class", "origin")


def failure_message_templates(
    event_lines: DataFrame, min_variants: int = 3
) -> DataFrame:
    """Group failures by reason, exception classes, origin and message ``template``, with counts and an example.

    A token position becomes a wildcard once it has at least ``min_variants`` distinct values.
    """
    fields = (
        "end_reason",
        "class_name",
        "description",
        "stack_trace",
        "host_name",
        "ingest_ts",
    )
    message_expr = (
        r"coalesce(description, regexp_extract(stack_trace, r'\A[\w.$]+: (.*)', 1), '')"
    )
    masked_expr = message_expr
    for placeholder, regex in _MASKS.items():
        masked_expr = (
            f"regexp_replace({masked_expr}, {literal(regex)}, '{placeholder}')"
        )
    failures = truncate_lineage(
        failed_tasks(event_lines, *fields).selectExpr(
            "coalesce(end_reason, '') AS reason",
            "coalesce(class_name, '') AS class_name",
            f"coalesce({_ROOT_CLASS}, class_name, '') AS root_class",
            f"coalesce({_ORIGIN}, '') AS origin",
            rf"trim(regexp_replace({masked_expr}, r'\s+', ' ')) AS pattern",
            "sha2(concat_ws(' ', class_name, pattern), 256) AS pattern_id",
            f"{message_expr} AS message",
            "log_id",
            "host_name",
            "ingest_ts",
        )
    )
    templates = _learn_templates(
        failures.selectExpr("pattern_id", "class_name", "pattern").distinct(),
        min_variants,
    )
    failure_groups = aggregate(
        lookup_join(failures, templates, ["pattern_id"]),
        [*_FAULT_KEYS, "template"],
        "count(*) AS failures",
        "count(DISTINCT log_id) AS logs",
        "count(DISTINCT host_name) AS hosts",
        "min(ingest_ts) AS first_ts",
        "max(ingest_ts) AS last_ts",
        "min(message) AS example",
    )
    return failure_groups.selectExpr(
        f"hex(xxhash64({', '.join(_FAULT_KEYS)}, template)) AS template_id", "*"
    )


def _learn_templates(patterns: DataFrame, min_variants: int) -> DataFrame:
    """Map each ``pattern_id`` to a ``template``. A wildcard needs an adjacent token that starts with a letter."""
    context_expr = """transform(words, (word, place) -> struct(
        word, place, size(words) AS length, get(words, place - 1) AS before, get(words, place + 1) AS after))"""
    tokens = patterns.selectExpr(
        "pattern_id", "class_name", "split(pattern, ' ') AS words"
    ).selectExpr("pattern_id", "class_name", f"inline({context_expr})")
    context_keys = ["class_name", "length", "place", "before", "after"]
    candidates = tokens.filter(r"concat_ws(' ', before, after) RLIKE r'(?:\A| )\p{L}'")
    wildcards = aggregate(
        candidates, context_keys, "count(DISTINCT word) AS variants"
    ).filter(f"variants >= {min_variants}")
    token_expr = f"struct(place, IF(variants IS NULL, word, '{_WILDCARD}') AS word)"
    return aggregate(
        lookup_join(tokens, wildcards, context_keys, "left"),
        ["pattern_id"],
        f"concat_ws(' ', sort_array(collect_list({token_expr})).word) AS template",
    )
