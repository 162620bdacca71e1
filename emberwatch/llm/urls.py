"""URL filtering by host and path, for allowlists and blocklists of any size.

Each URL is expanded into *expressions*: a host suffix followed by a path prefix. These are joined
to the rules on a four-byte SHA-256 prefix, and matches are verified against the full digest.
Only built-in SQL functions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.frames import with_join_hint, stored
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join

_HOST_AND_PATH = "'://([^/?#]*)([^?#]*)'"


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``url`` for each page (``page_id``, ``url``).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path runs from there to ``?`` or ``#``. A row of ``rules`` (``host``, ``path``, ``verdict``) matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence,
    with ties broken by longer host and then ``block`` over ``allow``. ``rule`` is that rule's host and
    path; if no rule matches, it is null and the verdict is ``default``.

    Null URLs and URLs without ``://`` have an empty host and path. There is no limit on URL length.
    Rules without a host or verdict are ignored, and a rule without a path matches every path. Duplicate
    pages produce one row, null IDs are treated like any other ID, and empty input returns no rows.
    """
    valid_rules = rules.filter("host != '' AND verdict IS NOT NULL").selectExpr(
        f"{_ascii_lower('host')} AS rule_host",
        "coalesce(path, '') AS rule_path",
        "verdict",
    )
    valid_rules = valid_rules.distinct().selectExpr(
        "*", f"{_digest('rule_host', 'rule_path')} AS rule_digest"
    )
    valid_rules = stored(
        valid_rules.selectExpr("*", "substring(rule_digest, 1, 4) AS prefix"),
        "url-rules",
    )

    # A host suffix or path prefix can only match if some rule has that length. There are few distinct lengths.
    rule_lengths = valid_rules.selectExpr(
        "size(split(rule_host, '[.]')) AS labels", "length(rule_path) AS length"
    )
    label_counts, path_lengths = (
        f"CAST(array({', '.join(map(str, sorted(values)))}) AS ARRAY<INT>)"
        for values in rule_lengths.selectExpr(
            "collect_set(labels)", "collect_set(length)"
        ).first()
    )
    parsed = pages.select("page_id", "url").selectExpr(
        "*",
        f"{_ascii_lower(f'coalesce(regexp_extract(url, {_HOST_AND_PATH}, 1), "")')} AS host",
        f"coalesce(regexp_extract(url, {_HOST_AND_PATH}, 2), '') AS path",
    )
    expressions = (
        parsed.selectExpr(
            "*",
            f"explode_outer(filter({label_counts}, n -> n <= size(split(host, '[.]')))) AS labels",
        )
        .selectExpr(
            "*",
            f"explode_outer(filter({path_lengths}, n -> n <= length(path))) AS length",
        )
        .selectExpr(
            "*",
            f"{_digest("substring_index(host, '.', -labels)", 'left(path, length)')} AS digest",
        )
        .selectExpr("*", "substring(digest, 1, 4) AS prefix")
    )
    precedence = (
        "struct(length(rule_host || rule_path) AS length, length(rule_host) AS host_length,"
        " verdict, rule_host || rule_path AS rule)"
    )
    best_matches = aggregate(
        lookup_join(expressions, with_join_hint(valid_rules), ["prefix"], "left"),
        ["page_id", "url", "host", "path"],
        f"max({precedence}) FILTER (WHERE digest = rule_digest) AS winner",
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return best_matches.select("page_id", "host", "path", "winner.rule", verdict, "url")


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _digest(host: str, path: str) -> str:
    """Return SQL that hashes a host and path. ``#`` is a safe delimiter because neither URL part can contain it."""
    return f"unhex(sha2({host} || '#' || {path}, 256))"
