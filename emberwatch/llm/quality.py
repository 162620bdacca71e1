"""Quality filtering that rejects documents whose statistics are outliers for their language and source.

Only SQL functions are used. Texts are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from emberwatch.llm.frames import WORD_PATTERN, let, with_join_hint, stored
from emberwatch.llm.outliers import chi_square_quantile, with_robust_distances
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join

_WINDOW_WORDS = 5
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Feature expressions and their resolutions. Log and square root transforms make the ratios roughly normal,
# and additive smoothing keeps short texts from becoming outliers by chance.
FEATURES = {
    "ln((word_chars + 100) / (n_words + 20))": 0.05,
    "sqrt(n_symbols / (word_chars + 100))": 0.03,
    "sqrt((n_capitals + 3) / (word_chars + 100))": 0.04,
    "sqrt(n_dup_lines / (n_lines + 2))": 0.1,
    "sqrt(n_repeat_words / (n_words + 20))": 0.1,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated n-grams. Otherwise it is rejected as an outlier if its
    tail probability under a normal model of its cohort is below ``false_alarms``. A cohort is a language
    and source pair. Sources with fewer than ``min_cohort`` documents passing the base rules are pooled
    per language. If the pool is still too small, only the base rules apply.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    false_alarms: float = 1e-7
    min_cohort: int = 30


def judge_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate ``rules`` on ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), returning one row per input row.

    The columns are ``doc_id``, the first five counts of ``text_statistics``, ``base_failed``, ``kept``
    and the robust Mahalanobis ``distance``, which is null where no estimate applies.

    Null or empty texts have no words and fail. Long texts are not truncated. A null language or source
    is treated as a regular value. Rows with null or duplicate ids are evaluated individually, and
    identical rows get identical results. Empty input returns no rows.
    """
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    stats = stored(
        text_statistics(documents).selectExpr("*", f"{base_failed} AS base_failed"),
        "statistics",
    )
    cohorts = with_join_hint(
        stored(
            _assign_cohorts(stats.filter("NOT base_failed"), rules.min_cohort),
            "cohorts",
        )
    )
    scored = with_robust_distances(
        lookup_join(stats, cohorts, ["lang", "source", "base_failed"], "left"), FEATURES
    )
    threshold = chi_square_quantile(1 - rules.false_alarms, len(FEATURES))
    return scored.selectExpr(
        "doc_id",
        *_STATISTICS,
        "base_failed",
        f"NOT base_failed AND coalesce(distance <= {threshold}, true) AS kept",
        "round(sqrt(distance), 6) AS distance",
    )


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the following counts per text. Words are whitespace-delimited.

    - ``n_words`` and ``word_chars``: words and their total length in code points
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once
    - ``n_lines`` and ``n_capitals``: non-blank lines and letters A-Z
    """
    counts_sql = let(
        f"""named_struct(
            'n_words', size(words),
            'word_chars', length(concat_ws('', words)),
            'n_symbols', regexp_count(whole, '[#*$%&|<>]'),
            'n_dup_lines', size(lines) - size(array_distinct(lines)),
            'n_repeat_words', {_count_repeated_words("words")},
            'n_lines', size(lines),
            'n_capitals', regexp_count(whole, '[A-Z]'))""",
        whole="coalesce(text, '')",
        words=f"regexp_extract_all(whole, {WORD_PATTERN}, 0)",
        lines=rf"filter(split(whole, '\n'), line -> line RLIKE {WORD_PATTERN})",
    )
    stats = documents.select("doc_id", "lang", "source", "text").selectExpr(
        "*", f"inline(array({counts_sql}))"
    )
    stat_columns = (*_STATISTICS, "n_lines", "n_capitals")
    return stats.selectExpr(
        "doc_id",
        "lang",
        "source",
        *(f"bigint({name}) AS {name}" for name in stat_columns),
    )


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by repeated n-grams, in O(n log n).

    Each n-gram's hash and position are packed into one integer and sorted. Only n-grams that share a
    hash with a neighbour are then built as strings and compared.
    """
    packed = f"shiftleft(bigint(hash({', '.join(f'codes[i + {k}]' for k in range(_WINDOW_WORDS))})), 32) + i"
    matches_adjacent_hash = " OR ".join(
        f"shiftright(key ^ get(keys, i {sign} 1), 32) = 0" for sign in "-+"
    )
    position = "int(key & 2147483647)"
    ngram = f"concat_ws(' ', {', '.join(f'{words}[{position} + {k}]' for k in range(_WINDOW_WORDS))})"
    covered_count = let(
        f"aggregate(transform(places, (place, i) -> least({_WINDOW_WORDS}, get(places, i + 1) - place)),"
        " 0, (total, more) -> total + more)",
        codes=f"transform({words}, word -> hash(word))",
        keys=f"sort_array(transform(sequence(0, size(codes) - {_WINDOW_WORDS}), i -> {packed}))",
        suspects=f"filter(keys, (key, i) -> {matches_adjacent_hash})",
        spelled=f"sort_array(transform(suspects, key -> named_struct('gram', {ngram}, 'place', {position})))",
        places="sort_array(transform(filter(spelled, (own, i) ->"
        " own.gram = get(spelled, i - 1).gram OR own.gram = get(spelled, i + 1).gram), own -> own.place))",
    )
    return f"IF(size({words}) > {_WINDOW_WORDS}, {covered_count}, 0)"


def _assign_cohorts(valid_docs: DataFrame, min_cohort: int) -> DataFrame:
    """Map each language and source to a ``cohort``, pooling small sources and omitting undersized pools."""
    groups = aggregate(
        valid_docs, ["lang", "source", "base_failed"], "count(*) AS members"
    )
    is_large = f"members >= {min_cohort}"
    assigned = groups.selectExpr(
        "*",
        f"struct(lang, {is_large} AS own, IF({is_large}, source, NULL) AS source) AS cohort",
    )
    eligible_cohorts = aggregate(assigned, ["cohort"], "sum(members) AS total").filter(
        f"total >= {min_cohort}"
    )
    return lookup_join(assigned, eligible_cohorts, ["cohort"]).select(
        "lang", "source", "base_failed", "cohort"
    )
