"""An inverted trigram index, with Boolean queries derived from regular expressions.

See Cox, "Regular expression matching with a trigram index", 2012. A trigram is three UTF-8 bytes
with A-Z lower-cased, packed into an integer.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberwatch.llm.words import concat_texts, to_list_array, run_bounds, slice_batches
from emberwatch.plans.grouping import aggregate

# Stop enumerating a subpattern's exact matches once there are more than this many.
_MAX_STRINGS = 16


@dataclass(frozen=True)
class TrigramQuery:
    """Boolean query that combines ``terms`` with ``operator`` (AND or OR). Each term is a trigram or a subquery."""

    operator: str
    terms: frozenset[TrigramQuery | int]

    def trigrams(self) -> set[int]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, int) else term.trigrams()
                for term in self.terms
            )
        )

    def sql(self, predicates: Mapping[int, str]) -> str:
        """Render the query as SQL, given ``predicates`` that test for the presence of each trigram."""
        clauses = sorted(
            predicates[term] if isinstance(term, int) else term.sql(predicates)
            for term in self.terms
        )
        return f"({f' {self.operator} '.join(clauses)})"


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a query satisfied by every text that ``pattern`` matches under ``re.ASCII``.

    Returns None if no required trigrams can be derived.
    """
    return _to_query(_analyse_sequence(syntax.parse(pattern, re.ASCII)))


def build_trigram_index(
    documents: DataFrame, trigrams: Collection[int] | None = None
) -> DataFrame:
    """Build posting lists (``trigram``, ``doc_ids``) from ``documents`` (``doc_id``, ``text``).

    Postings are built per batch, so a common trigram has many short lists that are never merged.
    Only ``trigrams`` are indexed; pass None to index them all, so the index works for any pattern.
    """
    selected = None if trigrams is None else np.array(sorted(trigrams), np.int64)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.full(1 << 24, selected is None)
        if selected is not None:
            trigram_mask[selected] = True
        for batch in batches:
            postings = [
                _extract_postings(chunk, trigram_mask)
                for chunk in slice_batches([batch])
            ]
            codes, ids = map(np.concatenate, zip(*postings, strict=True))
            order = np.argsort(codes, kind="stable")
            bounds = run_bounds(codes[order])
            yield pa.record_batch(
                {
                    "trigram": codes[order[bounds[:-1]]],
                    "doc_ids": to_list_array(ids[order], np.diff(bounds)),
                }
            )

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    return texts.mapInArrow(build_postings, "trigram INT, doc_ids ARRAY<BIGINT>")


def search_index(index: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return the ``doc_id`` of each document matching any of ``queries``, with the matching query keys as ``met``."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    if not trigrams:
        return index.sparkSession.createDataFrame([], "doc_id BIGINT, met ARRAY<INT>")
    trigrams_sql = ", ".join(map(str, trigrams))
    postings = index.filter(f"trigram IN ({trigrams_sql})")
    bit_postings = postings.selectExpr(
        f"int(array_position(array({trigrams_sql}), trigram)) - 1 AS bit", "doc_ids"
    )
    bitmask_exprs = [
        f"bit_or(IF(bit div 64 = {mask_index}, shiftleft(1L, bit % 64), 0)) AS held_{mask_index}"
        for mask_index in range(len(trigrams) // 64 + 1)
    ]
    doc_bitmasks = aggregate(
        bit_postings.selectExpr("bit", "explode(doc_ids) AS doc_id"),
        ["doc_id"],
        *bitmask_exprs,
    )
    predicates = {
        trigram: f"getbit(held_{bit // 64}, {bit % 64}) = 1"
        for bit, trigram in enumerate(trigrams)
    }
    matched_keys_sql = ", ".join(
        f"IF({query.sql(predicates)}, {key}, NULL)" for key, query in queries.items()
    )
    return doc_bitmasks.selectExpr(
        "doc_id", f"array_compact(array({matched_keys_sql})) AS met"
    ).filter("size(met) > 0")


def _extract_postings(
    batch: pa.RecordBatch, trigram_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (trigram, doc_id) pairs for the trigrams in ``trigram_mask``, as parallel arrays."""
    data, offsets = concat_texts(batch["text"])
    codes = np.ndarray(offsets[-1], "<u4", data.lower(), strides=(1,)) & 0xFFFFFF
    positions = np.flatnonzero(trigram_mask[codes[1:]]) + 1
    row = np.searchsorted(offsets, positions, "right") - 1
    pairs = np.sort((row << 24 | codes[positions])[positions + 3 < offsets[row + 1]])
    pairs = pairs[run_bounds(pairs)[:-1]]
    return (pairs & 0xFFFFFF).astype(np.int32), batch["doc_id"].to_numpy()[pairs >> 24]


# Analysis result for a subpattern: the exact strings it matches, a query they all satisfy, or None if unknown.
_MatchInfo = set[bytes] | TrigramQuery | None


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Analyse a concatenation, taking cross products of adjacent string sets while small, as trigrams span nodes."""
    segments: list[_MatchInfo] = []
    strings = {b""}
    for node in nodes:
        match_info = _analyse_node(*node)
        if not isinstance(match_info, set):
            segments += [strings, match_info]
            strings = {b""}
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            segments.append(strings)
            strings = match_info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in match_info}
    return _all_of(map(_to_query, [*segments, strings])) if segments else strings


def _analyse_node(opcode: object, value: object) -> _MatchInfo:
    match opcode, value:
        case syntax.LITERAL, code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_STRINGS:
            return _analyse_alternation(
                [_analyse_node(syntax.LITERAL, code) for code in range(low, high + 1)]
            )
        case syntax.IN, members:
            return _analyse_alternation([_analyse_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, flags, _, subpattern) if not flags & re.UNICODE:
            return _analyse_sequence(subpattern)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            subpattern,
        ):
            if min_count:
                return _to_query(_analyse_sequence([*subpattern] * min(min_count, 3)))
            return (
                _analyse_alternation([{b""}, _analyse_sequence(subpattern)])
                if max_count == 1
                else None
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
    return None


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(strings := set().union(*branches)) <= _MAX_STRINGS
    ):
        return strings
    return _any_of(map(_to_query, branches))


def _to_query(known: _MatchInfo) -> TrigramQuery | None:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(int.from_bytes(text[i : i + 3], "little") for i in range(len(text) - 2))
        for text in known
    )


def _all_of(terms: Iterable[TrigramQuery | int | None]) -> TrigramQuery | None:
    required_terms = frozenset(terms) - {None}
    return TrigramQuery("AND", required_terms) if required_terms else None


def _any_of(terms: Iterable[TrigramQuery | None]) -> TrigramQuery | None:
    alternatives = frozenset(terms)
    return None if None in alternatives else TrigramQuery("OR", alternatives)
