"""Curriculum data mixing, with source weights that change over the course of training.

A source's *schedule* is a piecewise linear weight function with evenly spaced knots from the start of
training to the end. Its integral is the source's cumulative *demand* in words. Each source's documents
are queued in a seeded random order, repeated every epoch. A document is positioned where demand reaches
its midpoint, and sorting by position interleaves the sources. Only SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.quoting import identifier
from emberwatch.llm.frames import (
    WORD_PATTERN,
    deduplicate_by_doc_id,
    let,
    with_join_hint,
    stored,
)
from emberwatch.plans.chunks import chunk_by
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join
from emberwatch.plans.scans import with_row_number, with_running_aggregates, running_sum

# Number of documents re-sorted shortest first, starting at the one that crosses the source's target.
_CLOSING_DOCUMENTS = 256


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` to sources round-robin, in code point order with the null source last."""
    sources = (
        documents.select("source")
        .distinct()
        .selectExpr("*", "0 AS corpus", "source IS NULL AS unnamed")
    )
    ranked = with_row_number(
        stored(sources, "sources"), ["corpus"], ["unnamed", "source"], "rank"
    )
    schedules_sql = f"array({', '.join(map(_double_array_sql, schedules))})"
    return ranked.selectExpr(
        "source", f"{schedules_sql}[int(rank % {len(schedules)})] AS weights"
    )


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``, ``source``) with its ``positions`` in the training mix.

    A total of ``budget`` times the corpus word count is allocated to sources in proportion to the mean
    of their ``schedules`` (``source``, ``weights``). Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources by weight. Documents are never
    split, and each source ends on short documents, so it misses its target by at most half of one.
    The output columns are ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, and ``positions``: the word offset of the document's midpoint in the mix, for each epoch
    that samples it. The plan is deterministic for the same rows and ``seed``.

    Null or empty texts have size 0 and are never sampled. Long texts are not truncated. A null source
    is treated as a regular source, and sources without a schedule are not sampled. Null and negative
    weights count as 0, short schedules are padded with their last weight, and if a source has several
    schedules, the greatest is used. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the
    greatest text. Empty input returns no rows.
    """
    word_counts = deduplicate_by_doc_id(
        documents.select("doc_id", "text", "source")
    ).selectExpr(
        "doc_id",
        "source",
        f"bigint(coalesce(regexp_count(text, {WORD_PATTERN}), 0)) AS size",
    )
    word_counts = stored(word_counts, "sizes")
    demands = stored(
        _compute_source_demands(word_counts, schedules, budget, max_epochs), "demands"
    )
    knots = aggregate(
        demands.selectExpr("posexplode(rates)"),
        ["pos"],
        "sum(CAST(col AS DECIMAL(30, 9))) AS rate",
    )
    total_rates = [float(rate) for _, rate in sorted(knots.collect())] or [0, 0]

    demands = with_join_hint(demands)
    midpoints = f"transform(sequence(0, {max_epochs - 1}), epoch -> epoch * source_size + ahead + size / 2)"
    sampled = f"filter({midpoints}, middle -> size > 0 AND middle < target)"
    positions = f"transform({sampled}, middle -> {_position_sql('middle', total_rates)}) AS positions"
    joined = lookup_join(
        _reorder_final_epoch(_build_source_queues(word_counts, seed), demands),
        demands,
        ["source"],
    )
    return joined.selectExpr(
        "doc_id", "source", "size", "source_size", "target", positions
    )


def build_training_order(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return ``documents`` in training order: one row per sampled ``epoch``, range-sorted by ``position``.

    ``plan`` is their ``plan_mix`` output. Existing ``epoch`` and ``position`` columns are replaced.
    """
    documents = deduplicate_by_doc_id(documents).drop("epoch", "position")
    positions = stored(
        plan.selectExpr("doc_id", "posexplode(positions) AS (epoch, position)"),
        "positions",
    )
    ordered = documents.join(with_join_hint(positions), "doc_id").sort(
        "position", "doc_id", "epoch"
    )
    return ordered.select(*map(identifier, documents.columns), "epoch", "position")


def _build_source_queues(word_counts: DataFrame, seed: int) -> DataFrame:
    """Order each source's documents by a seeded hash, adding an index (``place``) and word offset (``ahead``)."""
    # Chunk each source by the leading hash bits, so the chunk count roughly equals the documents per chunk.
    bits = max(8, word_counts.count().bit_length() // 2)
    hashed = word_counts.selectExpr(
        "*", "struct(source) AS line", f"xxhash64(doc_id, {seed}) AS draw"
    )
    sums = {
        "place": running_sum("1L", before=True),
        "ahead": running_sum("size", before=True),
    }
    queued = with_running_aggregates(
        hashed,
        ["line"],
        chunk_by(f"shiftright(draw, {64 - bits})"),
        ["draw", "doc_id"],
        **sums,
    )
    return stored(queued.select(*word_counts.columns, *sums), "queues")


def _reorder_final_epoch(queues: DataFrame, demands: DataFrame) -> DataFrame:
    """Reorder each queue at its final epoch's cutoff, so that no long document straddles the target."""
    cutoff = "try_mod(target, source_size)"
    straddling = lookup_join(queues, demands, ["source"]).filter(
        f"ahead < {cutoff} AND {cutoff} < ahead + size"
    )
    boundaries = stored(
        straddling.selectExpr("source", "place AS border", "ahead AS settled"),
        "borders",
    )
    joined = lookup_join(queues, with_join_hint(boundaries), ["source"], "left")
    should_reorder = f"(place - border BETWEEN 0 AND {_CLOSING_DOCUMENTS - 1})"
    word_offset = F.expr(
        "settled + sum(size) OVER (PARTITION BY source ORDER BY size, place) - size"
    )
    reordered = joined.filter(should_reorder).withColumn("ahead", word_offset)
    return (
        joined.filter(f"{should_reorder} IS NOT TRUE")
        .union(reordered)
        .select(*queues.columns)
    )


def _compute_source_demands(
    word_counts: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, and per-knot ``rates`` (words per segment) and cumulative ``demand``."""
    weights = aggregate(
        schedules, ["source"], "max(CAST(weights AS ARRAY<DOUBLE>)) AS given"
    )
    sources = lookup_join(
        aggregate(word_counts, ["source"], "sum(size) AS source_size"),
        weights,
        ["source"],
        "left",
    )
    sources = stored(sources, "sources")
    num_words, num_knots = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "greatest(max(size(given)), 2)"
    ).first()

    def integral_sql(num_segments: str) -> str:
        return f"aggregate(slice(segments, 1, {num_segments}), 0D, (total, segment) -> total + segment)"

    weight = "greatest(get(given, least(knot, size(given) - 1)), 0)"
    weighted = (
        sources.withColumn(
            "weights",
            F.expr(f"transform(sequence(0, {num_knots - 1}), knot -> {weight})"),
        )
        .withColumn(
            "segments",
            F.expr(
                f"transform(sequence(1, {num_knots - 1}), k -> (weights[k - 1] + weights[k]) / 2)"
            ),
        )
        .selectExpr(
            "*",
            f"{integral_sql(str(num_knots))} AS weight",
            f"{max_epochs} * source_size AS most",
        )
    )
    level = _solve_water_filling(weighted, budget * num_words)
    targets = weighted.selectExpr(
        "*", f"IF(weight > 0, least(weight * double('{level}'), most), 0) AS target"
    )
    scaled = targets.selectExpr("*", "coalesce(try_divide(target, weight), 0) AS scale")
    return scaled.selectExpr(
        "source",
        "source_size",
        "target",
        "transform(weights, own -> own * scale) AS rates",
        f"transform(weights, (own, knot) -> {integral_sql('knot')} * scale) AS demand",
    )


def _solve_water_filling(sources: DataFrame, word_budget: float) -> float:
    """Find the words per unit of weight that meet ``word_budget``, with each source capped at its ``most``."""
    level = 0.0
    while True:
        is_capped = f"weight * double('{level}') > most"
        capped_words, uncapped_weight = sources.selectExpr(
            f"coalesce(sum(most) FILTER (WHERE {is_capped}), 0)",
            f"sum(CAST(weight AS DECIMAL(38, 18))) FILTER (WHERE NOT {is_capped})",
        ).first()
        if not uncapped_weight:
            return float("inf")
        if (
            next_level := (word_budget - capped_words) / float(uncapped_weight)
        ) <= level:
            return level
        level = next_level


def _position_sql(word_offset: str, total_rates: list[float]) -> str:
    """Build SQL for the total demand across sources when this source's demand reaches ``word_offset``.

    Within a segment, demand is quadratic in time. The root formula used here also holds for a constant rate.
    """
    totals = _double_array_sql(
        [0, *accumulate((left + right) / 2 for left, right in pairwise(total_rates))]
    )
    rates = _double_array_sql(total_rates)
    return let(
        f"{totals}[knot] + {rates}[knot] * elapsed + ({rates}[knot + 1] - {rates}[knot]) * elapsed * elapsed / 2",
        knot=f"least(size(filter(demand, reached -> reached <= {word_offset})), size(demand) - 1) - 1",
        rest=f"{word_offset} - demand[knot]",
        rate="sqrt(greatest(rates[knot] * rates[knot] + 2 * (rates[knot + 1] - rates[knot]) * rest, 0))",
        elapsed="coalesce(try_divide(2 * rest, rates[knot] + rate), 0)",
    )


def _double_array_sql(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"
