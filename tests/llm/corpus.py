"""Synthetic texts and simple reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ka lo mi ren tu sha vé ñu ber ist on da pel ü qui nor".split()


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


# Spans multiple slices and contains one word that is longer than most texts.
LONG_TEXT = f"{generate_text(900, 90_000)} {'x' * 50_000} {generate_text(901, 100)}"

# Covers nulls in both columns, blank texts, unusual characters, a duplicate row, and an ID with conflicting texts.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "Émile\u00a0É \x00 \U0001f600\u2028ǅ \x1c"),
    (-5, "said twice"),
    (-5, "said twice"),
    (-6, "a lesser text"),
    (-6, "the greater text"),
    (-6, None),
    (None, "without an id"),
]


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).coalesce(3)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add extra columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("extra") for name in names.split()})


def deduplicate_documents(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null ID, treating null text as empty."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str) -> str:
    return text.encode().lower().decode()


def shingles(text: str, width: int) -> set[tuple[str, ...]]:
    tokens = split(lower(text))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(nodes: Iterable, edges: Sequence[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(members) for node, members in components.items()}


def cluster_by_similarity(sets: dict, threshold_percent: int) -> dict:
    """Map each key to the smallest key in its cluster, using brute-force pairwise Jaccard similarity."""
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(sets.items(), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= threshold_percent * (len(set_a) + len(set_b) - overlap)
    ]
    return find_connected_components(sets, edges)
