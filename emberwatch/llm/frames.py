"""DataFrame utilities shared by the operators. None of them runs Python on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from emberwatch.functions.quoting import identifier
from emberwatch.llm import limits
from emberwatch.plans.grouping import aggregate
from emberwatch.session import new_scratch_path

# SQL regex literal matching a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch storage, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def choose_join_strategy(df: DataFrame) -> str:
    """Return the hint for joining ``df`` to documents: broadcast if its estimated size is within the limit.

    Otherwise use a shuffle hash join, which streams the documents without sorting them.
    Estimating the size evaluates ``df``, so it should be materialized or cheap to compute.
    """
    size_bytes = (
        df.selectExpr(f"sum({_estimate_bytes('struct(*)', df.schema)})").first()[0] or 0
    )
    return "broadcast" if size_bytes <= limits.BROADCAST_BYTES else "shuffle_hash"


def with_join_hint(df: DataFrame) -> DataFrame:
    """Return ``df`` with the join hint selected by ``choose_join_strategy``."""
    return df.hint(choose_join_strategy(df))


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the maximum text and dropping null IDs.

    Only the IDs and the texts of duplicate rows are shuffled.
    """
    valid_docs = documents.filter("doc_id IS NOT NULL")
    duplicate_ids = (
        aggregate(valid_docs, ["doc_id"], "count(*) AS copies")
        .filter("copies > 1")
        .select("doc_id")
    )
    if not duplicate_ids.count():
        return valid_docs
    duplicate_ids = with_join_hint(stored(duplicate_ids, "repeated-ids"))
    duplicate_docs = valid_docs.join(duplicate_ids, "doc_id", "semi")
    deduplicated = aggregate(
        duplicate_docs,
        ["doc_id"],
        "max_by(struct(*), struct(text, to_json(struct(*)))) AS chosen",
    )
    merged = valid_docs.join(duplicate_ids, "doc_id", "anti").unionByName(
        deduplicated.select("chosen.*")
    )
    return merged.select(*map(identifier, documents.columns))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(body: str, **bindings: str) -> str:
    """Build SQL for ``body`` that evaluates each binding once. Later bindings may reference earlier ones.

    Spark may otherwise inline a column into a lambda and recompute it for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def merge_spans(spans: str) -> str:
    """Build SQL that sorts an array of ``struct(start, end)`` and merges overlapping or adjacent spans."""
    return let(
        "zip_with(filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)),"
        " filter(ends, (stop, i) -> coalesce(get(starts, i + 1) > stop, true)),"
        " (start, stop) -> named_struct('start', start, 'end', stop))",
        starts=f"sort_array({spans}.start)",
        ends=f"sort_array({spans}.end)",
    )


def _estimate_bytes(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that estimates the in-memory size of ``expr`` in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimate_bytes(f"{expr}.{field.name}", field.dataType, depth)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size = _estimate_bytes(f"item{depth}", data_type.elementType, depth + 1)
        return f"coalesce(aggregate({expr}, 24L, (total{depth}, item{depth}) -> total{depth} + {element_size}), 8)"
    return "8L"
