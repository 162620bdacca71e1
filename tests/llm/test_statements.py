import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from emberwatch.llm import queries
from emberwatch.plain_sql import get_statement
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, replace_random_words, generate_text

TABLES = {
    "documents": (
        ("doc_id", "text"),
        [
            (
                doc_id,
                replace_random_words(
                    generate_text(doc_id // 4, 200), doc_id, doc_id % 4 * 2
                ),
            )
            for doc_id in range(16)
        ]
        + [(20, "SAID twice"), (21, "said\ttwice\n"), *EDGE_CASE_ROWS],
    ),
    "benchmark": (
        ("item_id", "text"),
        [
            (2, generate_text(1, 30)),
            (10, generate_text(1, 12).upper()),
            (11, generate_text(1, 10)),
            (3, "Said, twice!"),
            (4, None),
        ],
    ),
    "pages": (
        ("page_id", "url"),
        [
            (1, "https://A.Example.org/en/12?x"),
            (2, "http://notexample.org/es/"),
            (3, "x://shop.com/de/#/fr/"),
        ]
        + [
            (4, "example.org/es/"),
            (5, None),
            (5, None),
            (None, "://org"),
            (6, "https://com/fr/"),
        ],
    ),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, (columns, rows) in TABLES.items():
        pq.write_table(
            pa.table(list(zip(*rows, strict=True)), list(columns)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "name", ["near_duplicates", "benchmark_contamination", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, tables, name):
    assert_same_rows(
        getattr(queries, name)(spark, tables),
        run_sql(tables, get_statement(name), TABLES),
    )
