"""Reindex an archive to a current-version server in a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.archive.documents import (
    correct_documents,
    find_duplicate_documents,
    build_reindex_pairs,
)
from emberwatch.archive.timestamps import with_repaired_year, replace_timestamp
from emberwatch.functions.quoting import literal
from emberwatch.operators.documents import CURRENT
from emberwatch.plans.joins import lookup_join
from emberwatch.sinks.bulk import DEFAULT_REQUEST_SIZE, pack_requests, write_bulk
from emberwatch.sinks.index import DEFAULT_HOST, DEFAULT_PORT, index_url
from emberwatch.sinks.senders import Sender, get_journal_items
from emberwatch.sinks.tables import Table


def reindex_archive(
    documents: DataFrame,
    output: str,
    sender: Sender,
    host: str = DEFAULT_HOST,
    port: str | int = DEFAULT_PORT,
    request_size: int = DEFAULT_REQUEST_SIZE,
) -> DataFrame:
    """Correct, deduplicate and send an export to indexes of the same name, and return a per-document report.

    ``outcome`` is ``unreadable``, ``double`` (duplicate), ``withheld`` or ``delivered``, and ``setup`` is
    the index setup result. Corrections cover the stage key, histogram scale and week-based years. Bulk
    actions include ``doc_id`` but no type.

    Unparseable documents are written to ``<output>/unreadable``. Documents whose index is not ready or
    does not accept them are written to ``<output>/withheld`` and retried on the next run. Other indexes
    are not blocked, and documents delivered by an earlier run are never resent.
    """
    spark = documents.sparkSession
    retry_table = Table(spark, f"{output}/withheld")
    if retry_table.exists():
        documents = documents.unionByName(
            retry_table.read().join(documents.select("doc_id"), "doc_id", "left_anti")
        )
    routed = documents.selectExpr(
        "*",
        f"{index_url(literal(host), literal(str(port)), 'index_name')} AS index_url",
    )
    index_urls = routed.select("index_url").distinct()
    setup_results = sender.set_up(index_urls, CURRENT).selectExpr(
        "index_url", "outcome AS setup"
    )

    _, duplicates = find_duplicate_documents(documents)
    repaired = with_repaired_year(correct_documents(routed)).withColumn(
        "document", replace_timestamp("document")
    )
    classified = lookup_join(
        repaired.join(duplicates, "doc_id", "left"), setup_results, ["index_url"]
    ).selectExpr(
        "doc_id",
        "index_url",
        "setup",
        """CASE WHEN correction IS NULL THEN 'unreadable' WHEN kept_doc_id IS NOT NULL THEN 'double'
                WHEN setup = 'failed' THEN 'withheld' ELSE 'delivered' END AS planned""",
        "coalesce(new_text, old_text) AS timestamp_text",
        "IF(planned = 'delivered', document, NULL) AS document",
    )
    plan = Table(spark, f"{output}/plan").replace(classified)
    pairs = build_reindex_pairs(plan.filter("planned = 'delivered'"), "index_url")
    journal_entries = write_bulk(
        *pack_requests(pairs, ["doc_id"], plan.count(), request_size), sender
    )

    failed_items = get_journal_items(journal_entries, stored=False).selectExpr(
        "doc_id", "'withheld' AS instead"
    )
    report = plan.join(failed_items, "doc_id", "left").selectExpr(
        "doc_id",
        "index_url",
        "setup",
        "coalesce(instead, planned) AS outcome",
        *(
            f"IF(outcome = 'delivered', {name}, NULL) AS {name}"
            for name in ("timestamp_text", "document")
        ),
    )
    for outcome in ("unreadable", "withheld"):
        doc_ids = report.filter(F.col("outcome") == outcome).select("doc_id")
        Table(spark, f"{output}/{outcome}").replace(
            documents.join(doc_ids, "doc_id", "left_semi")
        )
    return report
