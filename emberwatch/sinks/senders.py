"""Senders deliver bulk requests to an index and record the results in a journal.

Jobs depend only on ``Sender``. ``FolderSender`` writes the request bodies to a folder, and
``emberwatch.sinks.http.HttpSender`` posts them over HTTP.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession

from emberwatch.functions.quoting import literal
from emberwatch.operators.documents import LEGACY_FORMAT, DocumentFormat
from emberwatch.plans.joins import lookup_join
from emberwatch.sinks.index import IndexTarget, build_index_mappings, is_stored_expr
from emberwatch.sinks.tables import UpsertTable, Table


class IndexSetupError(RuntimeError):
    """Raised when an index could be neither found nor created."""


def get_journal_items(journal_df: DataFrame, stored: bool) -> DataFrame:
    """Return the URL and labels of the indexed documents in the journal, or of all others if ``stored`` is false."""
    outcomes_df = journal_df.selectExpr(
        "url", "inline(arrays_zip(items, item_statuses))"
    )
    return outcomes_df.filter(
        f"{is_stored_expr('item_statuses')} IS {'TRUE' if stored else 'NOT TRUE'}"
    ).select("url", "items.*")


class Sender(ABC):
    """Sets up indexes and sends requests, recording both in tables under ``folder``.

    The ``journal`` has one entry per request chunk and is partitioned by ``portion``, which is the
    micro-batch ID for streaming jobs and 0 for batch jobs. A retry therefore only needs to scan its own
    earlier attempts. ``revisions`` holds the latest version of each request that can be revised.
    """

    # Duplicates are possible: a task that fails after posting leaves no journal entry, and its retry posts again.
    may_repeat = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.setups = Table(spark, f"{folder}/setups")
        self.journal = Table(spark, f"{folder}/requests", ["portion"], bulky=True)
        self.revisions = UpsertTable(
            spark, f"{folder}/revisions", ["day", "request_id"], ["day"], bulky=True
        )

    @abstractmethod
    def probe_and_create(self, targets_df: DataFrame, mappings: str) -> DataFrame:
        """Create missing indexes and return the ``head_status`` and ``put_status`` for each ``index_url``.

        An index is created only if the HEAD request returns a status other than 200. A status
        is null if the request was not sent or got no response.
        """

    @abstractmethod
    def post(self, requests_df: DataFrame) -> DataFrame:
        """Send each request's chunks as one body, and add ``http_status``, ``attempts`` and ``item_statuses``."""

    def set_up(
        self, targets_df: DataFrame, doc_format: DocumentFormat = LEGACY_FORMAT
    ) -> DataFrame:
        """Set up each distinct ``index_url`` once and record its ``outcome``: exists, created or failed."""
        mappings = build_index_mappings(doc_format)
        setup_df = self.probe_and_create(targets_df, mappings).selectExpr(
            "index_url",
            "head_status",
            f"IF(head_status != 200, {literal(mappings)}, NULL) AS put_body",
            "put_status",
            "CASE WHEN head_status = 200 THEN 'exists' WHEN put_status = 200 THEN 'created' ELSE 'failed' END"
            " AS outcome",
            "current_timestamp() AS called_ts",
        )
        return self.setups.append(setup_df)

    def require_indexes(
        self, targets_df: DataFrame, doc_format: DocumentFormat = LEGACY_FORMAT
    ) -> None:
        """Set up each distinct ``index_url``, raising ``IndexSetupError`` if any setup fails."""
        if (
            failure := self.set_up(targets_df, doc_format)
            .filter("outcome = 'failed'")
            .first()
        ):
            raise IndexSetupError(
                f"{failure.index_url} is not ready: probe {failure.head_status}, creation {failure.put_status}"
            )

    def require_index(
        self, target: IndexTarget, doc_format: DocumentFormat = LEGACY_FORMAT
    ) -> None:
        """Set up a single index, raising ``IndexSetupError`` on failure."""
        self.require_indexes(
            self.spark.sql(f"SELECT {literal(target.url)} AS index_url"), doc_format
        )

    def send(self, requests_df: DataFrame, batch_id: int = 0) -> DataFrame:
        """Send requests and return their journal entries. Entries without a 200 status are marked ``failed``."""
        return self.journal.append(
            self._posted(requests_df).selectExpr("*", f"{batch_id}L AS portion")
        )

    def revise(self, requests_df: DataFrame) -> DataFrame:
        """Like ``send``, but upsert the entries into ``revisions`` by ``request_id`` and ``day``."""
        return self.revisions.upsert(self._posted(requests_df))

    def has_sent(self, batch_id: int = 0) -> bool:
        """Return whether the journal has entries for the given batch."""
        return f"portion={batch_id}" in self.journal.partitions()

    def stored_items(self, batch_id: int, condition: Column) -> DataFrame:
        """Return the URL and labels of indexed documents in the batch's journal entries that match ``condition``."""
        return get_journal_items(
            self.journal.read([f"portion={batch_id}"]).filter(condition), stored=True
        )

    def _posted(self, requests_df: DataFrame) -> DataFrame:
        return self.post(requests_df).selectExpr(
            "*",
            "http_status IS DISTINCT FROM 200 AS failed",
            "current_timestamp() AS sent_ts",
        )


class FolderSender(Sender):
    """Writes each request body and URL to the journal in its folder instead of sending it over the network.

    ``responses_df`` simulates index setup. It has the columns ``index_url``, ``head_status`` and ``put_status``,
    and unlisted indexes are treated as unreachable. If it is omitted, each index is created on first use.
    """

    # No duplicates: delivery consists of the journal write, which is atomic.
    may_repeat = False

    def __init__(
        self, spark: SparkSession, folder: str, responses_df: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self.answers = responses_df

    def probe_and_create(self, targets_df: DataFrame, mappings: str) -> DataFrame:
        if self.answers is not None:
            status_df = lookup_join(targets_df, self.answers, ["index_url"], "left")
        elif self.setups.exists():
            ready_df = (
                self.setups.read()
                .filter("outcome != 'failed'")
                .selectExpr("index_url", "200 AS found")
                .distinct()
            )
            status_df = lookup_join(
                targets_df, ready_df, ["index_url"], "left"
            ).selectExpr(
                "index_url", "coalesce(found, 404) AS head_status", "200 AS put_status"
            )
        else:
            status_df = targets_df.selectExpr(
                "index_url", "404 AS head_status", "200 AS put_status"
            )
        return status_df.selectExpr(
            "index_url",
            "head_status",
            "IF(head_status != 200, put_status, NULL) AS put_status",
        )

    def post(self, requests_df: DataFrame) -> DataFrame:
        statuses_expr = "array_repeat(201, size(items)) AS item_statuses"
        return requests_df.selectExpr(
            "*", "200 AS http_status", "1 AS attempts", statuses_expr
        )

    def bodies(self) -> DataFrame:
        """Return the stored request body chunks, using the latest version of revised requests."""
        return self.revisions.read() if self.revisions.exists() else self.journal.read()

    def documents(self) -> DataFrame:
        """Return one row per document in ``bodies``, with its labels, ``action_line``, ``request_id`` and ``url``."""
        pairs = "transform(items, (item, i) -> struct(item, lines[2 * i] AS action_line, lines[2 * i + 1] AS document))"
        return (
            self.bodies()
            .selectExpr(
                "request_id", "url", "items", r"split(request_body, '\n') AS lines"
            )
            .selectExpr("request_id", "url", f"inline({pairs})")
            .selectExpr("item.*", "action_line", "document", "request_id", "url")
        )
