"""HTTP sink that posts bulk requests to a search index from the executors."""

from __future__ import annotations

import http.client
import json
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import accumulate, batched, groupby, pairwise
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from emberwatch.sinks.senders import Sender

# (status code, response body). The status is None if no response was received.
HttpResponse = tuple[int | None, str]

# Called with the HTTP method, the URL and the ordered parts of the request body.
Transport = Callable[[str, str, Sequence[str]], HttpResponse]

_PARTS_PER_WRITE = 100

_OUTCOME_SCHEMA = pa.schema(
    [
        ("http_status", pa.int32()),
        ("attempts", pa.int32()),
        ("item_statuses", pa.list_(pa.int32())),
        ("item_errors", pa.list_(pa.string())),
    ]
)
_INDEX_SETUP_SCHEMA = pa.schema(
    [
        ("index_url", pa.string()),
        ("head_status", pa.int32()),
        ("put_status", pa.int32()),
    ]
)


@dataclass(frozen=True)
class HttpTransport:
    """Makes a single HTTP call, with a short connect timeout to fail fast and a long read timeout for busy servers."""

    connect_seconds: float = 1.0
    answer_seconds: float = 60.0

    def __call__(self, method: str, url: str, body: Sequence[str]) -> HttpResponse:
        content_type = (
            "application/x-ndjson" if method == "POST" else "application/json"
        )
        headers = {
            "Content-Length": sum(len(part.encode()) for part in body),
            "Content-Type": content_type,
        }
        try:
            parsed_url = urlsplit(url)
            connection_cls = (
                http.client.HTTPSConnection
                if parsed_url.scheme == "https"
                else http.client.HTTPConnection
            )
            with closing(
                connection_cls(parsed_url.netloc, timeout=self.connect_seconds)
            ) as connection:
                connection.connect()
                connection.sock.settimeout(self.answer_seconds)
                path = quote(parsed_url.path.replace("//", "/"), safe="/%")
                chunks = (
                    "".join(parts).encode() for parts in batched(body, _PARTS_PER_WRITE)
                )
                connection.request(method, path, chunks, headers)
                response = connection.getresponse()
                return response.status, response.read().decode(errors="replace")
        except (OSError, ValueError, http.client.HTTPException) as error:
            return None, str(error)


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff settings: the maximum total attempts and the initial delay, which doubles on each retry."""

    attempts: int = 4
    pause_seconds: float = 0.5

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.pause_seconds < 0:
            raise ValueError(
                "a request needs at least one attempt and a pause that is not negative"
            )


DEFAULT_TRANSPORT = HttpTransport()
DEFAULT_RETRY_POLICY = RetryPolicy()


@dataclass
class RequestOutcome:
    """Result of a bulk request: the final HTTP status, and the final status and error of each document."""

    http_status: int | None
    attempts: int
    item_statuses: list[int | None]
    item_errors: list[str | None]


def post_body(
    url: str,
    chunks: Iterable[str],
    transport: Transport,
    retries: RetryPolicy,
    first_response: HttpResponse | None = None,
) -> RequestOutcome:
    """Post the complete action/document line pairs in ``chunks`` as one body, then resend only retryable documents.

    A document is retryable if it got no response, a 429, or a status of 500 or above. If it was indexed
    but the response was lost, the retry creates a duplicate unless its action has an id. Pass
    ``first_response`` to resume a request that has already been attempted once.
    """
    pairs = [pair for chunk in chunks for pair in _split_line_pairs(chunk)]
    outcome = RequestOutcome(None, 0, [None] * len(pairs), [None] * len(pairs))
    pending = list(range(len(pairs)))
    while pending and outcome.attempts < retries.attempts:
        if outcome.attempts:
            time.sleep(retries.pause_seconds * 2 ** (outcome.attempts - 1))
        prior_response = None if outcome.attempts else first_response
        outcome.attempts += 1
        outcome.http_status, response_body = prior_response or transport(
            "POST", url, [pairs[i] for i in pending]
        )
        item_results = (
            _parse_item_responses(response_body)
            if outcome.http_status == 200
            else iter(())
        )
        default_result = (
            None if outcome.http_status == 200 else outcome.http_status,
            None,
        )
        for i in pending:
            outcome.item_statuses[i], outcome.item_errors[i] = next(
                item_results, default_result
            )
        pending = [i for i in pending if _is_retryable(outcome.item_statuses[i])]
    return outcome


def post_requests(
    requests_df: DataFrame,
    transport: Transport = DEFAULT_TRANSPORT,
    retries: RetryPolicy = DEFAULT_RETRY_POLICY,
    connections: int | None = None,
) -> DataFrame:
    """Post each request's chunks as one body, and replace each ``request_body`` with its ``RequestOutcome`` slice.

    The optional ``first_answer`` column is a struct of status and response body. Each task posts
    requests sequentially, and each request gets its full retry budget. Every evaluation of the
    returned DataFrame resends the requests, so write the result to storage.
    """
    retained_fields = [
        field
        for field in requests_df.schema
        if field.name not in ("request_body", "first_answer")
    ]
    col_names = [field.name for field in retained_fields]

    def post_request(chunks: pa.Table) -> pa.Table:
        bodies = chunks["request_body"].to_pylist()
        response = (
            chunks["first_answer"][0].as_py()
            if "first_answer" in chunks.column_names
            else None
        )
        outcome = post_body(
            chunks["url"][0].as_py(),
            bodies,
            transport,
            retries,
            response and tuple(response.values()),
        )
        chunk_outcomes = [
            (
                outcome.http_status,
                outcome.attempts,
                outcome.item_statuses[start:end],
                outcome.item_errors[start:end],
            )
            for start, end in pairwise(
                accumulate((body.count("\n") // 2 for body in bodies), initial=0)
            )
        ]
        outcome_cols = pa.record_batch(
            list(zip(*chunk_outcomes, strict=True)), schema=_OUTCOME_SCHEMA
        ).columns
        return pa.table(
            [*chunks.select(col_names).columns, *outcome_cols],
            names=[*col_names, *_OUTCOME_SCHEMA.names],
        )

    def post_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        for _, request_chunks in groupby(
            chunks, lambda chunk: chunk["request_id"][0].as_py()
        ):
            yield from post_request(pa.Table.from_batches(request_chunks)).to_batches()

    df = (
        requests_df.repartition(connections, "request_id")
        if connections
        else requests_df.repartition("request_id")
    )
    sorted_df = df.sortWithinPartitions("request_id", "piece_no")
    return sorted_df.mapInArrow(
        post_partition,
        StructType([*retained_fields, *from_arrow_schema(_OUTCOME_SCHEMA)]),
    )


class HttpSender(Sender):
    """Posts requests from the executors. The journal records all statuses but not the request bodies.

    ``connections`` limits the number of concurrent requests to avoid overloading a small index.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transport: Transport = DEFAULT_TRANSPORT,
        retries: RetryPolicy = DEFAULT_RETRY_POLICY,
        connections: int | None = None,
    ):
        super().__init__(spark, folder)
        self.transport = transport
        self.retries = retries
        self.connections = connections

    def probe_and_create(self, targets_df: DataFrame, mappings: str) -> DataFrame:
        transport = self.transport

        def create_missing_indexes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = []
                for url in batch["index_url"].to_pylist():
                    head_status = transport("HEAD", url, [])[0]
                    put_status = (
                        None
                        if head_status in (None, 200)
                        else transport("PUT", url, [mappings])[0]
                    )
                    results.append(
                        {
                            "index_url": url,
                            "head_status": head_status,
                            "put_status": put_status,
                        }
                    )
                yield pa.RecordBatch.from_pylist(results, _INDEX_SETUP_SCHEMA)

        return targets_df.mapInArrow(
            create_missing_indexes, from_arrow_schema(_INDEX_SETUP_SCHEMA)
        )

    def post(self, requests_df: DataFrame) -> DataFrame:
        return post_requests(
            requests_df, self.transport, self.retries, self.connections
        )


def _split_line_pairs(chunk: str) -> list[str]:
    lines = chunk.split("\n")[:-1]
    return [
        f"{action}\n{document}\n"
        for action, document in zip(lines[::2], lines[1::2], strict=False)
    ]


def _is_retryable(status: int | None) -> bool:
    return status is None or status == 429 or status >= 500


def _parse_item_responses(
    response_body: str,
) -> Iterator[tuple[int | None, str | None]]:
    """Yield the status and error type of each item in a bulk response, stopping at the first parse error."""
    try:
        for item in json.loads(response_body)["items"]:
            (result,) = item.values()
            status, error = result.get("status"), result.get("error")
            error_type = error.get("type") if isinstance(error, dict) else error
            yield status if isinstance(status, int) else None, (
                None if error_type is None else str(error_type)
            )
    except (ValueError, LookupError, TypeError, AttributeError):
        return
