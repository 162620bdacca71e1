"""Search index URLs and the mappings used to create an index."""

from __future__ import annotations

import json
from dataclasses import dataclass

from emberwatch.operators.documents import LEGACY_FORMAT, DocumentFormat

# Default telemetry destination.
DEFAULT_HOST = "localhost"
DEFAULT_PORT = "9200"
DEFAULT_INDEX = "spark"


@dataclass(frozen=True)
class IndexTarget:
    """The host, port and name of a search index."""

    host: str
    port: str | int
    index: str = DEFAULT_INDEX

    def __post_init__(self) -> None:
        for setting in ("host", "port", "index"):
            if getattr(self, setting) in (None, ""):
                raise ValueError(f"the {setting} of the index is not set")

    @property
    def url(self) -> str:
        return f"http://{self.host}:{self.port}/{self.index}/"

    def bulk_url(self, doc_type: str | None = None) -> str:
        """Return the bulk endpoint URL. ``doc_type`` is the default for documents whose action has no type."""
        return self.url + bulk_path(doc_type)


DEFAULT_TARGET = IndexTarget(DEFAULT_HOST, DEFAULT_PORT)


def bulk_path(doc_type: str | None = None) -> str:
    """Return the bulk endpoint path relative to the index URL."""
    return f"{doc_type}/_bulk" if doc_type else "_bulk"


def index_url(host_col: str, port_col: str, index_col: str) -> str:
    """Return a SQL expression that builds the index URL from three columns, using the defaults for nulls."""
    return (
        f"concat('http://', coalesce({host_col}, '{DEFAULT_HOST}'), ':', coalesce({port_col}, '{DEFAULT_PORT}'),"
        f" '/', coalesce({index_col}, '{DEFAULT_INDEX}'), '/')"
    )


def is_stored_expr(status_col: str) -> str:
    """Return a SQL predicate that matches successfully indexed documents (2xx status)."""
    return f"({status_col} BETWEEN 200 AND 299)"


def is_retryable_expr(status_col: str) -> str:
    """Return a SQL predicate that matches retryable statuses: no response, throttling or a server error."""
    return f"({status_col} IS NULL OR {status_col} = 429 OR {status_col} >= 500)"


def build_index_mappings(doc_format: DocumentFormat = LEGACY_FORMAT) -> str:
    """Build the index creation JSON, mapping the timestamp as a date and all other strings as keywords.

    The first matching dynamic template applies, so the timestamp template must come first.
    """
    # Legacy indexes (with document types) and typeless indexes use different syntax for ISO dates and keywords.
    if doc_format.legacy:
        date_mapping = {"type": "date", "format": "dateOptionalTime"}
        keyword_mapping = {
            "type": "string",
            "index": "not_analyzed",
            "omit_norms": True,
        }
    else:
        date_mapping = {"type": "date", "format": "date_optional_time"}
        keyword_mapping = {"type": "keyword"}
    mappings = {
        "date_detection": False,
        "dynamic_templates": [
            {
                "document_time": {
                    "match": doc_format.timestamp_field,
                    "mapping": date_mapping,
                }
            },
            {
                "exact_strings": {
                    "match_mapping_type": "string",
                    "mapping": keyword_mapping,
                }
            },
        ],
    }
    return json.dumps(
        {"mappings": {"_default_": mappings} if doc_format.legacy else mappings}
    )
