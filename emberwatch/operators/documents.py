"""Format options, envelope fields and bulk actions shared by event and metric documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from emberwatch.functions.json_text import object_with_payload
from emberwatch.functions.times import format_timestamps
from emberwatch.functions.units import nanos_per

# The source column of each envelope field, and the field order after the timestamp.
_ENVELOPE_COLUMNS = {
    "applicationName": "application_name",
    "applicationId": "application_id",
    "hostName": "host_name",
    "executorId": "executor_id",
}
EVENT_ENVELOPE = ("applicationName", "applicationId", "hostName", "executorId")
METRIC_ENVELOPE = ("hostName", "applicationName", "applicationId", "executorId")

# The document type of all events in indexes that use mapping types.
EVENT_DOC_TYPE = "spark_event"


@dataclass(frozen=True)
class DocumentFormat:
    """Document serialisation options.

    The ``legacy`` format is compatible with existing indexes and dashboards: documents have types,
    completed stages use the misspelled key ``stageComleted``, and histograms are scaled as if they
    were durations. The current format drops all three behaviours.
    """

    legacy: bool = True
    timestamp_field: str = "timestamp"
    duration_unit: str = "milliseconds"
    rate_unit: str = "seconds"

    def __post_init__(self) -> None:
        nanos_per(self.duration_unit)
        nanos_per(self.rate_unit)
        if not self.timestamp_field or self.timestamp_field in _ENVELOPE_COLUMNS:
            raise ValueError(
                f"{self.timestamp_field!r} cannot name the timestamp field"
            )


LEGACY_FORMAT = DocumentFormat()
CURRENT = DocumentFormat(legacy=False)


def render_documents(
    df: DataFrame,
    envelope: Sequence[str],
    timestamp_col: str,
    key_col: str,
    form: DocumentFormat = LEGACY_FORMAT,
) -> DataFrame:
    """Replace ``payload`` with a single-line JSON ``document`` column.

    Each document contains the timestamp from ``timestamp_col``, the ``envelope`` fields, and the raw
    payload keyed by the value of ``key_col``.
    """
    fields = {
        form.timestamp_field: format_timestamps(timestamp_col),
        **{name: _ENVELOPE_COLUMNS[name] for name in envelope},
    }
    return df.selectExpr(
        "* EXCEPT (payload)",
        f"{object_with_payload(fields, key_col, 'payload')} AS document",
    )


def build_index_action(**metadata: str) -> str:
    """Return a SQL expression for a document's bulk action line, e.g. ``build_index_action(_id="doc_id")``."""
    if not metadata:
        return """'{"index":{}}'"""
    struct_args = ", ".join(
        f"'{name}', CAST({value} AS STRING)" for name, value in metadata.items()
    )
    return f"to_json(named_struct('index', named_struct({struct_args})))"
