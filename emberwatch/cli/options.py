"""CLI options, and the run context that resolves them to settings, inputs and a sender."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emberwatch.catalog import all_queries
from emberwatch.functions.units import DEFAULT_PERIOD, DEFAULT_UNIT, period_in_ms
from emberwatch.operators.batching import DEFAULT_FLUSH_POLICY, FlushPolicy
from emberwatch.operators.documents import LEGACY_FORMAT, DocumentFormat
from emberwatch.operators.metric_documents import MetricFilter
from emberwatch.operators.settings import EVENT_PREFIX, configs_from_logs
from emberwatch.session import get_session, new_scratch_path
from emberwatch.sinks.http import DEFAULT_RETRY_POLICY, HttpSender, RetryPolicy
from emberwatch.sinks.index import (
    DEFAULT_HOST,
    DEFAULT_INDEX,
    DEFAULT_PORT,
    IndexTarget,
)
from emberwatch.sinks.senders import FolderSender, Sender
from emberwatch.sinks.tables import DEFAULT_BUCKETS, Table
from emberwatch.sources.event_logs import read_event_lines
from emberwatch.sources.metric_files import (
    as_snapshots,
    read_metric_folder,
    read_metric_snapshots,
)
from emberwatch.sources.tables import METRIC_KINDS, SCHEMAS, read_table, stream_table
from emberwatch.streaming.running import Pace

_INDEX_OPTION = {"--index": {"default": DEFAULT_INDEX}}
_INTERVAL_OPTION = {
    "--every": {"help": "keep running, with a portion this often, such as '30 seconds'"}
}

_OPTION_GROUPS = {
    "common": {
        "--input": {
            "required": True,
            "help": "folder of the input tables, or of raw files",
        },
        "--output": {
            "required": True,
            "help": "folder for tables, the journal and the checkpoint",
        },
        "--master": {"help": "Spark master, unless spark-submit sets it"},
    },
    "raw": {
        "--raw": {
            "action": "store_true",
            "help": "the input holds Spark's own log or CSV files, not tables",
        }
    },
    "properties": {
        "--settings-prefix": {
            "default": EVENT_PREFIX,
            "help": "logs name the events' target in PREFIX.host etc.",
        },
        "--sink-prefix": {
            "help": "the same for metrics; by default they follow the logs' metrics configuration"
        },
    },
    "settings": {
        "--configs": {"help": "an app_configs table, for what the logs do not tell"}
    },
    "default target": {
        "--host": {"default": DEFAULT_HOST},
        "--port": {"default": DEFAULT_PORT},
        **_INDEX_OPTION,
    },
    "required target": {
        "--host": {"required": True},
        "--port": {"required": True},
        **_INDEX_OPTION,
    },
    "sender": {
        "--sender": {
            "choices": ("folder", "http"),
            "default": "folder",
            "help": "write bodies below --output, or post them",
        },
        "--attempts": {
            "type": int,
            "default": DEFAULT_RETRY_POLICY.attempts,
            "help": "tries per request over HTTP",
        },
        "--connections": {
            "type": int,
            "help": "most requests under way at once over HTTP",
        },
    },
    "format": {
        "--format": {"choices": ("legacy", "current"), "default": "legacy"},
        "--timestamp-field": {"default": LEGACY_FORMAT.timestamp_field},
        "--duration-unit": {
            "default": LEGACY_FORMAT.duration_unit,
            "help": "nanoseconds to days",
        },
        "--rate-unit": {
            "default": LEGACY_FORMAT.rate_unit,
            "help": "nanoseconds to days",
        },
    },
    "batches": {
        "--batch-events": {"type": int, "default": DEFAULT_FLUSH_POLICY.max_events},
        "--batch-deadline-ms": {
            "type": int,
            "default": DEFAULT_FLUSH_POLICY.deadline_ms,
        },
    },
    "selection": {
        "--kinds": {"nargs": "+", "choices": METRIC_KINDS, "default": METRIC_KINDS},
        "--include": {
            "nargs": "+",
            "default": (),
            "help": "keep only metrics that begin like this",
        },
        "--exclude": {
            "nargs": "+",
            "default": (),
            "help": "drop metrics that begin like this",
        },
        "--full-names-only": {"action": "store_true"},
    },
    "period": {
        "--period": {"default": DEFAULT_PERIOD},
        "--unit": {"default": DEFAULT_UNIT, "help": "in any letter case"},
    },
    "instant": {
        "--at": {
            "required": True,
            "type": datetime.fromisoformat,
            "help": "ISO time; UTC unless it has a zone",
        }
    },
    "days": {
        "--days": {
            "nargs": "+",
            "type": date.fromisoformat,
            "default": (),
            "help": "by default all",
        }
    },
    "watching": _INTERVAL_OPTION,
    "pace": {
        **_INTERVAL_OPTION,
        "--lateness": {
            "help": "bound the state by dropping rows later than this, such as '2 days'"
        },
        "--max-files": {"type": int, "help": "most input files per portion"},
    },
    "buckets": {
        "--buckets": {
            "type": int,
            "default": DEFAULT_BUCKETS,
            "help": "parts in which a load is stored",
        }
    },
    "prepared": {
        "--prepared": {
            "action": "store_true",
            "help": "the input is the output of another command",
        }
    },
    "models": {
        "--models": {"required": True, "help": "the output of train-task-models"}
    },
    "query": {"name": {"help": "a function of any package's queries module"}},
}


def add_options(parser: ArgumentParser, groups: Sequence[str]) -> None:
    """Add the common options and the given option groups to the parser."""
    for group in ("common", *groups):
        for flag, kwargs in _OPTION_GROUPS[group].items():
            parser.add_argument(flag, **kwargs)


class Run:
    """Context for one CLI invocation. Settings are validated eagerly, and Spark is started lazily."""

    def __init__(self, args: Namespace):
        self.given = args
        self.output = args.output
        if "host" in args:
            self.target = IndexTarget(args.host, args.port, args.index)
        if "sender" in args:
            self.retries = RetryPolicy(args.attempts)
        if "format" in args:
            is_legacy = args.format == "legacy"
            self.form = DocumentFormat(
                is_legacy, args.timestamp_field, args.duration_unit, args.rate_unit
            )
        if "batch_events" in args:
            self.rule = FlushPolicy(args.batch_events, args.batch_deadline_ms)
        if "kinds" in args:
            self.selection = MetricFilter(
                args.kinds, args.include, args.exclude, args.full_names_only
            )
        if "every" in args:
            self.pace = Pace(args.every, getattr(args, "lateness", None))
        if "period" in args:
            period_in_ms(args.period, args.unit)
        if "name" in args:
            if args.name not in all_queries():
                raise ValueError(
                    f"no query is called {args.name}; there are {', '.join(all_queries())}"
                )
            self.query = all_queries()[args.name]

    @cached_property
    def spark(self) -> SparkSession:
        return get_session(self.given.master)

    @cached_property
    def sender(self) -> Sender:
        if self.given.sender == "http":
            return HttpSender(
                self.spark,
                self.output,
                retries=self.retries,
                connections=self.given.connections,
            )
        return FolderSender(self.spark, self.output)

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.given.input, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table's directory as a file stream."""
        return stream_table(
            self.spark, f"{self.given.input}/{name}.parquet", name, self.given.max_files
        )

    def lines(self) -> DataFrame:
        """Read event lines from the input table, raw event logs or the output of ``load-history``."""
        if self.given.prepared:
            return Table(self.spark, f"{self.given.input}/lines").read()
        if self.given.raw:
            staging = Table(self.spark, new_scratch_path(self.spark, "lines"))
            return staging.replace(read_event_lines(self.spark, self.given.input))
        return self.table("event_lines")

    def configs_from(self, lines: DataFrame) -> DataFrame:
        """Extract application configs from event log lines."""
        prefixes = (
            (self.given.settings_prefix, self.given.sink_prefix)
            if "sink_prefix" in self.given
            else ()
        )
        return configs_from_logs(lines, *prefixes)

    def lines_and_configs(self) -> tuple[DataFrame, DataFrame]:
        """Return event lines and application configs, derived from the logs if the input is raw or prepared."""
        lines = self.lines()
        return lines, (
            self.configs_from(lines)
            if self.given.raw or self.given.prepared
            else self.table("app_configs")
        )

    def recorded_configs(self) -> DataFrame:
        """Read the table given by ``--configs``, or return an empty DataFrame if the option is unset."""
        return self.spark.read.schema(SCHEMAS["app_configs"]).parquet(
            *filter(None, [self.given.configs])
        )

    def bodies(self) -> DataFrame:
        """Read bulk requests from the input table or another command's output directory."""
        if self.given.prepared:
            return FolderSender(self.spark, self.given.input).bodies()
        return self.table("bulk_requests")

    def metric_files(self) -> DataFrame:
        """Read CSV metric files from the input table or a directory of raw files."""
        return (
            read_metric_folder(self.spark, self.given.input)
            if self.given.raw
            else self.table("metric_files")
        )

    def readings(self) -> DataFrame:
        """Read metric snapshots from the input table or raw CSV files."""
        return (
            as_snapshots(read_metric_snapshots(self.metric_files()))
            if self.given.raw
            else self.table("snapshots")
        )
