"""Versioned Parquet tables with atomic commits, so jobs are safe to rerun or interrupt.

A plain overwrite deletes the old rows before the new ones are written, and cannot read the data it
replaces. Instead, each write goes to a new folder and is committed by publishing a small manifest of
the active folders with a single rename. If the manifest would be large, it records only the delta
from an earlier version::

    <path>/data/write=<tier>-<id>/[<column>=<value>/...]part-*.parquet
    <path>/versions/<number>.json

Readers always see a consistent snapshot. Nothing is deleted automatically; ``unused_paths``
lists the paths that are safe to clean up. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberwatch.plans.joins import lookup_join
from emberwatch.sinks.files import SharedFiles
from emberwatch.sources.tables import SOURCE_FILE

# Number of hash buckets for a table with no natural partition column.
DEFAULT_BUCKETS = 8

# Number of folders in a manifest at which later versions switch to deltas on top of it.
LISTED_FOLDERS = 256

_SOURCE_FOLDER_EXPR = f"regexp_extract({SOURCE_FILE}, '.*/data/(write=.*)/', 1)"

_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "10",
    "parquet.page.size.row.check.max": "100",
}


class Table:
    """A Parquet table, optionally partitioned by low-cardinality columns, such as day, and bucketed by key.

    As with a streaming state store, a table with ``bucket_by`` gets one bucket per shuffle partition of
    the session that first populates it. The bucket count is fixed from then on.

    A write with a ``batch_id`` is skipped if that micro-batch has already been committed, so
    replaying a micro-batch after a failure is idempotent.

    Rows are rebalanced into a few evenly sized files per partition. Set ``bulky`` for large rows, such as
    full request bodies, to skip the shuffle and write well-compressed row groups small enough to read back.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        bulky: bool = False,
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = tuple(partition_by)
        self.bulky = bulky
        self.bucket_by = tuple(bucket_by)
        self._levels = [*partition_by, *(["key_bucket"] if bucket_by else [])]
        self._files = SharedFiles(spark, self.path)
        # The latest manifest and its base manifests, oldest first, and the active folders they resolve to.
        self._chain: list[dict] = []
        self._live: list[str] = []

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._current()["number"]

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.version() > 0

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the given micro-batch has been committed."""
        return batch_id is not None and batch_id <= self._current()["batch_id"]

    def partitions(self) -> Counter[str]:
        """Return the number of active folders per partition, keyed by names like ``day=2025-03-03``."""
        return Counter(map(_parse_partition, self._folders()))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that ``rows`` would be written to."""
        partition_values = (
            self._with_buckets(rows).select(*self._levels).distinct().collect()
        )
        return {
            "/".join(f"{column}={row[column]}" for column in self._levels)
            for row in partition_values
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        manifest = self._current()
        if not manifest["number"]:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._load(
            self._folders(partitions), StructType.fromJson(manifest["schema"])
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows`` and return the added rows, read back from storage."""
        new_folders = []
        if not self.has_batch(batch_id):
            new_folders = self._write(rows)
            self._publish(rows.schema, new_folders, (), batch_id)
        return self._load(new_folders, rows.schema)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them, read back from storage."""
        self._publish(rows.schema, self._write(rows), self._folders())
        return self.read()

    def replace_partitions(
        self, rows: DataFrame, emptied: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, and remove the existing rows of those in ``emptied``."""
        new_folders = self._write(rows)
        self._publish(
            rows.schema,
            new_folders,
            self._folders({*map(_parse_partition, new_folders), *emptied}),
        )

    def merge(
        self, rows: DataFrame, keys: Sequence[str], emptied: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same ``keys``. A key must not change partition.

        Existing rows for keys in ``emptied`` are deleted even if nothing replaces them. Only the key columns
        of affected partitions are scanned, and only folders with replaced or deleted rows are rewritten.
        """
        new_folders, stale_folders = self._write(rows), []
        affected = set(map(_parse_partition, new_folders))
        keys_df = self._load(new_folders, rows.schema).select(*keys)
        if emptied is not None:
            affected = affected | self.partitions_of(emptied)
            keys_df = keys_df.union(emptied.select(*keys))
        if candidates := self._folders(affected):
            keys_df = keys_df.distinct()
            existing_df = self._load(candidates, rows.schema).selectExpr(
                *keys, f"{_SOURCE_FOLDER_EXPR} AS folder"
            )
            stale_folders_df = (
                lookup_join(existing_df, keys_df, keys, "left_semi")
                .select("folder")
                .distinct()
            )
            if stale_folders := [row.folder for row in stale_folders_df.collect()]:
                new_folders += self._write(
                    lookup_join(
                        self._load(stale_folders, rows.schema),
                        keys_df,
                        keys,
                        "left_anti",
                    )
                )
        self._publish(rows.schema, new_folders, stale_folders)

    def compact(
        self,
        max_folders: int,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact any tier of a partition that exceeds ``max_folders`` into one folder in the next tier.

        ``merge_fn`` is applied to the compacted rows. Tiering means each row is rewritten only O(log n) times.
        """
        folder_groups = defaultdict(list)
        for name in self._folders():
            folder_groups[_parse_tier(name), _parse_partition(name)].append(name)
        if candidates := [
            name
            for names in folder_groups.values()
            if len(names) > max_folders
            for name in names
        ]:
            tier = min(map(_parse_tier, candidates))
            schema = StructType.fromJson(self._current()["schema"])
            to_compact = [name for name in candidates if _parse_tier(name) == tier]
            self._publish(
                schema,
                self._write(merge_fn(self._load(to_compact, schema)), tier + 1),
                to_compact,
            )
            self.compact(max_folders, merge_fn)

    def unused_paths(self) -> list[str]:
        """List the folders and manifests the current snapshot does not reference. Call only while no job is writing."""
        active_folders = self._folders()
        depth = active_folders[0].count("/") if active_folders else 0
        unused_folders = set(self._below(self._list("data"), depth)).difference(
            active_folders
        )
        unused_manifests = {
            f"{self.path}/versions/{name}" for name in self._list("versions")
        }
        unused_manifests -= {
            self._version_path(manifest["number"]) for manifest in self._chain
        }
        return sorted(
            [
                *(f"{self.path}/data/{name}" for name in unused_folders),
                *unused_manifests,
            ]
        )

    def _folders(self, partitions: Collection[str] | None = None) -> list[str]:
        self._current()
        return [
            name
            for name in self._live
            if partitions is None or _parse_partition(name) in partitions
        ]

    def _with_buckets(self, rows: DataFrame) -> DataFrame:
        """Add ``key_bucket`` if bucketed. Values like ``3of8`` record the bucket count in the folder names."""
        if not self.bucket_by:
            return rows
        folders = self._folders()
        num_buckets = (
            folders[0].rpartition("of")[2]
            if folders
            else self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        bucket_expr = f"pmod(xxhash64({', '.join(self.bucket_by)}), {num_buckets})"
        return rows.selectExpr("*", f"{bucket_expr} || 'of{num_buckets}' AS key_bucket")

    def _write(self, rows: DataFrame, tier: int = 0) -> list[str]:
        folder = f"write={tier}-{uuid.uuid4().hex}"
        rows = self._with_buckets(rows)
        if self._levels and not self.bulky:
            rows = rows.hint("rebalance", *self._levels)
        writer = (
            rows.write.options(**_LARGE_ROW_WRITE_OPTIONS) if self.bulky else rows.write
        )
        writer.parquet(f"{self.path}/data/{folder}", partitionBy=self._levels)
        return self._below([folder], len(self._levels))

    def _below(self, folders: list[str], depth: int) -> list[str]:
        """List the partition folders ``depth`` levels below ``folders``."""
        for _ in range(depth):
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._list(f"data/{folder}")
                if "=" in name
            ]
        return folders

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(StructType([*schema]).add("write", "string"))
        paths = [f"{self.path}/data/{name}" for name in folders]
        return (
            reader.option("basePath", f"{self.path}/data")
            .parquet(*paths)
            .select(*schema.names)
        )

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:012}.json"

    def _current(self) -> dict:
        """Return the latest manifest. Streams create many, so list them once, then check for newer ones by number."""
        cached_number = self._chain[-1]["number"] if self._chain else 0
        number = cached_number or max(
            (
                int(name.removesuffix(".json"))
                for name in self._list("versions")
                if name.endswith(".json")
            ),
            default=0,
        )
        while self._files.exists(self._version_path(number + 1)):
            number += 1
        if number != cached_number:
            manifests = []
            while number:
                manifests.append(
                    {"base": 0, "removed": []}
                    | json.loads(self._files.read(self._version_path(number)))
                )
                number = manifests[-1]["base"]
            self._adopt(manifests[::-1])
        return self._chain[-1] if self._chain else {"number": 0, "batch_id": -1}

    def _adopt(self, manifests: list[dict]) -> None:
        active_folders: set[str] = set()
        for manifest in manifests:
            active_folders.difference_update(manifest["removed"])
            active_folders.update(manifest["folders"])
        self._chain, self._live = manifests, sorted(active_folders)

    def _publish(
        self,
        schema: StructType,
        added: list[str],
        removed: Collection[str],
        batch_id: int | None = None,
    ) -> None:
        current = self._current()
        retained = set(self._live).difference(removed)
        if (
            retained
            and StructType.fromJson(current["schema"]).simpleString()
            != schema.simpleString()
        ):
            raise ValueError(
                f"{self.path} holds rows with other columns; give each job its own output folder"
            )
        manifest_sizes = [
            len(manifest["folders"]) + len(manifest["removed"])
            for manifest in self._chain
        ]
        if len(retained) < LISTED_FOLDERS or sum(manifest_sizes) > 2 * len(retained):
            base_manifests = []
            added = [*retained, *added]
            removed = ()
        elif manifest_sizes[-1] < LISTED_FOLDERS:
            base_manifests = self._chain[:-1]
            added = [*retained.intersection(current["folders"]), *added]
            removed = [*current["removed"], *removed]
        else:
            base_manifests = self._chain
        manifest = {
            "number": current["number"] + 1,
            "batch_id": current["batch_id"] if batch_id is None else batch_id,
            "schema": schema.jsonValue(),
            "base": base_manifests[-1]["number"] if base_manifests else 0,
            "folders": sorted(added),
            "removed": sorted(removed),
        }
        self._files.create_whole(
            self._version_path(manifest["number"]), json.dumps(manifest)
        )
        self._adopt([*base_manifests, manifest])

    def _list(self, folder: str) -> list[str]:
        return self._files.names(f"{self.path}/{folder}")


class UpsertTable:
    """A merge-on-read table for streaming upserts by key.

    Each micro-batch appends only its changed rows, and readers get each key's rows from the latest batch
    containing that key. If the table is partitioned or bucketed by key columns, a batch reads and compacts
    only the affected partitions. A tier with more than ``max_layers`` layers is compacted into a single layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        max_layers: int = 8,
        bulky: bool = False,
    ):
        self.path = str(path)
        self.keys = tuple(keys)
        self.max_layers = max_layers
        self._layers = Table(spark, path, partition_by, bulky, bucket_by)

    def exists(self) -> bool:
        """Return whether any micro-batch has been committed."""
        return self._layers.exists()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has been committed."""
        return self._layers.has_batch(batch_id)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``rows`` by key and return the rows written. Idempotent for a given ``batch_id``."""
        written_df = self._layers.append(
            rows.selectExpr("*", f"{self._layers.version()}L AS _batch"), batch_id
        )
        self._layers.compact(self.max_layers, self._newest)
        return written_df.drop("_batch")

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the latest rows for each key, optionally semi-joined to ``matching`` on the key columns it has."""
        if matching is None:
            df = self._layers.read()
        else:
            join_keys = [key for key in self.keys if key in matching.columns]
            keys_df = matching.select(*join_keys)
            layout_cols = {*self._layers.partition_by, *self._layers.bucket_by}
            partitions = (
                self._layers.partitions_of(keys_df)
                if layout_cols and layout_cols <= set(join_keys)
                else None
            )
            df = lookup_join(
                self._layers.read(partitions),
                keys_df.distinct(),
                join_keys,
                "left_semi",
            )
        if max(self._layers.partitions().values(), default=0) > 1:
            df = self._newest(df)
        return df.drop("_batch")

    def read_between(self, key: str, ranges_df: DataFrame) -> DataFrame:
        """Read the latest rows whose ``key`` is between ``low`` and ``high`` (inclusive) of their ``ranges_df`` row.

        ``ranges_df`` must contain all other key columns and be unique on them. A shuffle hash join avoids
        sorting the stored rows.
        """
        is_partitioned = self._layers.partition_by or self._layers.bucket_by
        df = self._layers.read(
            self._layers.partitions_of(ranges_df) if is_partitioned else None
        )
        joined_df = lookup_join(
            df,
            ranges_df.hint("shuffle_hash"),
            [name for name in self.keys if name != key],
        )
        return self._newest(
            joined_df.filter(f"{key} BETWEEN low AND high").select(*df.columns)
        ).drop("_batch")

    def _newest(self, rows: DataFrame) -> DataFrame:
        keys = ", ".join(self.keys)
        # Keys share a day or application prefix, so sorting on their hash first short-circuits most comparisons.
        rank_expr = (
            f"rank() OVER (PARTITION BY xxhash64({keys}), {keys} ORDER BY _batch DESC)"
        )
        return (
            rows.selectExpr("*", f"{rank_expr} AS _age").filter("_age = 1").drop("_age")
        )


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_tier(folder: str) -> int:
    return int(folder.partition("/")[0].removeprefix("write=").rpartition("-")[0] or 0)
