"""Parquet tables with atomic, exactly-once batch commits.

Plain Parquet cannot be updated in place, and a job may fail partway through a write. Each batch
therefore writes to new folders and then publishes a small manifest that references them. Until the
manifest exists, readers see the previous snapshot of every table; once it does, the batch is
committed. Concurrent writers are not supported.

Large tables are hash-bucketed on the first key column. A batch reads, writes and compacts only the
affected buckets.

Data is never deleted automatically. ``superseded`` lists the folders that can be deleted manually.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from hemline.concurrency import run_concurrently
from hemline.functions.columns import row_number_within
from hemline.sources import storage

BUCKETS_SETTING = "spark.hemline.storeBuckets"
_DEFAULT_BUCKETS = 16

# Compact a bucket's newest parts when its part count exceeds this threshold.
_MAX_PARTS = 16


@dataclass(frozen=True)
class Replace:
    """Overwrite the entire table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert ``rows``, replacing any existing rows with the same ``key``.

    Set ``bucketed`` for tables that are looked up by their first key column. The number of buckets
    is fixed by the table's first batch.
    """

    rows: DataFrame
    key: Sequence[str]
    bucketed: bool = False


@dataclass
class _TableEntry:
    """A table's manifest entry. ``parts`` holds each bucket's part sizes in bytes, oldest first."""

    schema: dict[str, Any]
    key: list[str] = field(default_factory=list)
    n_buckets: int = 1
    parts: dict[str, dict[str, int]] = field(default_factory=dict)

    def bucket(self) -> Column:
        """Return an expression that hashes the first key column to a bucket ID."""
        key_field = StructType.fromJson(self.schema)[self.key[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), self.n_buckets
        )


class BatchStore:
    """A folder of tables that are updated atomically, one named batch at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def has(self, batch: str | int) -> bool:
        """Return whether the batch has already been committed."""
        if not re.fullmatch(r"[\w-]+", str(batch)):
            raise ValueError(
                f"a batch name takes letters, digits, '_' and '-' only: {batch!r}"
            )
        return (
            storage.count_glob_matches(
                self.spark, self._manifest_path(None, str(batch))
            )
            > 0
        )

    def read(
        self, table_name: str, matching: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the table as of the latest commit, or None if it has never been written.

        ``matching`` contains a subset of the key columns and filters rows before versions are
        merged.
        """
        entry = self._newest_manifest()[1].get(table_name)
        return entry and self._merged(entry, self._parts_for(entry, matching), matching)

    def read_unmerged(
        self, table_name: str, matching: DataFrame | None = None
    ) -> DataFrame | None:
        """Like ``read``, but skip deduplication to avoid a shuffle. May return superseded rows."""
        entry = self._newest_manifest()[1].get(table_name)
        return entry and self._rows(
            entry, self._parts_for(entry, matching), matching
        ).drop("_age")

    def commit(self, batch: str | int, **changes: Replace | Upsert) -> None:
        """Apply changes to the named tables atomically. Replaying a committed batch is a no-op."""
        if self.has(batch):
            return
        n_commits, entries = self._newest_manifest()

        def apply(name: str, change: Replace | Upsert) -> None:
            if isinstance(change, Replace) or name not in entries:
                entries[name] = self._new_table(change)
            version = f"{name}/{n_commits + 1:09d}-{uuid.uuid4().hex[:8]}"
            self._write(entries[name], change.rows, version)
            self._fold(entries[name], f"{version}-folded")

        run_concurrently(
            self.spark, [partial(apply, *change) for change in changes.items()]
        )
        manifest = json.dumps({name: asdict(entry) for name, entry in entries.items()})
        storage.publish_text(
            self.spark, self._manifest_path(n_commits + 1, str(batch)), manifest
        )

    def superseded(self) -> list[str]:
        """List folders not referenced by the latest manifest. Do not call during a commit."""
        stale_paths = []
        for name, entry in self._newest_manifest()[1].items():
            active = set(map(_parse_version, self._parts_for(entry, None)))
            stored = storage.folder_sizes(self.spark, f"{self.folder}/{name}/*")
            stale_paths += [
                f"{self.folder}/{name}/{version}" for version in stored.keys() - active
            ]
        return sorted(stale_paths)

    def _manifest_path(self, number: int | None, batch: str) -> str:
        return f"{self.folder}/commits/{'*' if number is None else f'{number:09d}'}.{batch}.json"

    def _newest_manifest(self) -> tuple[int, dict[str, _TableEntry]]:
        n_commits = storage.count_glob_matches(
            self.spark, self._manifest_path(None, "*")
        )
        if not n_commits:
            return 0, {}
        manifest = json.loads(
            storage.read_text(self.spark, self._manifest_path(n_commits, "*"))
        )
        return n_commits, {
            name: _TableEntry(**entry) for name, entry in manifest.items()
        }

    def _new_table(self, change: Replace | Upsert) -> _TableEntry:
        schema = change.rows.schema.jsonValue()
        if isinstance(change, Replace):
            return _TableEntry(schema)
        n_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS)))
        return _TableEntry(
            schema, list(change.key), n_buckets if change.bucketed else 1
        )

    def _write(self, entry: _TableEntry, df: DataFrame, version: str) -> None:
        """Write ``df`` as one new part per affected bucket and record the parts in ``entry``."""
        path = f"{self.folder}/{version}"
        if entry.n_buckets == 1:
            df.write.parquet(f"{path}/bucket=0")
        else:
            bucketed_df = df.withColumn("bucket", entry.bucket()).hint(
                "rebalance", "bucket"
            )
            sorted_df = bucketed_df.sortWithinPartitions("bucket", *entry.key)
            sorted_df.write.partitionBy("bucket").parquet(path)
        for bucket, size in storage.folder_sizes(
            self.spark, f"{path}/bucket=*"
        ).items():
            entry.parts.setdefault(bucket, {})[f"{version}/{bucket}"] = size

    def _fold(self, entry: _TableEntry, version: str) -> None:
        """Compact the newest parts of each bucket that has more than ``_MAX_PARTS`` parts.

        An old part that is larger than all newer parts combined is skipped, so small batches do
        not trigger a rewrite of a large table.
        """
        parts_to_compact = []
        for parts in (
            parts for parts in entry.parts.values() if len(parts) > _MAX_PARTS
        ):
            selected = list(parts)
            while len(selected) > 2 and parts[selected[0]] > sum(
                map(parts.get, selected[1:])
            ):
                del selected[0]
            parts_to_compact += selected
            for part in selected:
                del parts[part]
        if parts_to_compact:
            self._write(entry, self._merged(entry, parts_to_compact, None), version)

    def _parts_for(self, entry: _TableEntry, matching: DataFrame | None) -> list[str]:
        buckets: Iterable[str] = entry.parts
        if (
            matching is not None
            and entry.n_buckets > 1
            and entry.key[0] in matching.columns
        ):
            bucket_rows = matching.select(entry.bucket()).distinct().collect()
            buckets = (f"bucket={bucket_id}" for (bucket_id,) in bucket_rows)
        return list(
            chain.from_iterable(entry.parts.get(bucket, ()) for bucket in buckets)
        )

    def _rows(
        self, entry: _TableEntry, parts: list[str], matching: DataFrame | None
    ) -> DataFrame:
        """Read matching rows from ``parts``, tagged with their version's ``_age`` (0 is newest)."""
        schema = StructType.fromJson(entry.schema)
        paths_by_version = defaultdict(list)
        for part in parts:
            paths_by_version[_parse_version(part)].append(f"{self.folder}/{part}")
        version_dfs = [
            self.spark.read.schema(schema).parquet(*paths_by_version[version])
            for version in sorted(paths_by_version, reverse=True)
        ] or [self.spark.createDataFrame([], schema)]
        tagged_dfs = (
            df.withColumn("_age", lit(age)) for age, df in enumerate(version_dfs)
        )
        df = reduce(DataFrame.unionByName, tagged_dfs)
        if matching is None:
            return df
        lookup_keys = matching.select(struct(*matching.columns).alias("_wanted"))
        return df.join(lookup_keys, struct(*matching.columns) == col("_wanted"), "semi")

    def _merged(
        self, entry: _TableEntry, parts: list[str], matching: DataFrame | None
    ) -> DataFrame:
        """Deduplicate across versions, keeping the latest row for each matching key."""
        df = self._rows(entry, parts, matching)
        if len(set(map(_parse_version, parts))) > 1:
            df = df.withColumn("_age", row_number_within(entry.key, ["_age"])).where(
                "_age = 1"
            )
        return df.drop("_age")


def _parse_version(part: str) -> str:
    """Extract the version from ``<table>/<version>/bucket=<n>``. Versions sort chronologically."""
    return part.split("/")[-2]
