"""Versioned result tables that can be replaced or updated while they are being read.

Overwriting a Parquet directory breaks running readers and loses the table if the job fails. Data is therefore
always written to a new directory, and a small numbered manifest, written last, lists the table's directories.
Readers use the latest manifest. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringwatch.operators.history import get_latest_records
from ringwatch.runtime import files
from ringwatch.runtime.literals import create_empty_df
from ringwatch.runtime.parallel import run_in_parallel
from ringwatch.runtime.scratch import create_scratch_dir, write_observed
from ringwatch.sources.schemas import SCHEMAS
from ringwatch.sources.tables import (
    Marketplace,
    append_table,
    read_table,
    get_table_path,
)

KEPT_VERSIONS = 30
MAX_CHANGE_SETS = 16

TagValue = int | float | str


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. ``base`` and ``changes`` map directory names to their row counts."""

    version: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    base: dict[str, int] = field(default_factory=dict)
    changes: dict[str, int] = field(default_factory=dict)
    keys: Sequence[str] = ()
    combine: dict[str, str] = field(default_factory=dict)
    batch_id: int | None = None
    tags: dict[str, TagValue] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return [*self.base, *self.changes]

    @property
    def has_many_changes(self) -> bool:
        """Whether the change sets hold at least a quarter as many rows as the base."""
        return 4 * sum(self.changes.values()) >= sum(self.base.values())


class _ManifestLog:
    """The commit log of a table or table set, stored as numbered manifests."""

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self.spark = spark
        self.name = name
        self.path = files.join(root, name)
        self.manifest_folder = files.join(self.path, "versions")
        self._own_folders: list[files.ManagedDirectory] = []
        self._recent: deque[Manifest] = deque(maxlen=KEPT_VERSIONS)
        self._newest_seen = 0

    def version(self) -> int:
        """Return the latest committed version, starting at 1, or 0 if there is none."""
        latest, step = self._newest_seen, 1
        # Versions are contiguous, so an exponential search finds the latest without listing every manifest.
        while step:
            if files.exists(
                self.spark,
                files.join(self.manifest_folder, _format_manifest_name(latest + step)),
            ):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        self._newest_seen = latest
        return latest

    def manifest(self, version: int | None = None) -> Manifest:
        version = self.version() if version is None else version
        if not version:
            return Manifest()
        text = files.read_text(
            self.spark, files.join(self.manifest_folder, _format_manifest_name(version))
        )
        return Manifest(**json.loads(text))

    def superseded_folders(self) -> list[str]:
        """List data directories that no retained version uses, for manual cleanup. Excludes in-progress writes."""
        oldest = max(self.version() - KEPT_VERSIONS + 1, 0)
        in_use = self.manifest(oldest).folders
        names = files.list_names(self.spark, self.path, "data-*")
        return [
            files.join(self.path, name)
            for name in names
            if _parse_directory_version(name) <= oldest and name not in in_use
        ]

    def _existing(self, version: int | None) -> Manifest:
        manifest = self.manifest(version)
        if not manifest.version:
            raise FileNotFoundError(f"Nothing has been stored at {self.path} yet.")
        return manifest

    def _new_folder(self) -> files.ManagedDirectory:
        self._own_folders.append(
            files.ManagedDirectory(self.spark, self.path, f"data-{self.version() + 1}")
        )
        return self._own_folders[-1]

    def _commit(self, manifest: Manifest) -> None:
        """Commit a version, then delete directories written by this instance that no retained version uses."""
        self._recent.append(manifest)
        files.create_text(
            self.spark,
            self.manifest_folder,
            _format_manifest_name(manifest.version),
            json.dumps(asdict(manifest)),
        )
        in_use = {name for retained in self._recent for name in retained.folders}
        for folder in [
            folder for folder in self._own_folders if folder.name not in in_use
        ]:
            folder.remove()
            self._own_folders.remove(folder)


def _format_manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_directory_version(folder: str) -> int:
    return int(folder.split("-")[1])


class TableSet(_ManifestLog):
    """A group of tables published atomically, so readers never mix the results of two runs."""

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Sequence[str] = (),
        derived: (
            Mapping[str, tuple[str, Callable[[DataFrame], DataFrame]]] | None
        ) = None,
        **tags: TagValue,
    ) -> dict[str, DataFrame]:
        """Write all tables as the next version and return them read back from storage.

        ``derived`` maps a table name to ``(source_name, transform)``. The transform is applied to the source
        table's written output, so the source is computed only once.
        """
        version, folder, tables = self.version() + 1, self._new_folder(), dict(tables)

        def write_table(name: str) -> int:
            return write_observed(
                tables[name], files.join(folder.path, name), partition_by=partition_by
            )["row_count"]

        counts = dict(
            zip(
                tables,
                run_in_parallel(
                    self.spark, *[partial(write_table, name) for name in tables]
                ),
            )
        )
        for name, (source_name, transform) in (derived or {}).items():
            source_df = self.spark.read.schema(tables[source_name].schema).parquet(
                files.join(folder.path, source_name)
            )
            tables[name] = transform(source_df)
            counts[name] = write_table(name)
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        self._commit(
            Manifest(
                version,
                schemas,
                {folder.name: sum(counts.values())},
                tags={**tags, **counts},
            )
        )
        return self.read(version)

    def row_counts(self, version: int | None = None) -> dict[str, int]:
        """Return the number of rows written to each table."""
        manifest = self._existing(version)
        return {name: manifest.tags[name] for name in manifest.schemas}

    def read(self, version: int | None = None) -> dict[str, DataFrame]:
        """Read all tables at the given version, defaulting to the latest."""
        manifest = self._existing(version)
        (folder,) = manifest.base
        return {
            name: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                files.join(self.path, folder, name)
            )
            for name, schema in manifest.schemas.items()
        }


class VersionedTable(_ManifestLog):
    """A table that supports full overwrites and incremental, merge-on-read updates.

    Streaming writes pass their ``batch_id`` for idempotency: a batch replayed after a failure is applied only once.
    """

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at the given version, defaulting to the latest. Later writes do not affect the result."""
        return self._rows(self._existing(version))

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the latest version, or return an empty DataFrame with ``schema`` if there is none."""
        manifest = self.manifest()
        return (
            self._rows(manifest)
            if manifest.version
            else create_empty_df(self.spark, schema)
        )

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch is already committed. A stream can only replay its last batch."""
        last_batch_id = None if batch_id is None else self.manifest().batch_id
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.path} holds batch {last_batch_id}, but the stream is at {batch_id}: wrong checkpoint?"
            )
        return last_batch_id is not None and batch_id == last_batch_id

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, **tags: TagValue
    ) -> None:
        """Overwrite the table with ``rows``. ``tags`` carry over to later manifests until the next overwrite."""
        if not self.has_batch(batch_id):
            schemas = {self.name: rows.schema.jsonValue()}
            self._commit(
                Manifest(
                    self.version() + 1,
                    schemas,
                    self._write(rows),
                    batch_id=batch_id,
                    tags=tags,
                )
            )

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows atomically."""
        self._change(rows, batch_id)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        batch_id: int | None = None,
        keep: str | None = None,
    ) -> None:
        """Insert or replace one row per key. If the extra column named by ``keep`` is false, delete the key."""
        self._change(rows, batch_id, keep, keys=list(keys))

    def accumulate(
        self, rows: DataFrame, combine: Mapping[str, str], batch_id: int | None = None
    ) -> None:
        """Merge one row of partial aggregates per key into the table without reading it.

        ``combine`` maps each value column to ``sum``, ``min`` or ``max``. The remaining columns form the key.
        """
        self._change(
            rows,
            batch_id,
            keys=[name for name in rows.columns if name not in combine],
            combine=dict(combine),
        )

    def _change(
        self,
        rows: DataFrame,
        batch_id: int | None,
        keep: str | None = None,
        **merge_options,
    ) -> None:
        if self.has_batch(batch_id):
            return
        rows = (
            rows.withColumnRenamed(keep, "_keep")
            if keep
            else rows.withColumn("_keep", F.lit(True))
        )
        previous = self.manifest()
        if not previous.version:
            self.replace(rows.filter("_keep").drop("_keep"), batch_id)
            return
        version = previous.version + 1
        changes = {
            **previous.changes,
            **self._write(rows.withColumn("_version", F.lit(version).cast("long"))),
        }
        non_empty_changes = {
            folder: row_count for folder, row_count in changes.items() if row_count
        }
        manifest = replace(
            previous,
            version=version,
            changes=non_empty_changes,
            batch_id=batch_id,
            **merge_options,
        )
        self._commit(
            self._compacted(manifest)
            if len(non_empty_changes) > MAX_CHANGE_SETS
            else manifest
        )

    def _write(self, rows: DataFrame) -> dict[str, int]:
        folder = self._new_folder()
        return {folder.name: write_observed(rows, folder.path)["row_count"]}

    def _compacted(self, manifest: Manifest) -> Manifest:
        """Compact the change sets into one. The base is rewritten only once they reach a quarter of its size."""
        if manifest.has_many_changes:
            return replace(manifest, base=self._write(self._rows(manifest)), changes={})
        return replace(manifest, changes=self._write(self._net_changes(manifest)))

    def _scan(self, folders: Mapping[str, int], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[files.join(self.path, name) for name in folders]
        )

    def _net_changes(self, manifest: Manifest) -> DataFrame:
        schema = (
            StructType.fromJson(manifest.schemas[self.name])
            .add("_version", "long")
            .add("_keep", "boolean")
        )
        changes_df = self._scan(manifest.changes, schema)
        if manifest.combine:
            return _aggregate_by_keys(changes_df, manifest)
        needs_dedup = manifest.keys and len(manifest.changes) > 1
        return (
            get_latest_records(changes_df, manifest.keys, "_version")
            if needs_dedup
            else changes_df
        )

    def _rows(self, manifest: Manifest) -> DataFrame:
        base_df = self._scan(
            manifest.base, StructType.fromJson(manifest.schemas[self.name])
        )
        if not manifest.changes:
            return base_df
        if not manifest.keys:
            return base_df.union(self._scan(manifest.changes, base_df.schema))
        changes_df = self._scan(manifest.changes, base_df.schema)
        if manifest.combine and manifest.has_many_changes:
            # Joining to find the changed keys would shuffle more data than re-aggregating all keys once.
            return _aggregate_by_keys(base_df.union(changes_df), manifest).select(
                base_df.columns
            )
        # Spark has size statistics for a plain scan, so it broadcasts small changes instead of shuffling the base.
        join_condition = [
            base_df[key].eqNullSafe(changes_df[key]) for key in manifest.keys
        ]
        if manifest.combine:
            updated_df = _aggregate_by_keys(
                base_df.join(changes_df, join_condition, "left_semi").union(changes_df),
                manifest,
            )
        else:
            updated_df = self._net_changes(manifest).filter("_keep")
        return base_df.join(changes_df, join_condition, "left_anti").union(
            updated_df.select(base_df.columns)
        )


def _aggregate_by_keys(rows: DataFrame, manifest: Manifest) -> DataFrame:
    agg_exprs = [
        F.call_function(function, name).alias(name)
        for name, function in manifest.combine.items()
    ]
    return rows.groupBy(*manifest.keys).agg(*agg_exprs)


class Store:
    """A directory of append-only input tables, versioned result tables and streaming checkpoints.

    Without a ``root``, it uses a scratch directory in shared storage that lasts until the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root) if root else create_scratch_dir(spark, "store").path
        self._tables: dict[str, VersionedTable] = {}
        self._sets: dict[str, TableSet] = {}

    def table(self, name: str) -> VersionedTable:
        """Return a handle to a versioned table, whether or not it has been written yet."""
        return self._tables.setdefault(
            name, VersionedTable(self.spark, self.root, name)
        )

    def table_set(self, name: str) -> TableSet:
        """Return a handle to a versioned group of tables that are published atomically."""
        return self._sets.setdefault(name, TableSet(self.spark, self.root, name))

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows. An append-only table that has never been written reads as empty."""
        if name not in SCHEMAS:
            return self.table(name).read()
        if files.exists(self.spark, get_table_path(self.root, name)):
            return read_table(self.spark, self.root, name)
        return create_empty_df(self.spark, SCHEMAS[name])

    def marketplace(self) -> Marketplace:
        """Return a snapshot of the stored input tables."""
        tables = Marketplace(self.spark, self.root)
        for name in SCHEMAS:
            tables = tables.with_table(name, self.read(name))
        return tables

    def append_table(
        self, name: str, rows: DataFrame, delivery_id: str | None = None
    ) -> int:
        """Append to a fixed-schema table and return the number of rows. Idempotent per ``delivery_id``."""
        return append_table(rows, self.root, name, delivery_id)

    def seed_table(self, name: str, rows: DataFrame) -> None:
        """Seed a fixed-schema table with ``rows`` if it is empty."""
        if self.read(name).isEmpty():
            self.append_table(name, rows)

    def replace_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a result table and return it read back from storage."""
        self.table(name).replace(rows)
        return self.table(name).read()

    def checkpoint_path(self, job: str) -> str:
        """Return a streaming job's checkpoint location, which keeps its offsets and state alongside its tables."""
        return files.join(self.root, "checkpoints", job)
