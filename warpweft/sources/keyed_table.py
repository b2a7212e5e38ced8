"""A merge-on-read Parquet table with one row per key and atomic, idempotent upserts.

Plain Parquet does not support in-place updates. Each upsert therefore writes only the changed rows as a new
numbered version, and reads apply those change sets on top of the latest snapshot. Reapplying a version number
is a no-op, which makes replays safe.

A snapshot is a manifest of files sorted by key, with the key range of each. A merge reads only the files whose
range contains one of its keys. Compaction rewrites only the affected files and reuses the rest in the new manifest.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit, max_by, struct
from pyspark.sql.types import NumericType, StructType

from warpweft.frames import create_small_df
from warpweft.operators.joins import is_small
from warpweft.partitioning import spread, task_count_for_rows
from warpweft.storage import (
    Version,
    VersionedDirectory,
    read_json,
    write_json,
    write_table,
)

# A snapshot has the same version number as its last change set, and sorts as the newer of the two by name.
_SNAPSHOT, _CHANGES = "snapshot", "changes"

# Estimated bytes per key when sizing a broadcast, allowing for keys that contain a short string.
_KEY_BYTES = 64

Transform = Callable[[DataFrame], DataFrame]


class _SnapshotFile(NamedTuple):
    """A manifest entry: the file's path relative to the table root, and the min and max of its range key."""

    path: str
    low: float
    high: float


class KeyedTable:
    """A versioned table with non-null keys, range-partitioned into files by the first numeric key (the range key).

    After ``max_change_sets`` upserts, the next one compacts the table into a new snapshot. Versions not needed by
    the last ``keep_snapshots`` snapshots then *expire*; the default gives readers one compaction interval to finish.
    The table deletes the expired directories that it wrote itself, and ``expired_paths`` lists those of earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_change_sets: int = 16,
        keep_snapshots: int = 2,
        max_rows_per_file: int = 2_000_000,
    ):
        self._spark, self._path = spark, path.rstrip("/")
        self._versions = VersionedDirectory(spark, path)
        self._schema = schema
        fields = StructType.fromDDL(schema)
        self._columns = fields.names
        self._keys = list(keys)
        self._values = [name for name in self._columns if name not in keys]
        self._range_keys = [
            key for key in keys if isinstance(fields[key].dataType, NumericType)
        ][:1]
        self._max_change_sets = max_change_sets
        self._keep_snapshots = keep_snapshots
        self._file_rows = max_rows_per_file

    def has_version(self, version: int) -> bool:
        latest = self._versions.latest()
        return latest is not None and latest.number >= version

    def read(self) -> DataFrame:
        files, changes = self._layers()
        return (
            self._scan(files)
            if changes is None
            else self._overlay(self._scan(files), changes)
        )

    def initialise(self, rows: DataFrame, max_rows: int = 0) -> None:
        """Write ``rows`` as version 0 if the table has no versions. ``max_rows`` determines the sort's parallelism."""
        if not self.has_version(0):
            self._write_snapshot(0, rows.select(*self._columns), [], max_rows)

    def upsert(
        self, version: int, rows: DataFrame, delete_if: Column | None = None
    ) -> None:
        """Insert or replace ``rows``, which must have unique keys. Rows matching ``delete_if`` are deleted."""
        if self.has_version(version):
            return
        deleted = lit(False) if delete_if is None else delete_if
        changes = rows.select(
            *self._columns,
            deleted.alias("_deleted"),
            lit(version).cast("long").alias("_version"),
        )
        with self._versions.commit(version, _CHANGES) as path:
            changes.write.parquet(path)
        if len(self._versions_since(1)) > self._max_change_sets:
            self._compact(version)

    def merge(
        self,
        version: int,
        rows: DataFrame,
        combine: Transform,
        delete_if: Column | None = None,
    ) -> None:
        """Union ``rows`` with the stored rows that have matching keys, apply ``combine`` and upsert the result.

        ``rows`` is evaluated several times, so it should be cheap to read.
        """
        if self.has_version(version):
            return
        if self.has_version(0):
            rows = rows.unionByName(self._rows_for(rows).select(*rows.columns))
        self.upsert(version, combine(rows), delete_if)

    def add(
        self,
        version: int,
        increments: DataFrame,
        derive: Transform | None = None,
        delete_if: Column | None = None,
    ) -> None:
        """Add the non-key columns of ``increments`` to the stored values; ``derive`` computes any other columns."""
        sum_exprs = [
            f"sum(`{name}`) AS `{name}`"
            for name in increments.columns
            if name not in self._keys
        ]

        def sum_by_key(rows: DataFrame) -> DataFrame:
            totals = rows.groupBy(*self._keys).agg(*map(expr, sum_exprs))
            return derive(totals) if derive else totals

        self.merge(version, increments, sum_by_key, delete_if)

    def superseded_paths(self) -> list[str]:
        """Return the version directories that the current state does not reference, whether or not they expired."""
        return [version.path for version in self._unneeded(1)]

    def expired_paths(self) -> list[str]:
        """Return the expired directories written by earlier runs, for a retention job to delete."""
        return [version.path for version in self._unneeded(self._keep_snapshots)]

    def _unneeded(self, n_snapshots: int) -> list[Version]:
        retained = self._versions_since(n_snapshots)
        referenced_dirs = {
            file.path.partition("/")[0]
            for version in retained
            for file in self._files_of(version)
        }
        older = (
            version
            for version in self._versions.newest_first()
            if version not in retained
        )
        return [
            version
            for version in older
            if version.path.rpartition("/")[2] not in referenced_dirs
        ]

    def _versions_since(self, n_snapshots: int) -> list[Version]:
        """Return the last ``n_snapshots`` snapshots (at least one) and their later change sets, newest first."""
        recent = []
        for version in self._versions.newest_first():
            recent.append(version)
            if version.kind == _SNAPSHOT and (n_snapshots := n_snapshots - 1) <= 0:
                break
        return recent

    def _files_of(self, version: Version) -> list[_SnapshotFile]:
        manifest = (
            read_json(self._spark, f"{version.path}/files.json")["files"]
            if version.kind == _SNAPSHOT
            else []
        )
        return [_SnapshotFile(*entry) for entry in manifest]

    def _layers(self) -> tuple[list[_SnapshotFile], DataFrame | None]:
        """Return the files of the latest snapshot and the changes committed since, if any."""
        live_versions = self._versions_since(1)
        paths = [version.path for version in live_versions if version.kind == _CHANGES]
        reader = self._spark.read.schema(
            f"{self._schema}, _deleted boolean, _version long"
        )
        return self._files_of(live_versions[-1]) if live_versions else [], (
            reader.parquet(*paths) if paths else None
        )

    def _scan(self, files: Sequence[_SnapshotFile]) -> DataFrame:
        if not files:
            return create_small_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{file.path}" for file in files)
        )

    def _position(self) -> Column:
        """Return the range key as a double. Rounding preserves order, so it can only make a range match more keys."""
        return coalesce(*self._range_keys, lit(0)).cast("double").alias("position")

    def _touched(
        self, files: list[_SnapshotFile], rows: DataFrame
    ) -> list[_SnapshotFile]:
        """Prune ``files`` to those whose range contains a key of ``rows``. Collects at most two numbers per file."""
        if len(files) < 2:
            return files
        bounds = {
            file: (file.low, math.nextafter(file.high, math.inf)) for file in files
        }
        splits = sorted({-math.inf, math.inf}.union(*bounds.values()))
        bins = Bucketizer(
            splits=splits, inputCol="position", outputCol="span"
        ).transform(rows.select(self._position()))
        hits = sorted(
            splits[int(bin_index)]
            for (bin_index,) in bins.select("span").distinct().collect()
        )
        return [
            file
            for file, (start, end) in bounds.items()
            if bisect_left(hits, start) < bisect_left(hits, end)
        ]

    def _compact(self, version_number: int) -> None:
        files, changes = self._layers()
        affected_files = self._touched(files, changes)
        stored = self._scan(affected_files)
        reused_files = sorted(set(files) - set(affected_files))
        self._write_snapshot(
            version_number,
            self._overlay(stored, changes),
            reused_files,
            stored.count() + changes.count(),
        )
        for version in self._unneeded(self._keep_snapshots):
            self._versions.discard(version)

    def _write_snapshot(
        self,
        version: int,
        rows: DataFrame,
        reused_files: list[_SnapshotFile],
        max_rows: int,
    ) -> None:
        keys = list(dict.fromkeys(self._range_keys + self._keys))
        n_tasks = task_count_for_rows(self._spark, max_rows)
        sorted_rows = rows.orderBy(keys)
        if n_tasks > 1:
            sorted_rows = rows.repartitionByRange(n_tasks, *keys).sortWithinPartitions(
                keys
            )
        with self._versions.commit(version, _SNAPSHOT) as path:
            written = write_table(
                sorted_rows, f"{path}/rows", maxRecordsPerFile=str(self._file_rows)
            )
            by_file = written.select("_metadata.file_name", self._position()).groupBy(
                "file_name"
            )
            ranges = by_file.agg(F.min("position"), F.max("position")).collect()
            dir_name = path.rpartition("/")[2]
            files = reused_files + [
                _SnapshotFile(f"{dir_name}/rows/{name}", low, high)
                for name, low, high in ranges
            ]
            write_json(self._spark, f"{path}/files.json", {"files": files})

    def _filter_by_keys(
        self, stored: DataFrame, rows: DataFrame, how: str
    ) -> DataFrame:
        """Join ``stored`` to the keys of ``rows``. Small key sets are broadcast to avoid shuffling ``stored``."""
        keys = rows.select(*self._keys)
        if is_small(keys, keys.count(), _KEY_BYTES):
            return stored.join(broadcast(keys), self._keys, how)
        n_rows = stored.count()
        stored, keys = (
            spread(side, n_rows, *self._keys) for side in (stored, keys.distinct())
        )
        return stored.join(keys, self._keys, how)

    def _overlay(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = self._filter_by_keys(snapshot, changes, "left_anti")
        return self._newest(changes).unionByName(unchanged)

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self._values, "_deleted"), "_version").alias("_row")
        latest_by_key = (
            changes.groupBy(*self._keys).agg(latest_row).select(*self._keys, "_row.*")
        )
        return latest_by_key.filter("NOT _deleted").select(*self._columns)

    def _rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current stored rows whose keys appear in ``keys_df``."""
        files, changes = self._layers()
        history = self._scan(self._touched(files, keys_df)).selectExpr(
            "*", "false AS _deleted", "-1L AS _version"
        )
        if changes is not None:
            history = history.unionByName(changes)
        return self._newest(self._filter_by_keys(history, keys_df, "left_semi"))
