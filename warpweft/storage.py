"""Storage utilities for intermediate and durable data.

Data is stored on a file system shared by all executors, so it survives executor loss. Paths are resolved
through the Hadoop FileSystem API and may point to any store that Spark can access.
"""

from __future__ import annotations

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from warpweft.session import eager_shuffle_cleanup

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_COMMIT_MARKER = "_COMMITTED"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which may be unset only in local mode."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="warpweft-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, logging it so that side outputs can be found."""
    path = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/warpweft/{prefix}-{uuid.uuid4().hex}"
    )
    log.info("%s goes to %s", prefix, path)
    return path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``frame`` as Parquet to a new directory and return a DataFrame that reads from it."""
    frame.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. If it is already persisted, it stays persisted."""
    storage_level = frame.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that other libraries resolve it the same way as Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document, such as a config or report, to a new file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _delete_path(spark: SparkSession, owned_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, owned_path)
    fs.delete(hadoop_path, True)


class ScratchSpace:
    """Stores intermediate tables between iterations, in a temporary directory that ``close`` deletes."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_temp_path(spark, prefix)
        self._latest: dict[str, str] = {}

    def replace(
        self,
        name: str,
        frame: DataFrame,
        write_fn: Callable[..., DataFrame] = write_table,
        **options: object,
    ) -> DataFrame:
        """Write ``frame``, delete the previous table stored under ``name``, and return the new table."""
        path = f"{self._folder}/{name}-{uuid.uuid4().hex}"
        with eager_shuffle_cleanup(self._spark):
            written_df = write_fn(frame, path, **options)
        if name in self._latest:
            _delete_path(self._spark, self._latest[name])
        self._latest[name] = path
        return written_df

    def close(self) -> None:
        _delete_path(self._spark, self._folder)


class Version(NamedTuple):
    number: int
    kind: str
    path: str


class VersionedDirectory:
    """A directory of numbered versions, each visible only once it contains a commit marker.

    Each write attempt uses a unique subdirectory, so partial output from a failed writer is ignored
    and never needs to be overwritten. Assumes a single writer at a time.
    """

    _NAME = re.compile(r"(\d+)-([a-z]+)-[0-9a-f]+")

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._written: set[str] = set()

    def newest_first(self) -> Iterator[Version]:
        matches = filter(
            None, map(self._NAME.fullmatch, list_child_names(self._spark, self._path))
        )
        candidates = [
            Version(int(match[1]), match[2], f"{self._path}/{match[0]}")
            for match in matches
        ]
        for version in sorted(candidates, reverse=True):
            if exists(self._spark, f"{version.path}/{_COMMIT_MARKER}"):
                yield version

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    @contextmanager
    def commit(self, version_number: int, kind: str) -> Iterator[str]:
        """Yield an output path and commit it as a version if the block exits without an error."""
        path = f"{self._path}/{version_number:08d}-{kind}-{uuid.uuid4().hex}"
        yield path
        write_json(self._spark, f"{path}/{_COMMIT_MARKER}", {})
        self._written.add(path)

    def discard(self, version: Version, subdir: str = "") -> None:
        """Delete a version, or its ``subdir``, if this instance wrote it. Data from earlier runs is never deleted."""
        if version.path in self._written:
            self._written.remove(version.path)
            if not subdir:
                _delete_path(self._spark, f"{version.path}/{_COMMIT_MARKER}")
            _delete_path(self._spark, f"{version.path}/{subdir}")
