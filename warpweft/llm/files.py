"""Direct file I/O from tasks, on any file system that Arrow supports (local mounts, HDFS, S3, GCS).

Each task attempt writes to a unique file name, and a file is valid only once a table committed by Spark references
it. A failed or retried attempt can therefore leave an orphan file, but never corrupt or duplicate output.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def make_attempt_filename() -> str:
    """Generate a unique file name that sorts by the current task's partition id."""
    return f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map on local file systems and range requests elsewhere."""
    filesystem, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
