"""Binary file I/O for Spark tasks, on storage shared by all executors."""

from __future__ import annotations

import posixpath
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def make_attempt_file_name() -> str:
    """Return a file name that sorts by partition and is unique to this task attempt.

    A retried task therefore never overwrites a file. Only files listed in a table committed by
    Spark are valid; orphaned files from failed attempts are never read.
    """
    return f"{TaskContext.get().partitionId():07d}-{uuid4().hex}"


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_location(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def open_mapped(uri: str) -> pa.NativeFile:
    """Open a file, memory-mapped on a mounted file system and with range reads otherwise."""
    filesystem, path = _resolve_location(uri)
    return filesystem.open_input_file(path)


def read_range(file: pa.NativeFile, start: int, length: int) -> pa.Buffer:
    """Read exactly `length` bytes at offset `start`. Zero-copy for memory-mapped files."""
    if start < 0 or start + length > file.size():
        raise ValueError("the file is shorter than its index says")
    file.seek(start)
    return file.read_buffer(length)


def _resolve_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), rest
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
