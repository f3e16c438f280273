"""Streaming binary file I/O between Spark tasks and shared storage."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from spreadhouse import storage

_BUFFER_BYTES = 1 << 20
_MAX_READ_TASKS = 100_000


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and return its full URI. Raise ``FileExistsError`` if it is not empty."""
    if storage.glob_paths(spark, f"{storage.escape_glob(path)}/*"):
        raise FileExistsError(f"{path} is not empty")
    return storage.make_folder(spark, path)


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file listing, which is so small that Spark would process it in one task."""
    return files.repartition(max(1, min(files.count(), _MAX_READ_TASKS)))


@contextmanager
def publishing(address: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file, and move the file to ``address`` once it is complete.

    A failed task leaves only a hidden temporary file, and a retry commits to the same final path.
    """
    file_system, path = _resolve_filesystem(address)
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_input_stream(address: str) -> io.BufferedReader:
    """Open a buffered input stream, decompressing it based on the file extension."""
    file_system, path = _resolve_filesystem(address)
    return io.BufferedReader(file_system.open_input_stream(path), _BUFFER_BYTES)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", address), safe="/:@")
    )
