"""Shared storage: file system helpers and scratch tables that survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spreadhouse.session import runs_in_one_process

# Parquet's default codec does not compress high-entropy text such as hexadecimal ids.
DENSE_CODEC = "zstd"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists, on any file system that Spark can access."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising ``FileExistsError`` if the path exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only on paths the running job has just created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a typed DataFrame that the optimizer knows is empty, so it can eliminate joins."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if runs_in_one_process(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` and return its path.

    It is removed when the enclosing :func:`scratch_scope` ends, or else with the application.
    """
    path = f"{_scratch_root(spark)}/spreadhouse-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    scoped_paths = _scoped_folders.get()
    if scoped_paths is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in long-running jobs."""
    scoped_paths: list[str] = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            delete_path(spark, path)


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), *, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    This truncates lineage in a way that survives executor loss, freezes nondeterministic values,
    and gives downstream steps column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "rows")
    df.write.mode("append").partitionBy(*partition_by).parquet(
        path, compression=compression
    )
    return spark.read.schema(df.schema).parquet(path)
