"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

SLICE_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_package_upload_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and set the Arrow batch size limit if it is unset.

    Spark's default batch size suits narrow rows. Batches of text reach tens of megabytes, and an
    executor holds several copies of them in off-heap memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)
    spark_files_dir = Path(SparkFiles.getRootDirectory())
    archive_path = spark_files_dir / "outgoing" / f"{_PACKAGE_DIR.name}.zip"
    with _package_upload_lock:
        if (spark_files_dir / archive_path.name).exists():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
        spark.sparkContext.addPyFile(str(archive_path))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. Its output must match ``schema``."""

    def process_partition(batches: Batches) -> Batches:
        # A shared allocator lets NumPy reuse memory Arrow freed, and an idle worker release it all.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from func(batches)
        pa.system_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Sum the vectors of size ``length`` that ``func`` returns for each partition.

    Aggregation runs on the executors, so the driver collects one vector regardless of task count.
    """
    schema = pa.schema({"place": pa.int64(), "value": pa.float64()})

    def emit_nonzero_entries(batches: Batches) -> Batches:
        vector = func(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            [indices, vector[indices].astype(np.float64)], schema=schema
        )

    partials_df = map_batches(df, emit_nonzero_entries, schema)
    sums = partials_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(length)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total


def slices(
    batches: Batches, column: str = "text", max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that ``column`` holds at most ``max_bytes`` plus one value per slice."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in iter_runs(lengths_to_offsets(sizes)[:-1] // max_bytes):
            yield batch[start:end]


def batch_rows(rows: Iterable[tuple[dict, int]], schema: pa.Schema) -> Batches:
    """Group ``(row, size in bytes)`` pairs into size-bounded record batches."""
    pending, pending_bytes = [], 0
    for row, size in rows:
        pending.append(row)
        pending_bytes += size
        if pending_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` bounds of each run of equal values."""
    return pairwise([*run_starts(values).tolist(), len(values)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def find_indices(keys: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the index of each key in ``values``, or -1 if it is missing.

    ``keys`` must be distinct. ``values`` may be large.
    """
    key_indices = pc.index_in(values, keys).fill_null(-1).to_numpy()
    matches = np.flatnonzero(key_indices >= 0)
    indices = np.full(len(keys), -1)
    indices[key_indices[matches]] = matches
    return indices


class RaggedArray(NamedTuple):
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: str = "<u4") -> RaggedArray:
        """View the bytes of a string or binary array as ``dtype``. It must not contain nulls."""
        array = array.cast(pa.binary())
        _, offset_buffer, data = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int32, len(array) + 1, 4 * array.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as views."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def joined(self, row_offsets: np.ndarray) -> RaggedArray:
        """Concatenate the rows between each pair of consecutive ``row_offsets`` into one row."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def sums(self) -> np.ndarray:
        """Sum each row using a 64-bit accumulator."""
        totals = np.zeros(len(self.offsets) - 1, np.result_type(self.values, np.int64))
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=totals.dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = pa.array(
            self.offsets.astype(np.int64) * self.values.itemsize, pa.int32()
        )
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class DictionaryEncodedWords(NamedTuple):
    """A dictionary of ``distinct`` words, and each text's ``indices`` into that dictionary."""

    distinct: pa.Array
    indices: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Lowercase ASCII letters and split on ASCII whitespace. Null text produces no words."""
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        )
        words = word_lists.values
        offsets = word_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
        if len(empty_indices):
            words = words.filter(pc.not_equal(words, ""))
        encoded = pc.dictionary_encode(words)
        offsets = offsets - np.searchsorted(empty_indices, offsets)
        return cls(encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets))
