"""Append-only Parquet tables that commit each numbered load exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spreadhouse.operators.joins import fits_broadcast, split_join_candidates
from spreadhouse.schemas import DATE, INT, TEXT, columns_of, schema_of
from spreadhouse.sinks.commits import Manifest
from spreadhouse.storage import (
    empty_dataframe,
    escape_glob,
    glob_paths,
    materialize,
    get_size_bytes,
)

# Compact this many adjacent segments of the same generation, unless they exceed the size limit.
SEGMENTS_PER_MERGE = 24
_MAX_MERGED_BYTES = 16 << 30
# Maximum input tasks per shuffle key, so a single-month load is not skewed onto one key.
_TASKS_PER_GROUP = 16


class LoadOrderError(ValueError):
    """Raised when a new load number is not greater than all committed load numbers."""


def collect_event_dates(df: DataFrame) -> list[date]:
    """Collect the distinct ``event_date`` values, which are few enough to fit on the driver."""
    return [row.event_date for row in df.select("event_date").distinct().collect()]


def repartition_by_month(df: DataFrame, month: Column) -> DataFrame:
    """Rebalance rows into well-sized partitions that each contain only a few months."""
    keys = {
        "_month": month,
        "_tasks": F.floor(F.spark_partition_id() / _TASKS_PER_GROUP),
    }
    return df.withColumns(keys).hint("rebalance", *keys).drop(*keys)


class _Segment(NamedTuple):
    """Metadata, including event dates, for a directory holding loads ``first`` to ``last``."""

    folder: str
    first: int
    last: int
    generation: int
    size: int
    days: list[str]


@dataclass(frozen=True)
class LoadTable:
    """A single-writer table that appends each load as a new segment directory.

    A load is committed once it is recorded in the manifest. An interrupted load is invisible to
    readers and can be retried, and repeating a committed load is a no-op. The manifest also tracks
    each segment's event dates, and small segments are compacted as they accumulate, so read
    overhead does not grow over time.

    Tables with an ``event_date`` column are partitioned by ``event_month`` and sorted by date.
    Daily partitions would spread each load's late-arriving rows over dozens of small files.

    If ``fold`` is set, loads contain deltas, and ``fold`` reduces any consecutive loads to their
    net result. Updates then write only their changes; :meth:`current` and compaction apply
    ``fold``.

    If ``gather`` is false, loads are assumed to have well-sized partitions and are not rebalanced.
    ``compression`` sets the codec for new files and defaults to the session's codec.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame] | None = None
    gather: bool = True
    compression: str | None = None

    def loads(self) -> list[int]:
        """Return all committed load numbers in ascending order."""
        return [
            load_no
            for first, last in self._state()[0]
            for load_no in range(first, last + 1)
        ]

    def last_load(self, before: float = float("inf")) -> int | None:
        """Return the latest committed load number, optionally limited to those below ``before``."""
        range_ends = (
            min(last, before - 1) for first, last in self._state()[0] if first < before
        )
        return max(range_ends, default=None)

    def has(self, load_no: int) -> bool:
        """Return whether the load has been committed."""
        return self.last_load(before=load_no + 1) == load_no

    def awaits(self, load_no: int) -> bool:
        """Return whether the load is pending. Raise ``LoadOrderError`` if it is out of order."""
        latest_load_no = self.last_load()
        if latest_load_no is None or latest_load_no < load_no:
            return True
        if not self.has(load_no):
            raise LoadOrderError(
                f"load {load_no} is out of order: {self.path} is at {latest_load_no}"
            )
        return False

    def read(
        self,
        *,
        loads: Sequence[int] | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Read stored rows with their ``load_no``, optionally filtered by load or event date.

        Directories that cannot match are pruned before file listing.
        """
        segments = self._state()[1]
        if loads is not None:
            segments = [
                s for s in segments if any(s.first <= n <= s.last for n in loads)
            ]
        df = self._scan(segments, days)
        return df if loads is None else df.filter(F.col("load_no").isin(list(loads)))

    def read_previous(self, load_no: int) -> DataFrame:
        """Read the latest load before ``load_no``, for tables that store a snapshot per load."""
        previous_load_no = self.last_load(before=load_no)
        return self.read(loads=[] if previous_load_no is None else [previous_load_no])

    def current(self) -> DataFrame:
        """Return the current table state across all loads, applying ``fold`` if it is set."""
        return self._folded(self.read()).select(*self.schema.names)

    def append(self, df: DataFrame, load_no: int) -> None:
        """Write and commit ``df`` as load ``load_no``, unless that load is already committed."""
        if not self.awaits(load_no):
            return
        load_ranges, segments = self._state()
        load_df = df.withColumn("load_no", F.lit(load_no))
        segments.append(self._write(load_df, load_no, load_no, generation=0))
        is_consecutive = load_ranges and load_ranges[-1][1] == load_no - 1
        load_ranges.append(
            [load_ranges.pop()[0] if is_consecutive else load_no, load_no]
        )
        self._manifest.write(
            {"loads": load_ranges, "segments": self._merge_newest(segments)}
        )

    def unused_folders(self) -> list[str]:
        """List orphaned directories from compaction or interrupted loads; they are never read."""
        active_folders = {segment.folder for segment in self._state()[1]}
        all_paths = glob_paths(self.spark, f"{escape_glob(self.path)}/loads=*")
        return [
            path for path in all_paths if path.rpartition("/")[2] not in active_folders
        ]

    def last_key(self, key: str) -> int:
        """Return the maximum of a key that increases across loads, or 0 if the table is empty."""
        for segment in reversed(self._state()[1]):
            max_key = self._scan([segment]).agg(F.max(key)).first()[0]
            if max_key is not None:
                return max_key
        return 0

    def stored_among(
        self, keys: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Return the ``keys`` that already exist in the table, using null-safe equality.

        ``keys`` must be distinct and materialized. The scan is filtered by ``predicate`` and, if
        the keys include ``event_date``, pruned to their dates. If the keys are small enough to
        broadcast, the table is scanned without a shuffle. Otherwise, a bitmap of the keys
        pre-filters the rows to shuffle.
        """
        table_df = self.read(
            days=collect_event_dates(keys) if "event_date" in keys.columns else None
        )
        if predicate is not None:
            table_df = table_df.filter(predicate)
        stored_df = table_df.select(*keys.columns)
        # The bitmap needs matching types: equal values of different types hash differently.
        if not fits_broadcast(keys) and stored_df.dtypes == keys.dtypes:
            stored_df, _ = split_join_candidates(stored_df, keys, keys.columns)
        stored_df = stored_df.distinct()
        return stored_df.join(
            keys, _null_safe_join_conditions(stored_df, keys, keys.columns), "left_semi"
        )

    def unseen(
        self, df: DataFrame, key: Sequence[str], *, only: str | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not stored yet. ``df`` must be unique on ``key``.

        ``only`` names a boolean column; rows where it is false skip deduplication and may repeat.
        """
        if self.last_load() is None:
            return df
        df = materialize(df)
        should_dedupe = F.col(only) if only else F.lit(True)
        keys = df.filter(should_dedupe).select(*key)
        existing_keys = self.stored_among(keys)
        if not fits_broadcast(keys):
            # Duplicates are usually rare; accurate size statistics let Spark avoid shuffling ``df``.
            existing_keys = materialize(existing_keys)
        return df.join(
            existing_keys,
            [*_null_safe_join_conditions(df, existing_keys, key), should_dedupe],
            "left_anti",
        )

    @property
    def _is_dated(self) -> bool:
        return "event_date" in self.schema.names

    @property
    def _columns(self) -> StructType:
        return schema_of(**columns_of(self.schema), load_no=INT)

    @property
    def _manifest(self) -> Manifest:
        return Manifest(self.spark, f"{self.path}/_manifest")

    def _state(self) -> tuple[list[list[int]], list[_Segment]]:
        """Return the inclusive ranges of committed load numbers and the segments, oldest first."""
        state = {"loads": [], "segments": []} | self._manifest.read()
        return state["loads"], [_Segment(*fields) for fields in state["segments"]]

    def _folded(self, df: DataFrame) -> DataFrame:
        return self.fold(df) if self.fold else df

    def _scan(
        self, segments: list[_Segment], days: Collection[date] | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/{segment.folder}" for segment in segments]
        if days is not None:
            requested_days = set(map(str, days))
            paths = [
                f"{path}/event_month={month}-01"
                for path, segment in zip(paths, segments)
                for month in sorted(
                    {day[:-3] for day in requested_days.intersection(segment.days)}
                )
            ]
        schema = (
            self._columns.add("event_month", DATE) if self._is_dated else self._columns
        )
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema.add("loads", TEXT)).option(
            "basePath", self.path
        )
        df = reader.parquet(*paths).drop("loads")
        if days is None:
            return df
        month_filter = F.col("event_month").isin(
            sorted({day.replace(day=1) for day in days})
        )
        return df.filter(month_filter & F.col("event_date").isin(list(days)))

    def _write(
        self, df: DataFrame, first: int, last: int, *, generation: int
    ) -> _Segment:
        should_rebalance = self.gather or generation > 0
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._columns)
        )
        if self._is_dated:
            df = df.withColumn("event_month", F.trunc("event_date", "month"))
            df = (
                repartition_by_month(df, F.col("event_month"))
                if should_rebalance
                else df
            )
            sorted_df = df.sortWithinPartitions("event_month", "event_date")
            writer = sorted_df.write.partitionBy("event_month")
        else:
            writer = (df.hint("rebalance") if should_rebalance else df).write
        # Each write attempt uses a unique directory, so existing data is never overwritten.
        folder = f"loads={first}_{last}_{uuid.uuid4().hex[:12]}"
        writer.parquet(f"{self.path}/{folder}", compression=self.compression)

        size_bytes = get_size_bytes(self.spark, f"{self.path}/{folder}")
        segment = _Segment(folder, first, last, generation, size_bytes, days=[])
        if self._is_dated:
            segment.days.extend(
                sorted(map(str, collect_event_dates(self._scan([segment]))))
            )
        return segment

    def _merge_newest(self, segments: list[_Segment]) -> list[_Segment]:
        """Recursively apply tiered compaction to the newest segments.

        This keeps the segment count low while rewriting each row only once per generation.
        """
        older = segments[:-SEGMENTS_PER_MERGE]
        candidates = segments[-SEGMENTS_PER_MERGE:]
        generation = candidates[-1].generation
        if [segment.generation for segment in candidates] != [
            generation
        ] * SEGMENTS_PER_MERGE:
            return segments
        if sum(segment.size for segment in candidates) > _MAX_MERGED_BYTES:
            return segments
        df = self._folded(self._scan(candidates))
        merged = self._write(
            df, candidates[0].first, candidates[-1].last, generation=generation + 1
        )
        return self._merge_newest([*older, merged])


def _null_safe_join_conditions(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> list[Column]:
    return [left[name].eqNullSafe(right[name]) for name in columns]
