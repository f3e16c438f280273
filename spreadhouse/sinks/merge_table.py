"""Parquet tables with one current row per key, updated by rewriting the affected partitions."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spreadhouse.storage import (
    delete_path,
    empty_dataframe,
    escape_glob,
    exists,
    glob_paths,
    materialize,
    scratch_scope,
    touch,
)

_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class MergeTable:
    """A single-writer partitioned Parquet table stored under ``<path>/current``.

    A ``key`` must be non-null and must always map to the same ``partition``. Spark overwrites a
    partition by deleting it and then moving the new one in, so merged partitions are first staged
    under ``<path>/staged``. If a job fails between those steps, the next merge completes the move.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    partition: str

    @property
    def _current(self) -> str:
        return f"{self.path}/current"

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        if not exists(self.spark, self._current):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self._current)
            .select(*self.schema.names)
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows by key. ``updates_df`` must have one row per key."""

        def upsert_rows(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return target_df.join(updates_df, list(self.key), "left_anti").unionByName(
                updates_df
            )

        self.merge(updates_df, upsert_rows)

    def accumulate(
        self, increments_df: DataFrame, load_no: int, **agg_overrides: Column
    ) -> None:
        """Add ``increments_df``, which must have one row per key, to the stored metrics.

        Metrics are summed unless ``agg_overrides`` specifies another aggregation. The schema must
        include a ``load_no`` column, which tracks the last load applied to each row so that a
        replayed load is not double-counted.
        """
        group_cols = list(dict.fromkeys([*self.key, self.partition]))
        agg_exprs = {
            name: F.sum(name) for name in self.schema.names if name not in group_cols
        }
        agg_exprs |= {**agg_overrides, "load_no": F.max("load_no")}

        def apply_increments(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            up_to_date_df = target_df.filter(F.col("load_no") >= load_no)
            return (
                target_df.unionByName(
                    updates_df.join(up_to_date_df, list(self.key), "left_anti")
                )
                .groupBy(*group_cols)
                .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            )

        self.merge(
            increments_df.withColumn("load_no", F.lit(load_no)), apply_increments
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(target_df, updates_df)``.

        ``updates_df`` must have one row per key. ``merge_fn`` must preserve every key and be
        idempotent, so that an interrupted job can be rerun safely.
        """
        self._finish_stopped_merge()
        if not exists(self.spark, self._current):
            self._overwrite_partitions(self._clustered(updates_df))
            return
        with scratch_scope(self.spark):
            updates_df = materialize(self._conformed(updates_df))
            affected_partitions = [
                row[0] for row in updates_df.select(self.partition).distinct().collect()
            ]
            if not affected_partitions:
                return
            merged_df = merge_fn(
                self.read().filter(F.col(self.partition).isin(affected_partitions)),
                updates_df,
            )
            staging_path = f"{self.path}/staged/{uuid.uuid4().hex}"
            self._clustered(merged_df).write.parquet(staging_path)
        touch(self.spark, f"{staging_path}/{_READY}")
        self._publish(staging_path)
        delete_path(self.spark, f"{staging_path}/{_READY}")
        delete_path(self.spark, staging_path)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        rebalanced_df = self._conformed(df).hint("rebalance", self.partition)
        return rebalanced_df.sortWithinPartitions(self.partition, *self.key)

    def _overwrite_partitions(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.partition).parquet(self._current)

    def _publish(self, staging_path: str) -> None:
        self._overwrite_partitions(
            self.spark.read.schema(self.schema).parquet(staging_path)
        )

    def _finish_stopped_merge(self) -> None:
        for marker in glob_paths(
            self.spark, f"{escape_glob(self.path)}/staged/*/{_READY}"
        ):
            staging_path = marker.removesuffix(f"/{_READY}")
            if not exists(self.spark, f"{staging_path}/{_PUBLISHED}"):
                self._publish(staging_path)
                touch(self.spark, f"{staging_path}/{_PUBLISHED}")
