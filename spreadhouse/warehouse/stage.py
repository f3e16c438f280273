"""Transform a batch's four sources into staging tables for the eight warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spreadhouse.concurrency import run_concurrently
from spreadhouse.operators.frames import union_all, union_with_label
from spreadhouse.schemas import TEXT, schema_of, source_schema
from spreadhouse.storage import DENSE_CODEC, empty_dataframe, exists
from spreadhouse.warehouse.model import (
    DIMENSIONS,
    FACTS,
    LOOKUP_DIMENSIONS,
    TABLES,
    USERS,
)

# Maps each staging table that holds an entire source to that source's entity.
PASSTHROUGH_SOURCES = {
    USERS.table: "users",
    **{fact.table: fact.entity for fact in FACTS},
}


def _schema(table: str) -> StructType:
    if table in PASSTHROUGH_SOURCES:
        return source_schema(PASSTHROUGH_SOURCES[table])
    return schema_of(**{TABLES[table].name: TEXT})


def empty_stage_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the staging table's schema."""
    return empty_dataframe(spark, _schema(table))


def build_stage_tables(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build lazy staging DataFrames from the given sources, keyed by warehouse table name.

    Users and facts pass through. Lookup dimensions get each source's distinct non-null values.
    """
    tables = {
        table: sources[entity].to(_schema(table))
        for table, entity in PASSTHROUGH_SOURCES.items()
        if entity in sources
    }
    for dimension in LOOKUP_DIMENSIONS:
        column = F.col(dimension.column)
        member_dfs = [
            sources[entity]
            .filter(column.isNotNull())
            .select(column.alias(dimension.name))
            .distinct()
            for entity in dimension.entities
            if entity in sources
        ]
        if member_dfs:
            tables[dimension.table] = union_all(member_dfs)
    return tables


@dataclass(frozen=True)
class Stage:
    """Staging tables stored under ``root``."""

    spark: SparkSession
    root: str

    def write(
        self, sources: Mapping[str, DataFrame], *, afresh: bool = False
    ) -> list[str]:
        """Stage a batch, skipping empty sources, and return the names of the tables written.

        User and fact tables are overwritten. Lookup values are appended unless ``afresh`` is set,
        in which case every table written contains only this batch.
        """
        is_empty = run_concurrently(
            self.spark, sources, lambda entity: sources[entity].isEmpty()
        )
        tables = build_stage_tables(
            {entity: df for entity, df in sources.items() if not is_empty[entity]}
        )

        def write_table(table: str) -> None:
            mode = "overwrite" if afresh or table in PASSTHROUGH_SOURCES else "append"
            tables[table].write.mode(mode).parquet(
                f"{self.root}/{table}", compression=DENSE_CODEC
            )

        return list(run_concurrently(self.spark, tables, write_table))

    def read(self, table: str) -> DataFrame:
        """Read the rows staged for a warehouse table."""
        path = f"{self.root}/{table}"
        if not exists(self.spark, path):
            return empty_stage_table(self.spark, table)
        return self.spark.read.schema(_schema(table)).parquet(path)

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for all eight staging tables."""
        counts = {
            table: self.read(table).agg(F.count("*").alias("row_count"))
            for table in TABLES
        }
        return union_with_label(counts, "table_name")

    def clear(self) -> None:
        """Truncate all staging tables."""

        def clear_table(table: str) -> None:
            empty_df = empty_stage_table(self.spark, table)
            empty_df.write.mode("overwrite").parquet(f"{self.root}/{table}")

        run_concurrently(self.spark, TABLES, clear_table)


def count_dimension_members(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count source rows per dimension and non-null value, scanning each source once."""

    def unpivot_members(entity: str) -> DataFrame:
        member_columns = [
            F.col(d.column).alias(d.table) for d in DIMENSIONS if entity in d.entities
        ]
        return sources[entity].unpivot([], member_columns, "table_name", "member_name")

    return (
        union_all(map(unpivot_members, sources))
        .filter(F.col("member_name").isNotNull())
        .groupBy("table_name", "member_name")
        .agg(F.count("*").alias("source_rows"))
    )


def dimension_candidates(batch: Mapping[str, DataFrame], known: DataFrame) -> DataFrame:
    """Return a batch's dimension values, flagging those absent from ``known`` as ``is_new``.

    ``known`` must not contain duplicate members.
    """
    join_keys = ["table_name", "member_name"]
    existing_df = known.select(*join_keys, F.lit(False).alias("is_new"))
    return (
        count_dimension_members(batch)
        .join(existing_df, join_keys, "left")
        .fillna({"is_new": True})
    )
