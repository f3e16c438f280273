"""Audit a CSV lake and compact it into a deduplicated, typed table.

The ``*_lake`` functions take raw lines from the legacy lake. The ``*_records`` functions take
classified lines, or records from a lake written by this library.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse.functions.prices import spread_percent
from spreadhouse.market.quotes import TIMESTAMP_COL
from spreadhouse.schemas import LONG, SPREAD_ROW, columns_of, schema_of
from spreadhouse.session import estimate_heavy_task_count
from spreadhouse.sinks.spread_lake import HOURLY_PARTITION_SCHEMA, with_lake_partitions
from spreadhouse.sources.inherited_lake import classify_lines
from spreadhouse.storage import materialize, scratch_scope

_COMPACTED_SCHEMA = schema_of(
    **columns_of(SPREAD_ROW), stored_rows=LONG, **columns_of(HOURLY_PARTITION_SCHEMA)
)


def audit_lake(lines: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Classify numbered lines from the legacy lake and run :func:`audit_records` on them."""
    return audit_records(classify_lines(lines), tolerance)


def compact_lake(lines: DataFrame, target_root: str) -> None:
    """Classify lines from the legacy lake and run :func:`compact_records` on them."""
    compact_records(classify_lines(lines), target_root)


def audit_records(records: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Report whether each file has a header and count its data quality issues by type.

    A row is misfiled if its timestamp falls outside its hourly partition. Its spread is wrong if it
    differs by more than ``tolerance`` from the spread recomputed from its bid and ask. If records
    have a ``line_no``, only a header on the first line counts.
    """
    renamed = records.withColumnsRenamed({"lake_day": "day", "lake_hour": "hour"})
    is_first_line = (
        F.col("line_no") == 1 if "line_no" in records.columns else F.lit(True)
    )
    distinct_lines = with_lake_partitions(
        renamed.groupBy("file_path", "day", "hour", "kind", *SPREAD_ROW.names).agg(
            F.count("*").alias("copies"), F.bool_or(is_first_line).alias("opens_file")
        )
    )
    kind = F.col("kind")
    is_row = kind == "row"
    in_wrong_partition = (F.col("day") != F.col("lake_day")) | (
        F.col("hour") != F.col("lake_hour")
    )
    spread_error = F.abs(F.col("spread") - spread_percent(F.col("bid"), F.col("ask")))

    def count_lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return distinct_lines.groupBy("file_path").agg(
        F.bool_or((kind == "header") & F.col("opens_file")).alias("has_header"),
        count_lines(is_row).alias("lake_rows"),
        count_lines(kind == "unreadable").alias("unreadable_lines"),
        (count_lines(is_row) - F.count_if(is_row)).alias("repeated_rows"),
        count_lines(is_row & in_wrong_partition).alias("misfiled_rows"),
        count_lines(
            is_row & (spread_error.isNull() | (spread_error > tolerance))
        ).alias("wrong_spreads"),
    )


def compact_records(records: DataFrame, target_root: str) -> None:
    """Deduplicate rows and write them as Parquet, with each row's occurrence count in ``stored_rows``.

    Overwrites ``<target_root>/compacted`` and ``<target_root>/unreadable_lines`` without modifying
    the source lake. Output is partitioned by book and by the day of each row's timestamp. Hour is a
    regular column to avoid small files. Each file covers a contiguous time range, so a query for one
    hour can skip the other files.
    """
    partition_cols = ["lake_book", "lake_day"]
    is_unreadable = F.col("kind") == "unreadable"
    diagnostic_cols = ("file_path", "line_text")
    with scratch_scope(records.sparkSession):
        parsed = materialize(
            records.select(
                "kind",
                *SPREAD_ROW.names,
                *(
                    F.when(is_unreadable, F.col(name)).alias(name)
                    for name in diagnostic_cols
                ),
            )
        )
        unreadable = (
            parsed.filter(is_unreadable).select(*diagnostic_cols).hint("rebalance")
        )
        unreadable.write.mode("overwrite").parquet(f"{target_root}/unreadable_lines")
        grouped = parsed.filter(F.col("kind") == "row").groupBy(*SPREAD_ROW.names)
        (
            with_lake_partitions(grouped.agg(F.count("*").alias("stored_rows")))
            .select(*_COMPACTED_SCHEMA.names)
            .repartitionByRange(
                estimate_heavy_task_count(parsed), *partition_cols, *SPREAD_ROW.names
            )
            .sortWithinPartitions(*partition_cols, TIMESTAMP_COL)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*partition_cols)
            .parquet(f"{target_root}/compacted")
        )


def read_compacted(spark: SparkSession, target_root: str) -> DataFrame:
    """Read the table written by :func:`compact_records`. Filter it with ``filter_partitions``."""
    return spark.read.schema(_COMPACTED_SCHEMA).parquet(f"{target_root}/compacted")
