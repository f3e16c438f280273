"""Restore text files from an archive that stores one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadhouse.operators.joins import lookup_join
from spreadhouse.session import estimate_heavy_task_count
from spreadhouse.sources.inherited_lake import PARTITION_COLUMNS, with_path_partitions
from spreadhouse.sources.raw_exports import (
    EXPORT_NAMES,
    CHUNK_PARTITION_COLUMNS,
    CHUNK_SOURCES,
)

LINES_PER_CHUNK = 100_000


def restore_lake(lines_df: DataFrame, markets_root: str) -> None:
    """Write archived lake lines unchanged to Hive-style partitions that the lake reader supports.

    Each hour's files are concatenated, preserving any headers they had. Jobs that report on
    individual files should read the archived lines instead.
    """
    sort_cols = [*PARTITION_COLUMNS, "file_path", "line_no"]
    (
        with_path_partitions(lines_df)
        .repartitionByRange(estimate_heavy_task_count(lines_df), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(*PARTITION_COLUMNS, "line_text")
        .write.partitionBy(*PARTITION_COLUMNS)
        .text(markets_root)
    )


def restore_exports(
    lines_df: DataFrame, raw_root: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write archived export lines to a raw zone, storing each file under its entity's export name.

    Files are split into chunks that each repeat the header, so no single task writes a huge file.
    The export reader recovers the original file paths and line numbers.
    """
    export_name_map = F.map_from_arrays(
        F.lit([*EXPORT_NAMES]), F.lit([*EXPORT_NAMES.values()])
    )
    line_no = F.col("line_no")
    records_df = lines_df.filter(
        F.col("entity").isin(*EXPORT_NAMES) & (line_no != 1)
    ).withColumns(
        {
            "export": F.md5("file_path"),
            "first_line": line_no - F.pmod(line_no - 2, F.lit(lines_per_piece)),
            "name": export_name_map[F.col("entity")],
        }
    )
    chunks_df = records_df.select("file_path", *CHUNK_PARTITION_COLUMNS).distinct()
    headers_df = lines_df.filter(line_no == 1).select("file_path", "line_text")
    chunk_headers_df = lookup_join(
        chunks_df, headers_df, ["file_path"], "left"
    ).withColumn("line_no", F.col("first_line") - 1)

    # Fill gaps in the archive with empty lines to preserve the original line numbers.
    gap_size = (
        line_no
        - F.lag(line_no).over(
            Window.partitionBy(*CHUNK_PARTITION_COLUMNS).orderBy(line_no)
        )
        - 1
    )
    padded_text = F.concat_ws(
        "", F.repeat(F.lit("\n"), gap_size.cast("int")), "line_text"
    )
    columns = [*CHUNK_PARTITION_COLUMNS, "line_no", "line_text"]
    (
        records_df.select(*columns)
        .union(chunk_headers_df.select(*columns))
        .withColumn("line_text", padded_text)
        .sortWithinPartitions(*CHUNK_PARTITION_COLUMNS, "line_no")
        .drop("line_no")
        .write.partitionBy(*CHUNK_PARTITION_COLUMNS)
        .text(raw_root)
    )
    chunks_df.select("export", "file_path").distinct().write.parquet(
        f"{raw_root}/{CHUNK_SOURCES}"
    )
