"""Line numbers for text files that Spark reads in splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadhouse.operators.joins import lookup_join
from spreadhouse.storage import materialize


def with_line_numbers(text_df: DataFrame, file_path: Column) -> DataFrame:
    """Return ``file_path``, 1-based ``line_no`` and ``line_text`` for ``spark.read.text`` output.

    Each task records the read order within its splits, which is then offset by the line count of
    the file's preceding splits. This avoids sending a whole file through a single task.
    """
    split_keys = ["file_path", "split_start"]
    lines = materialize(
        text_df.select(
            file_path.alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("line_text"),
        )
    )
    preceding_splits = (
        Window.partitionBy("file_path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_line_no = F.coalesce(F.sum("lines").over(preceding_splits), F.lit(0)) + 1
    offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.min("read_order").alias("first_read"))
        .select(*split_keys, (first_line_no - F.col("first_read")).alias("offset"))
    )
    return lookup_join(lines, offsets, split_keys, likely_small=True).select(
        "file_path",
        (F.col("read_order") + F.col("offset")).alias("line_no"),
        "line_text",
    )
