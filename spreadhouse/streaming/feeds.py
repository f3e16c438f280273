"""Helpers for reading landing folders as streams and starting streaming queries."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spreadhouse.functions.times import to_interval_string
from spreadhouse.storage import read_text, scratch_scope

# Pass as the trigger interval to process all available data and then stop.
AVAILABLE_NOW = None


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the files arriving in a landing folder as a stream, oldest first."""
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


def batch_name(spark: SparkSession, checkpoint: str, batch_no: int) -> str:
    """Return a micro-batch name that is stable across restarts and unique across streams."""
    stream_id = json.loads(read_text(spark, f"{checkpoint}/metadata"))["id"]
    return f"stream {stream_id} batch {batch_no}"


def start(
    writer: DataStreamWriter, checkpoint: str, interval: timedelta | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses the ``AVAILABLE_NOW`` trigger."""
    if interval is AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=to_interval_string(interval))
    return writer.option("checkpointLocation", checkpoint).start()


def start_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its 0-based number.

    After a restart, the last micro-batch may be replayed with the same number and the same rows.
    """

    def process_with_cleanup(batch: DataFrame, batch_no: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch, batch_no)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_with_cleanup
    )
    return start(writer, checkpoint, interval)
