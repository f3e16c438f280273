"""Backfill a streaming job from historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from spreadhouse.storage import scratch_folder
from spreadhouse.streaming.feeds import AVAILABLE_NOW, read_file_stream


def backfill(
    start_job: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    range_filters: Sequence[Column],
    **job_kwargs: object,
) -> None:
    """Replay ``tables``, one stream each, through a ``start_*`` function with ``job_kwargs``.

    ``range_filters`` split the rows by arrival time, oldest first. For each range, the rows are
    written unchanged to landing folders and the job runs until it has processed them. Every run
    after the first resumes from the checkpoint.
    """
    spark = tables[0].sparkSession
    landing_folders = [scratch_folder(spark, "landing") for _ in tables]
    for range_filter in range_filters:
        for table, folder in zip(tables, landing_folders):
            table.filter(range_filter).write.mode("append").parquet(folder)
        streams = (
            read_file_stream(spark, folder, table.schema)
            for table, folder in zip(tables, landing_folders)
        )
        await_all([start_job(*streams, **job_kwargs, interval=AVAILABLE_NOW)])


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=5) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
