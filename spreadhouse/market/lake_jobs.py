"""Batch jobs that load data into the spread lakes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadhouse.concurrency import run_concurrently
from spreadhouse.functions.times import MINUTE, floor_timestamp
from spreadhouse.market.batches import BATCH_SIZE, pooled_spreads, build_priced_batches
from spreadhouse.market.quotes import (
    ARRIVAL_ORDER,
    TIMESTAMP_COL,
    is_quote,
    price_responses,
)
from spreadhouse.schemas import (
    BOOK_RESPONSE,
    TIMESTAMP,
    INT,
    LONG,
    SPREAD_ROW,
    TEXT,
    columns_of,
    schema_of,
)
from spreadhouse.sinks.commits import BatchLedger
from spreadhouse.sinks.merge_table import MergeTable
from spreadhouse.sinks.spread_lake import (
    HOURLY_PARTITION_SCHEMA,
    ROWS_PER_FILE,
    SpreadLake,
    with_lake_partitions,
)
from spreadhouse.storage import empty_dataframe, exists, materialize, scratch_scope

_REJECTED_SCHEMA = schema_of(**columns_of(BOOK_RESPONSE), reason=TEXT)


def get_hourly_lake(spark: SparkSession, lake_root: str) -> SpreadLake:
    """Return the lake of all quotes from batch jobs and the monitor, partitioned by book, day and hour."""
    partition_schema = schema_of(**columns_of(HOURLY_PARTITION_SCHEMA), load_no=INT)
    ledger = BatchLedger(spark, f"{lake_root}/runs")
    return SpreadLake(
        spark, f"{lake_root}/spreads", folders=partition_schema, ledger=ledger
    )


def rejected_responses(spark: SparkSession, lake_root: str) -> DataFrame:
    """Read the full responses rejected by committed hourly lake runs, with their ``reason``."""
    path = f"{lake_root}/rejected_responses"
    if not exists(spark, path):
        return empty_dataframe(spark, _REJECTED_SCHEMA)
    rejected = spark.read.schema(
        schema_of(**columns_of(_REJECTED_SCHEMA), load_no=INT)
    ).parquet(path)
    is_committed = get_hourly_lake(spark, lake_root).ledger.is_accepted(
        F.col("load_no")
    )
    return rejected.filter(is_committed).drop("load_no")


def get_numbered_lake(spark: SparkSession, lake_root: str) -> SpreadLake:
    """Return the lake that stores all quotes in one numbered file per batch and hour."""
    partition_schema = schema_of(**columns_of(HOURLY_PARTITION_SCHEMA), file_no=INT)
    return SpreadLake(spark, f"{lake_root}/numbered_spreads", folders=partition_schema)


def get_pooled_lake(spark: SparkSession, lake_root: str) -> SpreadLake:
    """Return the lake that stores one pooled spread per book and minute."""
    return SpreadLake(
        spark,
        f"{lake_root}/pooled_spreads",
        columns=schema_of(**columns_of(SPREAD_ROW), snapshots=LONG),
        folders=schema_of(**columns_of(HOURLY_PARTITION_SCHEMA), lake_minute=TEXT),
    )


def get_minute_lake(spark: SparkSession, lake_root: str) -> MergeTable:
    """Return the table that stores one quote per book and minute.

    A day has at most 1,440 rows per book, so the table is partitioned by day only. Book, hour and
    minute are sorted columns, and ``filter_partitions`` can filter on all four.
    """
    schema = schema_of(
        minute_start=TIMESTAMP,
        **columns_of(SPREAD_ROW),
        **columns_of(HOURLY_PARTITION_SCHEMA),
        lake_minute=TEXT,
    )
    path = f"{lake_root}/minute_spreads"
    return MergeTable(
        spark, path, schema, key=("lake_book", "minute_start"), partition="lake_day"
    )


def ingest_responses(
    responses: DataFrame,
    lake_root: str,
    rows_per_file: int = ROWS_PER_FILE,
    *,
    run: str | None = None,
) -> None:
    """Append valid responses to the hourly lake and quarantine the rest with a rejection reason.

    Both outputs are committed atomically, so an interrupted run leaves no visible data and is safe
    to retry. Passing a ``run`` name makes the load idempotent.
    """
    spark = responses.sparkSession
    lake = get_hourly_lake(spark, lake_root)
    run = run or uuid.uuid4().hex
    if lake.ledger.accepted_as(run) is not None:
        return
    load_no = lake.ledger.given_out().stop
    lake.ledger.begin(run, load_no)

    is_rejected = F.col("reason").isNotNull()
    with scratch_scope(spark):
        # Parse the JSON once for both outputs, and keep the response body only for rejected rows.
        priced = materialize(
            price_responses(responses).withColumn(
                "response_body", F.when(is_rejected, F.col("response_body"))
            )
        )
        quotes = priced.filter(~is_rejected).withColumn("load_no", F.lit(load_no))
        rejected = (
            priced.filter(is_rejected).select(*_REJECTED_SCHEMA.names).hint("rebalance")
        )
        writes = (
            lambda: lake.append(quotes, rows_per_file),
            lambda: rejected.write.parquet(
                f"{lake_root}/rejected_responses/load_no={load_no}"
            ),
        )
        run_concurrently(spark, writes, lambda write: write())
    lake.ledger.accept(load_no)


def append_run(
    snapshots: DataFrame, lake_root: str, batch_size: int = BATCH_SIZE
) -> None:
    """Append one collection run to the numbered lake, continuing each hour's file numbering.

    Every poll counts toward the batch size, so a batch with invalid snapshots produces a smaller
    file. A batch that crosses an hour boundary produces one file per hour.
    """
    spark = snapshots.sparkSession
    lake = get_numbered_lake(spark, lake_root)
    partition_cols = HOURLY_PARTITION_SCHEMA.names
    with scratch_scope(spark):
        batches = with_lake_partitions(
            build_priced_batches(snapshots, batch_size).filter(is_quote())
        )
        quotes = materialize(
            batches.select(*SPREAD_ROW.names, *partition_cols, "batch_no")
        )
        days = [row.lake_day for row in quotes.select("lake_day").distinct().collect()]
        last_files = (
            lake.filled_folders(days)
            .groupBy(*partition_cols)
            .agg(F.max("file_no").alias("last_file_no"))
        )
        batch_rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("batch_no")
        )
        file_assignments = materialize(
            quotes.select(*partition_cols, "batch_no")
            .distinct()
            .join(last_files, partition_cols, "left")
            .withColumn("file_no", F.coalesce("last_file_no", F.lit(-1)) + batch_rank)
        )
        lake.put_files(
            quotes.join(file_assignments, [*partition_cols, "batch_no"]), replace=False
        )


def _get_latest_per_minute(
    df: DataFrame, order_cols: tuple[str, ...], value_cols: list[str]
) -> DataFrame:
    return (
        df.groupBy("book", floor_timestamp(TIMESTAMP_COL, MINUTE).alias("minute_start"))
        .agg(F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("last"))
        .select("book", "minute_start", "last.*")
    )


def upsert_pooled_spreads(
    snapshots: DataFrame, lake_root: str, pool_size: int = BATCH_SIZE
) -> None:
    """Upsert pooled spreads by book and start minute, keeping the latest pool for each key."""
    spark = snapshots.sparkSession
    with scratch_scope(spark):
        pools = pooled_spreads(snapshots, pool_size)
        latest = _get_latest_per_minute(
            pools, ("pool_no",), [TIMESTAMP_COL, "snapshots", "bid", "ask", "spread"]
        )
        get_pooled_lake(spark, lake_root).put_files(latest, replace=True)


def upsert_minute_quotes(quotes: DataFrame, lake_root: str) -> None:
    """Upsert the last quote received for each book and minute, replacing any existing row."""
    latest = _get_latest_per_minute(
        quotes, ARRIVAL_ORDER, [TIMESTAMP_COL, "bid", "ask", "spread"]
    )
    get_minute_lake(quotes.sparkSession, lake_root).upsert(with_lake_partitions(latest))
