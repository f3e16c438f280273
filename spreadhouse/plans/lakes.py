"""Queries that load, read, audit and compact the spread lakes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spreadhouse.functions.times import MINUTE, floor_timestamp
from spreadhouse.market import alerts, lake_jobs, lake_upkeep
from spreadhouse.market.quotes import TIMESTAMP_COL, to_quotes
from spreadhouse.operators.frames import union_with_label
from spreadhouse.plans.inputs import prepare_legacy_lake
from spreadhouse.plans.parameters import (
    ALERT_THRESHOLDS,
    COLLECTOR_RESTART,
    MONITOR_START,
    collection_run_filters,
    build_range_filters,
)
from spreadhouse.schemas import SPREAD_ROW
from spreadhouse.sources.inherited_lake import lake_rows, scan_lake
from spreadhouse.sources.tables import read_table
from spreadhouse.storage import scratch_folder
from spreadhouse.streaming.backfill import backfill
from spreadhouse.streaming.monitor import start_spread_monitor

LAKE_COLUMNS = (*SPREAD_ROW.names, "lake_day", "lake_hour")


def spread_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed responses in one batch and return the hourly lake."""
    root = scratch_folder(spark, "lake")
    lake_jobs.ingest_responses(read_table(spark, data_dir, "book_responses"), root)
    return lake_jobs.get_hourly_lake(spark, root).read().select(*LAKE_COLUMNS)


def spread_lake_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one lake through backfill, streaming ingestion, gap fill, audit and compaction."""
    root = scratch_folder(spark, "lake")
    responses = read_table(spark, data_dir, "book_responses")
    history_filter, gap_filter, live_filter = build_range_filters(
        "received_at", [COLLECTOR_RESTART, MONITOR_START]
    )
    lake_jobs.ingest_responses(responses.filter(history_filter), root, run="history")
    backfill(start_spread_monitor, [responses], [live_filter], lake_root=root)
    lake_jobs.ingest_responses(responses.filter(gap_filter), root, run="gap")

    records = lake_jobs.get_hourly_lake(spark, root).records()
    lake_upkeep.audit_records(records).write.parquet(f"{root}/audit")
    lake_upkeep.compact_records(records, root)
    return lake_upkeep.read_compacted(spark, root).select(*LAKE_COLUMNS, "stored_rows")


def lake_append_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two collection runs to the numbered lake, with the second resuming the file numbering."""
    root = scratch_folder(spark, "lake")
    snapshots = read_table(spark, data_dir, "book_snapshots")
    for run_filter in collection_run_filters():
        lake_jobs.append_run(snapshots.filter(run_filter), root)
    return (
        lake_jobs.get_numbered_lake(spark, root).read().select(*LAKE_COLUMNS, "file_no")
    )


def pooled_spread_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake of spreads pooled over 600 snapshots, with one row per book and minute."""
    root = scratch_folder(spark, "lake")
    lake_jobs.upsert_pooled_spreads(read_table(spark, data_dir, "book_snapshots"), root)
    minute_start = floor_timestamp(TIMESTAMP_COL, MINUTE).alias("minute_start")
    pooled_spreads = lake_jobs.get_pooled_lake(spark, root).read()
    return pooled_spreads.select(
        "book", minute_start, TIMESTAMP_COL, "snapshots", "bid", "ask", "spread"
    )


def lake_sink_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two collection runs into the minute lake; the second overwrites overlapping minutes."""
    root = scratch_folder(spark, "lake")
    snapshots = read_table(spark, data_dir, "book_snapshots")
    for run_filter in collection_run_filters():
        lake_jobs.upsert_minute_quotes(to_quotes(snapshots.filter(run_filter)), root)
    minute_quotes = lake_jobs.get_minute_lake(spark, root).read()
    return minute_quotes.select(
        "book", "minute_start", TIMESTAMP_COL, "bid", "ask", "spread"
    )


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the legacy lake with four partition filters: book, day, hour of day, and all three."""
    root = prepare_legacy_lake(spark, data_dir)
    day = date(2021, 12, 24)
    scans = {
        "book": scan_lake(spark, root, book="usd_mxn"),
        "day": scan_lake(spark, root, day=day),
        "hour": scan_lake(spark, root, hour=23),
        "book_day_hour": scan_lake(spark, root, book="xrp_usd", day=day, hour=0),
    }
    return union_with_label(scans, "scan_name")


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the legacy lake into a typed, deduplicated and correctly partitioned table."""
    target = scratch_folder(spark, "lake")
    lake_upkeep.compact_lake(read_table(spark, data_dir, "lake_csv_lines"), target)
    return lake_upkeep.read_compacted(spark, target).select(*LAKE_COLUMNS)


def lake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues for each file in the legacy lake."""
    return lake_upkeep.audit_lake(read_table(spark, data_dir, "lake_csv_lines"))


def spread_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy lake rows whose spread exceeds each threshold (the standard ones plus one custom)."""
    spreads = lake_rows(read_table(spark, data_dir, "lake_csv_lines"))
    return alerts.find_spread_alerts(spreads, ALERT_THRESHOLDS).select(
        "threshold", *SPREAD_ROW.names
    )
