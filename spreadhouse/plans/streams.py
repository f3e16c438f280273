"""Queries that replay historical data through a streaming job, restarting it once partway."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spreadhouse.market.lake_jobs import get_hourly_lake
from spreadhouse.plans.inputs import create_loaded_warehouse
from spreadhouse.plans.lakes import LAKE_COLUMNS
from spreadhouse.plans.parameters import (
    ALERT_THRESHOLDS,
    REPORT_DAY,
    collection_run_filters,
    build_range_filters,
)
from spreadhouse.sources.tables import read_sources, read_table
from spreadhouse.storage import scratch_folder
from spreadhouse.streaming import activity, books, monitor
from spreadhouse.streaming.backfill import backfill
from spreadhouse.streaming.login_watch import LoginMonitor
from spreadhouse.warehouse.model import EVENT_FACT, TRANSACTIONS


def _run_on_snapshots(
    spark: SparkSession, data_dir: str, start_job: Callable, *unused: str
) -> str:
    root = scratch_folder(spark, "stream")
    snapshots = read_table(spark, data_dir, "book_snapshots").drop(*unused)
    backfill(start_job, [snapshots], collection_run_filters(), root=root)
    return root


def _run_on_sources(
    start_job: Callable, sources: dict[str, DataFrame], **job_kwargs: object
) -> None:
    backfill(
        start_job,
        list(sources.values()),
        build_range_filters("batch_date", [REPORT_DAY]),
        **job_kwargs,
    )


def stream_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the spread monitor and return the rows it writes to the hourly lake."""
    root = scratch_folder(spark, "lake")
    responses = read_table(spark, data_dir, "book_responses")
    backfill(
        monitor.start_spread_monitor,
        [responses],
        collection_run_filters(),
        lake_root=root,
    )
    return get_hourly_lake(spark, root).read().select(*LAKE_COLUMNS)


def stream_spread_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from the response stream, at the standard thresholds and a custom one."""
    root = scratch_folder(spark, "stream")
    backfill(
        monitor.start_spread_alerts,
        [read_table(spark, data_dir, "book_responses")],
        collection_run_filters(),
        root=root,
        thresholds=ALERT_THRESHOLDS,
    )
    return monitor.read_spread_alerts(spark, root)


def stream_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign observation and batch numbers to each book's snapshots in arrival order."""
    root = _run_on_snapshots(
        spark, data_dir, books.start_observation_counter, "bids", "asks"
    )
    return books.observations_table(spark, root).read().drop("load_no")


def stream_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's alert state transitions (raised or cleared)."""
    root = _run_on_snapshots(spark, data_dir, books.start_alert_changes)
    return books.alert_changes_table(spark, root).read().drop("load_no")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream to one quote per book per second."""
    root = _run_on_snapshots(spark, data_dir, books.start_one_quote_per_second)
    quotes = books.per_second_quotes_table(spark, root).read()
    return quotes.select("book", "second_start", "snapshot_id", "bid", "ask", "spread")


def stream_window_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's quote count and pooled spread per ten-minute tumbling window."""
    root = _run_on_snapshots(spark, data_dir, books.start_window_spreads)
    return books.window_spreads_table(spark, root).read().drop("event_date")


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event fact table loaded from the stream, with redelivered rows deduplicated."""
    warehouse = create_loaded_warehouse(spark, data_dir, "users")
    events = read_sources(spark, data_dir, "events")
    _run_on_sources(
        activity.start_fact_load, events, entity="events", warehouse=warehouse
    )
    return warehouse.read(EVENT_FACT).select(
        "event_sk",
        "id",
        "event_timestamp",
        "user_id",
        "user_sk",
        "event_name",
        "event_dim_sk",
    )


def stream_deposit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming deposit totals by currency and day."""
    root = scratch_folder(spark, "stream")
    deposits = read_sources(spark, data_dir, "deposits")
    _run_on_sources(activity.start_deposit_totals, deposits, root=root)
    return activity.deposit_totals_table(spark, root).read().drop("load_no", "year")


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming daily counts of depositors, withdrawers and active users."""
    root = scratch_folder(spark, "stream")
    transactions = read_sources(spark, data_dir, *TRANSACTIONS)
    _run_on_sources(activity.start_active_users, transactions, root=root)
    return activity.active_users_table(spark, root).read().drop("load_no", "year")


def stream_last_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest login and login count, updated incrementally from the stream."""
    root = scratch_folder(spark, "stream")
    _run_on_sources(
        activity.start_last_logins, read_sources(spark, data_dir, "events"), root=root
    )
    return activity.last_logins_table(spark, root).current()


def stream_withdrawals_without_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return withdrawals with no login by the same user in the preceding hour."""
    login_monitor = LoginMonitor(spark, scratch_folder(spark, "stream"))
    _run_on_sources(
        login_monitor.start, read_sources(spark, data_dir, "withdrawals", "events")
    )
    return login_monitor.unexplained()
