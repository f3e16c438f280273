"""Test that streaming results are unaffected by micro-batch boundaries or pre-commit failures."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spreadhouse.functions.times import MINUTE
from spreadhouse.plans import streams, streams_sql
from spreadhouse.plans.parameters import build_range_filters
from spreadhouse.schemas import BOOK_RESPONSE, BOOK_SNAPSHOT
from spreadhouse.sources.tables import read_table
from spreadhouse.streaming import activity, books, feeds, login_watch, monitor
from spreadhouse.streaming.backfill import backfill
from tests.small_exchange import create_source_dfs
from tests.support import assert_matches_sql, at, collect_multiset, collect_tuples

SURROGATE_KEYS = ["event_sk", "user_sk", "event_dim_sk"]


@pytest.fixture
def troubled_feed(monkeypatch):
    """Split the backfill into three micro-batches and fail the second once, after its writes."""
    failed_batches = []

    def start_batches(stream_df, handler, *args):
        def process_then_fail_once(batch_df, batch_no):
            handler(batch_df, batch_no)
            if batch_no == 1 and not failed_batches:
                failed_batches.append(batch_no)
                raise RuntimeError("made-up failure before the commit")

        return feeds.start_batches(stream_df, process_then_fail_once, *args)

    def backfill_with_restart(start_job, tables, _, **kwargs):
        def start_with_retry(*stream_dfs, **options):
            query = start_job(*stream_dfs, **options)
            try:
                query.awaitTermination()
            except StreamingQueryException:
                query = start_job(*stream_dfs, **options)
            return query

        if "received_at" in tables[0].columns:
            batch_filters = build_range_filters(
                "received_at", [at("2022-05-22T23:44:30"), at("2022-05-23T00:25")]
            )
        else:
            batch_filters = build_range_filters(
                "batch_date", [date(2022, 5, 22), date(2022, 5, 24)]
            )[::-1]
        backfill(start_with_retry, tables, batch_filters, **kwargs)

    for module in (activity, books, login_watch):
        monkeypatch.setattr(module, "start_batches", start_batches)
    monkeypatch.setattr(streams, "backfill", backfill_with_restart)
    yield
    assert failed_batches


@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_batches,
        streams.stream_alert_changes,
        streams.stream_dedup,
        streams.stream_window_spread,
        streams.stream_deposit_totals,
        streams.stream_active_users,
        streams.stream_last_login,
        streams.stream_withdrawals_without_login,
    ],
)
def test_batch_boundaries_and_restart_do_not_affect_results(
    spark, odd_dir, troubled_feed, plan
):
    assert_matches_sql(
        plan(spark, odd_dir), getattr(streams_sql, plan.__name__.upper()), odd_dir
    )


def test_batch_boundaries_and_restart_affect_only_fact_surrogate_keys(
    spark, odd_dir, troubled_feed
):
    facts_df = streams.stream_warehouse_load(spark, odd_dir)
    assert_matches_sql(
        facts_df,
        streams_sql.STREAM_WAREHOUSE_LOAD_WITHOUT_KEYS,
        odd_dir,
        besides=SURROGATE_KEYS,
    )
    assert facts_df.select("event_sk").distinct().count() == facts_df.count()


def test_running_query_processes_new_files(spark, odd_dir, tmp_path):
    responses_df = read_table(spark, odd_dir, "book_responses")
    landing_dir = tmp_path / "landing"
    root = str(tmp_path / "alerts")
    landing_dir.mkdir()
    stream_df = feeds.read_file_stream(spark, str(landing_dir), BOOK_RESPONSE, "json")
    query = monitor.start_spread_alerts(stream_df, root, [1, 0.5, 0.25, 0.1])
    try:
        for batch_filter in build_range_filters("received_at", [at("2022-05-23")]):
            responses_df.filter(batch_filter).write.mode("append").json(
                str(landing_dir)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    alerts_df = monitor.read_spread_alerts(spark, root)
    assert_matches_sql(alerts_df, streams_sql.STREAM_SPREAD_ALERTS, odd_dir)


@pytest.mark.parametrize(("max_lateness", "counted"), [(None, 2), (MINUTE, 1)])
def test_late_quotes_are_dropped_only_when_max_lateness_is_set(
    spark, tmp_path, max_lateness, counted
):
    timestamps = [
        at(f"2022-05-23T{time_of_day}")
        for time_of_day in ("10:00", "12:00", "12:01", "10:05")
    ]
    levels = [("1", "1")]
    rows = [
        (n, "usd_mxn", ts, ts, n, levels, levels) for n, ts in enumerate(timestamps)
    ]
    snapshots_df = spark.createDataFrame(rows, BOOK_SNAPSHOT)
    root = str(tmp_path)
    for start_job in (books.start_window_spreads, books.start_one_quote_per_second):
        batch_filters = build_range_filters("snapshot_id", [2, 3])
        backfill(
            start_job,
            [snapshots_df],
            batch_filters,
            root=root,
            max_lateness=max_lateness,
        )
    assert books.per_second_quotes_table(spark, root).read().count() == counted + 2
    windows_df = books.window_spreads_table(spark, root).read()
    assert dict(collect_tuples(windows_df, "window_start", "quotes")) == {
        timestamps[0]: counted,
        timestamps[1]: 2,
    }


def test_micro_batch_writes_only_affected_users(spark, tmp_path):
    logins = [
        f"{n // 1_000},2022-05-2{n // 1_000},u{n % 1_000},login" for n in range(1_040)
    ]
    events_df = create_source_dfs(spark, {"events": logins})["events"]
    backfill(
        activity.start_last_logins,
        [events_df],
        build_range_filters("id", [1]),
        root=str(tmp_path),
    )
    table = activity.last_logins_table(spark, str(tmp_path))
    assert table.read(loads=[1]).count() == 40
    assert collect_multiset(table.current(), "login_count") == {(1,): 960, (2,): 40}


def test_late_login_clears_flag_on_matching_withdrawal(spark, tmp_path):
    sources = create_source_dfs(
        spark,
        {
            "withdrawals": [
                "1,2022-05-23 00:30:00,u1,1,app,mxn,complete",
                "1,2022-05-23 00:30:00.000001,u1,1,app,mxn,complete",
            ],
            "events": ["2,2022-05-22 23:30:00,u1,login"],
        },
    )
    login_monitor = login_watch.LoginMonitor(spark, str(tmp_path))
    backfill(
        login_monitor.start,
        list(sources.values()),
        [F.col("id") == 1, F.col("id") == 2],
    )
    assert login_monitor.flagged.read().count() == 2
    assert collect_tuples(login_monitor.unexplained(), "event_timestamp") == [
        (at("2022-05-23T00:30:00.000001"),)
    ]
