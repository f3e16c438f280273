"""Test quotes and batching against hand-calculated values, and check lake job output files."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from spreadhouse.market import lake_jobs, lake_upkeep
from spreadhouse.market.alerts import find_spread_alerts
from spreadhouse.market.batches import assign_observation_batches
from spreadhouse.market.quotes import price_snapshots, response_quotes, to_quotes
from spreadhouse.plans import lakes
from spreadhouse.schemas import BOOK_SNAPSHOT, SPREAD_ROW
from spreadhouse.sinks.commits import BatchLedger
from spreadhouse.sinks.restore import restore_lake
from spreadhouse.sinks.spread_lake import SpreadLake, filter_partitions
from spreadhouse.sources.inherited_lake import read_lake_lines, scan_lake
from spreadhouse.sources.tables import read_table
from spreadhouse.streaming.backfill import await_all
from spreadhouse.streaming.feeds import AVAILABLE_NOW, read_file_stream
from spreadhouse.streaming.monitor import start_spread_monitor
from tests.support import (
    at,
    collect_multiset,
    create_df,
    get_physical_plan,
    collect_tuples,
)

START = at("2023-10-01T21:55")


def snapshots(spark, bid_ask_pairs, start=START):
    """Build snapshots of one order book, one second apart, from pairs of bid and ask prices."""

    def build_levels(prices):
        return [(price, "1") for price in prices.split()]

    timestamps = (start + timedelta(seconds=n) for n in range(len(bid_ask_pairs)))
    rows = [
        (n, "usd_mxn", timestamp, timestamp, n, build_levels(bids), build_levels(asks))
        for n, (timestamp, (bids, asks)) in enumerate(zip(timestamps, bid_ask_pairs))
    ]
    return create_df(spark, rows, BOOK_SNAPSHOT)


def read_csv_bytes(directory):
    return {path: path.read_bytes() for path in directory.rglob("*.csv")}


def test_spreads_match_expected_values_exactly(spark):
    expected = {
        ("17.1 17.2", "17.3 17.21"): 0.05810575246950356,
        ("457240.0", "457240.02"): 4.374070322765372e-06,
        ("9.5 10.5", "100 21"): 50.0,
        ("100", "100"): 0.0,
        ("101 NaN", "100"): -1.0,
        ("", "100"): None,
        ("1", "0"): None,
    }
    priced_df = price_snapshots(snapshots(spark, expected)).orderBy("snapshot_id")
    assert [spread for (spread,) in collect_tuples(priced_df, "spread")] == list(
        expected.values()
    )


def test_spread_must_exceed_threshold_to_alert(spark):
    quotes = to_quotes(snapshots(spark, [("99", "100")]))
    assert sorted(collect_tuples(find_spread_alerts(quotes), "threshold")) == [
        (0.1,),
        (0.5,),
    ]
    assert collect_tuples(find_spread_alerts(quotes, [0.75, 0.75, 2]), "threshold") == [
        (0.75,)
    ]


def test_batches_split_at_hour_boundary(spark, both_plan_sizes):
    batched_df = assign_observation_batches(snapshots(spark, [("", "")] * 1_300))
    hour_21 = at("2023-10-01T21:00")
    hour_22 = at("2023-10-01T22:00")
    expected_counts = {
        (hour_21, 0): 300,
        (hour_22, 0): 300,
        (hour_22, 1): 600,
        (hour_22, 2): 100,
    }
    assert collect_multiset(batched_df, "hour_start", "file_no") == expected_counts


def test_ingest_reconciles_counts_and_writes_bounded_files_with_headers(
    spark, odd_dir, tmp_path
):
    responses = read_table(spark, odd_dir, "book_responses")
    lake_jobs.ingest_responses(responses, str(tmp_path), rows_per_file=25)
    lake_df = lake_jobs.get_hourly_lake(spark, str(tmp_path)).read()
    rejected_df = lake_jobs.rejected_responses(spark, str(tmp_path))

    assert lake_df.count() + rejected_df.count() == responses.count()
    assert rejected_df.drop("reason").exceptAll(responses).isEmpty()
    reasons = {
        "http_error",
        "bad_json",
        "no_payload",
        "bad_time",
        "no_bid",
        "no_ask",
        "zero_ask",
    }
    assert {reason for (reason,) in collect_tuples(rejected_df, "reason")} == reasons
    files = [content.splitlines() for content in read_csv_bytes(tmp_path).values()]
    assert {lines[0] for lines in files} == {b"orderbook_timestamp,book,bid,ask,spread"}
    assert max(map(len, files)) == 26

    filtered_df = filter_partitions(lake_df, book="btc_mxn", hour=23)
    assert set(collect_tuples(filtered_df, "book", "lake_hour")) == {("btc_mxn", "23")}
    assert (
        "btc_mxn"
        in get_physical_plan(filtered_df).split("PartitionFilters")[1].splitlines()[0]
    )


def test_batch_and_streaming_writes_to_same_lake_are_atomic_and_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    lake_root = str(tmp_path / "lake")
    landing_dir = str(tmp_path / "landing")
    responses = read_table(spark, odd_dir, "book_responses")
    history_df, live_df, backfill_df = (
        responses.filter(F.col("response_id") % 3 == n) for n in range(3)
    )
    live_df.write.parquet(landing_dir)

    def run_monitor():
        stream_df = read_file_stream(spark, landing_dir, responses.schema)
        await_all([start_spread_monitor(stream_df, lake_root, AVAILABLE_NOW)])

    def fail_commit(ledger, load_no):
        raise RuntimeError("made-up failure after the files are written")

    lake = lake_jobs.get_hourly_lake(spark, lake_root)
    lake_jobs.ingest_responses(history_df, lake_root)
    for run_job in (
        run_monitor,
        lambda: lake_jobs.ingest_responses(backfill_df, lake_root, run="gap"),
    ):
        count_before = lake.read().count()
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up failure"
        ):
            patch.setattr(BatchLedger, "accept", fail_commit)
            run_job()
        assert lake.read().count() == count_before
        run_job()
        run_job()
    assert collect_multiset(lake.read(), *SPREAD_ROW.names) == collect_multiset(
        response_quotes(responses), *SPREAD_ROW.names
    )
    rejected_df = lake_jobs.rejected_responses(spark, lake_root)
    assert lake.read().count() + rejected_df.count() == responses.count()


def test_hourly_lake_audit_and_compaction_handle_corrupt_records(spark, tmp_path):
    lake = SpreadLake(spark, str(tmp_path / "lake"))
    book = 'a "b",\nc'
    lake.append(
        to_quotes(snapshots(spark, [("99", "100")]).withColumn("book", F.lit(book)))
    )
    # Inject a duplicated row in the wrong partition, an incorrect spread and a truncated line.
    lines = [
        *["2023-10-01 23:00:00Z,x,99,100,1"] * 2,
        "2023-10-01 21:00:00Z,,99,100,2",
        "2023-",
    ]
    next(iter(read_csv_bytes(tmp_path))).with_name("stray.csv").write_text(
        "\n".join(lines)
    )

    assert sorted(
        collect_tuples(lake_upkeep.audit_records(lake.records()).drop("file_path"))
    ) == [
        (False, 3, 1, 1, 2, 1),
        (True, 1, 0, 0, 0, 0),
    ]
    lake_upkeep.compact_records(lake.records(), str(tmp_path))
    compacted_df = lake_upkeep.read_compacted(spark, str(tmp_path))
    assert dict(collect_tuples(compacted_df, "book", "stored_rows")) == {
        book: 1,
        "x": 2,
        "": 1,
    }


def test_append_continues_file_numbering_for_empty_book_name(spark, tmp_path):
    unnamed_book_df = snapshots(spark, [("99", "100")]).withColumn("book", F.lit(""))
    for _ in range(2):
        lake_jobs.append_run(unnamed_book_df, str(tmp_path))
    lake_df = filter_partitions(
        lake_jobs.get_numbered_lake(spark, str(tmp_path)).read(), book=""
    )
    assert sorted(collect_tuples(lake_df, "book", "file_no")) == [("", 0), ("", 1)]


def test_append_continues_file_numbering_and_preserves_existing_files(spark, tmp_path):
    quote, empty = ("99", "100"), ("", "")
    lake_jobs.append_run(snapshots(spark, [quote] * 3), str(tmp_path), batch_size=2)
    first_run_files = read_csv_bytes(tmp_path)
    second_run_df = snapshots(
        spark, [empty, empty, quote, empty, quote], START + timedelta(seconds=297)
    )
    lake_jobs.append_run(second_run_df, str(tmp_path), batch_size=2)

    row_counts = collect_multiset(
        lake_jobs.get_numbered_lake(spark, str(tmp_path)).read(), "lake_hour", "file_no"
    )
    assert row_counts == {("21", 0): 2, ("21", 1): 1, ("21", 2): 1, ("22", 0): 1}
    assert first_run_files.items() < read_csv_bytes(tmp_path).items()
    assert len(read_csv_bytes(tmp_path)) == 4


def test_upsert_pooled_spreads_overwrites_existing_minute(spark, tmp_path):
    lake_jobs.upsert_pooled_spreads(
        snapshots(spark, [("1", "2")] * 62), str(tmp_path), pool_size=60
    )
    updates_df = snapshots(
        spark, [("99", "100"), ("101", "102")], START + timedelta(seconds=5)
    )
    lake_jobs.upsert_pooled_spreads(updates_df, str(tmp_path), pool_size=60)
    pooled_df = lake_jobs.get_pooled_lake(spark, str(tmp_path)).read()
    assert sorted(collect_tuples(pooled_df, "lake_minute", "spread")) == [
        ("55", -1.0),
        ("56", 50.0),
    ]


def test_upsert_minute_quotes_overwrites_only_matching_minutes(spark, tmp_path):
    initial_df = snapshots(spark, [("1", "2")] * 62)
    updates_df = snapshots(spark, [("99", "100")])
    for batch_df in (initial_df, updates_df, updates_df):
        lake_jobs.upsert_minute_quotes(to_quotes(batch_df), str(tmp_path))
    lake_df = lake_jobs.get_minute_lake(spark, str(tmp_path)).read()
    assert sorted(collect_tuples(lake_df, "lake_minute", "spread")) == [
        ("55", 1.0),
        ("56", 50.0),
    ]
    minute_df = filter_partitions(
        lake_df, book="usd_mxn", day=START.date(), hour=21, minute=56
    )
    assert collect_tuples(minute_df, "spread") == [(50.0,)]


@pytest.fixture
def inherited(tmp_path):
    """Create a legacy lake: files with and without headers, a duplicate and a truncated line."""
    row_template = '"2023-10-01 {}:00:00+00:00","{}",17.2,17.21,5.8e-02\r\n'
    files = {
        "usd_mxn/bid_ask_spread/20231001/21": "timestamp,book,bid,ask,spread\r\n"
        + row_template.format(21, "usd_mxn"),
        "usd_mxn/bid_ask_spread/20231001/22": row_template.format(22, "usd_mxn")
        + row_template.format(21, "usd_mxn"),
        "BTC_MXN/bid_ask_spread/20231002/22": row_template.format(23, "btc_mxn")
        + '"2023-10-0',
    }
    for partition_dir, content in files.items():
        (tmp_path / "markets" / partition_dir).mkdir(parents=True)
        (tmp_path / "markets" / partition_dir / "part-0.csv").write_bytes(
            content.encode()
        )
    return tmp_path / "markets"


@pytest.mark.parametrize(
    ("filters", "files", "rows"),
    [
        ({}, 3, 4),
        ({"book": "btc_mxn"}, 1, 1),
        ({"hour": 22}, 2, 3),
        ({"book": "USD_MXN", "day": date(2023, 10, 1), "hour": 21}, 1, 1),
        ({"book": "*"}, 0, 0),
    ],
)
def test_scan_lake_prunes_partitions(spark, inherited, filters, files, rows):
    scan_df = scan_lake(spark, str(inherited), **filters)
    assert (len(scan_df.inputFiles()), scan_df.count()) == (files, rows)


def test_audit_lake_reports_data_quality_issues_per_file(spark, inherited):
    audit_df = lake_upkeep.audit_lake(
        read_lake_lines(spark, str(inherited), numbered=True)
    )
    metrics = [
        "has_header",
        "lake_rows",
        "unreadable_lines",
        "misfiled_rows",
        "wrong_spreads",
    ]
    assert collect_tuples(audit_df.orderBy("file_path"), *metrics) == [
        (False, 1, 1, 1, 1),
        (True, 1, 0, 0, 1),
        (False, 2, 0, 1, 2),
    ]


def test_compaction_corrects_partitions_and_preserves_source_files(
    spark, inherited, tmp_path
):
    source_files = read_csv_bytes(inherited)
    target_dir = str(tmp_path / "new")
    for _ in range(2):
        lake_upkeep.compact_lake(read_lake_lines(spark, str(inherited)), target_dir)
    row_counts = collect_multiset(
        lake_upkeep.read_compacted(spark, target_dir), "lake_day", "lake_hour"
    )
    assert row_counts == Counter(("20231001", hour) for hour in ("21", "22", "23"))
    malformed_df = spark.read.parquet(f"{target_dir}/unreadable_lines")
    has_source_path = F.col("file_path").endswith(
        "BTC_MXN/bid_ask_spread/20231002/22/part-0.csv"
    )
    assert collect_tuples(malformed_df, has_source_path, "line_text") == [
        (True, '"2023-10-0')
    ]
    assert read_csv_bytes(inherited) == source_files


def test_malformed_archived_lines_keep_source_path(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(lakes, "scratch_folder", lambda *_: str(tmp_path))
    lakes.lake_compaction(spark, odd_dir)
    malformed_lines = collect_multiset(
        spark.read.parquet(f"{tmp_path}/unreadable_lines")
    )
    archived_lines = collect_multiset(
        read_table(spark, odd_dir, "lake_csv_lines"), "file_path", "line_text"
    )
    assert Counter() < malformed_lines <= archived_lines


def test_restored_lake_matches_source_and_supports_partition_pruning(
    spark, inherited, tmp_path
):
    restored_dir = str(tmp_path / "restored")
    restore_lake(read_lake_lines(spark, str(inherited), numbered=True), restored_dir)
    for filters in ({}, {"book": "btc_mxn"}, {"hour": 22}, {"day": date(2023, 10, 3)}):
        scans = (
            scan_lake(spark, root, **filters) for root in (restored_dir, str(inherited))
        )
        assert collect_multiset(next(scans)) == collect_multiset(next(scans))
    assert all(
        "lake_hour=22" in path
        for path in scan_lake(spark, restored_dir, hour=22).inputFiles()
    )
    physical_plan = get_physical_plan(scan_lake(spark, restored_dir, book="btc_mxn"))
    assert "btc_mxn" in physical_plan.split("PartitionFilters")[1].splitlines()[0]
