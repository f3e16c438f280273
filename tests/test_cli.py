import re
from pathlib import Path

import pytest

from spreadhouse import cli
from spreadhouse.market.lake_jobs import (
    get_hourly_lake,
    get_numbered_lake,
    get_pooled_lake,
)
from spreadhouse.market.lake_upkeep import read_compacted
from spreadhouse.plans.catalog import PLANS
from spreadhouse.streaming.monitor import read_spread_alerts
from tests.small_exchange import RECORDS, write_exports
from tests.support import collect_multiset


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command and returns the printed table rows."""
    monkeypatch.setattr(cli, "get_session", lambda master: spark)

    def run_command(*args):
        cli.main(list(map(str, args)))
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    return run_command


def test_daily_load_query_and_export_end_to_end(run, tmp_path):
    raw_dir = write_exports(tmp_path / "raw")
    warehouse_dir = tmp_path / "warehouse"
    run(
        "daily", raw_dir, tmp_path / "zone", warehouse_dir, "--batch-date", "2022-05-25"
    )

    assert run("ask", "active_users", warehouse_dir, "--day", "2022-05-23") == [
        ["2022-05-23", "3"]
    ]
    assert (
        len(run("ask", "users_without_deposits", warehouse_dir, "--only-complete")) == 3
    )
    star_join_sql = """SELECT count(*)
        FROM fact_events f JOIN dim_events d ON f.event_dim_sk = d.event_sk
        WHERE d.event_name = 'logout'"""
    assert run("sql", warehouse_dir, star_join_sql) == [["2"]]
    totals = {
        row[0]: row[1:3] for row in run("export", warehouse_dir, tmp_path / "export")
    }
    assert totals["fact_withdrawals"] == ["4", "12.000000000000000000"]


def test_rejected_batch_and_missing_directory_exit_with_error_message(run, tmp_path):
    raw_dir = write_exports(tmp_path / "raw", {"events": RECORDS["events"]})
    with pytest.raises(SystemExit, match=r"events user_id:unknown \(5\)"):
        run(
            "daily",
            raw_dir,
            tmp_path / "zone",
            tmp_path / "warehouse",
            "--batch-date",
            "2022-05-25",
        )
    with pytest.raises(SystemExit, match="no such folder"):
        run("ask", "last_login", tmp_path / "elsewhere")


def test_monitor_and_ingest_write_identical_lake_rows(run, spark, odd_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    spark.read.parquet(f"{odd_dir}/book_responses.parquet").write.json(str(landing_dir))
    run("ingest", landing_dir, tmp_path / "batch", "--format", "json")
    run(
        "monitor",
        landing_dir,
        tmp_path / "live",
        "--format",
        "json",
        "--once",
        "--threshold",
        "0.3",
    )

    batch_df, streamed_df = (
        get_hourly_lake(spark, str(tmp_path / name)).read()
        for name in ("batch", "live")
    )
    assert collect_multiset(batch_df) == collect_multiset(streamed_df) != {}
    alerts = collect_multiset(
        read_spread_alerts(spark, str(tmp_path / "live")), "threshold"
    )
    assert sorted(alerts) == [(0.1,), (0.3,), (0.5,), (1.0,)]

    hour_23_rows = run("--show", 1_000, "scan-lake", tmp_path / "live", "--hour", 23)
    assert len(hour_23_rows) == streamed_df.filter("lake_hour = '23'").count() > 0
    assert {row[1] for row in run("audit-lake", tmp_path / "live")} == {"true"}
    run("compact-lake", tmp_path / "live", tmp_path / "new")
    assert (
        read_compacted(spark, str(tmp_path / "new")).count()
        == streamed_df.distinct().count()
    )
    with pytest.raises(SystemExit, match="no spread lake"):
        run("scan-lake", landing_dir)


def test_writes_snapshots_to_numbered_and_pooled_lakes(run, spark, odd_dir, tmp_path):
    snapshots_path = f"{odd_dir}/book_snapshots.parquet"
    run("append-run", snapshots_path, tmp_path, "--batch-size", 100)
    run("pool", snapshots_path, tmp_path, "--pool-size", 100)
    rows_per_file = collect_multiset(
        get_numbered_lake(spark, str(tmp_path)).read(), "book", "lake_hour", "file_no"
    )
    assert 50 < max(rows_per_file.values()) <= 100
    assert max(
        collect_multiset(get_pooled_lake(spark, str(tmp_path)).read(), "snapshots")
    ) == (100,)


def test_legacy_lake_can_be_scanned_audited_and_compacted(run, tmp_path):
    markets_dir = tmp_path / "markets"
    partition_dir = markets_dir / "usd_mxn" / "bid_ask_spread" / "20231001" / "21"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.csv").write_text(
        '"2023-10-01 21:00:00+00:00","usd_mxn",99,100,1\n' * 2
    )
    assert len(run("scan-lake", markets_dir, "--day", "2023-10-01", "--hour", 21)) == 2
    assert [row[1:] for row in run("audit-lake", markets_dir)] == [
        ["false", "2", "0", "1", "0", "0"]
    ]
    run("compact-lake", markets_dir, tmp_path / "new")
    assert (
        tmp_path / "new" / "compacted" / "lake_book=usd_mxn" / "lake_day=20231001"
    ).is_dir()


def test_output_option_writes_full_query_result(run, spark, odd_dir, tmp_path):
    assert (
        run("--output", tmp_path / "result", "query", "snapshot_spreads", odd_dir) == []
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2_400


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE) == list(PLANS)
