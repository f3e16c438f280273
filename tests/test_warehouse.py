"""Test warehouse loads: surrogate key stability, validation, quarantine and failure recovery."""

from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spreadhouse.schemas import EXPORT_LINE
from spreadhouse.sinks.load_table import LoadOrderError, LoadTable
from spreadhouse.sinks.restore import restore_exports
from spreadhouse.sources.database import SETTINGS_PREFIX, Database
from spreadhouse.sources.raw_exports import read_export_lines, parse_records
from spreadhouse.sources.tables import read_sources, read_table
from spreadhouse.storage import materialize
from spreadhouse.streaming.activity import start_fact_load
from spreadhouse.streaming.backfill import await_all
from spreadhouse.streaming.feeds import AVAILABLE_NOW, read_file_stream
from spreadhouse.warehouse import constraints, export, loader, strict
from spreadhouse.warehouse.current_transactions import CurrentTransactions
from spreadhouse.warehouse.daily_report import DailyReport
from spreadhouse.warehouse.extract import StageZone, run_daily_job, unreadable_records
from spreadhouse.warehouse.loader import (
    InvalidBatchError,
    LoadPolicy,
    Repeats,
    load_batch,
)
from spreadhouse.warehouse.model import CURRENCIES, DEPOSIT_FACT, FACTS, TABLES, USERS
from spreadhouse.warehouse.questions import Activity
from spreadhouse.warehouse.reconciliation import reconcile
from spreadhouse.warehouse.stage import Stage
from spreadhouse.warehouse.store import Warehouse
from tests.small_exchange import DAY, RECORDS, create_source_dfs, write_exports
from tests.support import (
    at,
    collect_multiset,
    get_physical_plan,
    settings,
    collect_tuples,
)

QUARANTINE_POLICY = LoadPolicy(quarantine=True)
INITIAL_RECORDS = {"users": RECORDS["users"], "deposits": RECORDS["deposits"]}
BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
MANY_USERS = [*RECORDS["users"], *(f"other{n}" for n in range(10_000))]
INVALID_RECORDS = {
    "users": ["u1", ""],
    "deposits": [
        "20,2022-05-25,u9,1,mxn,complete",
        "21,2022-05-25,u1,1,sixsix,complete",
    ],
    "withdrawals": [
        "22,2022-05-25,u9,,app,mxn,complete",
        "23,2022-05-25,u1,1,app,mxn,complete",
    ],
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def zone(spark, tmp_path):
    return StageZone(spark, str(tmp_path / "zone"))


def count_fact_rows(warehouse):
    return [warehouse.read(fact).count() for fact in FACTS]


def test_incremental_load_adds_dimension_rows_and_preserves_existing_keys(
    spark, warehouse
):
    load_batch(
        warehouse,
        create_source_dfs(spark, INITIAL_RECORDS),
        1,
        loaded_at=at("2022-05-24"),
    )
    before = {
        dimension: collect_multiset(warehouse.read(dimension))
        for dimension in (USERS, CURRENCIES)
    }
    incremental_records = {
        "users": ["u1", "u6"],
        "deposits": ["11,2022-05-25,u6,1,dai,complete"],
    }
    loaded_at = at("2022-05-26")
    load_batch(
        warehouse, create_source_dfs(spark, incremental_records), 2, loaded_at=loaded_at
    )

    assert collect_multiset(warehouse.read(USERS)) == before[USERS] + Counter(
        [(6, "u6", loaded_at, 2)]
    )
    assert collect_multiset(warehouse.read(CURRENCIES)) == before[CURRENCIES] + Counter(
        [(5, "dai", loaded_at, 2)]
    )
    latest_load_df = warehouse.read(DEPOSIT_FACT).filter("load_no = 2")
    assert collect_tuples(latest_load_df, "deposit_sk", "user_sk", "currency_sk") == [
        (11, 6, 5)
    ]
    assert collect_tuples(latest_load_df, "create_at") == [(loaded_at,)]


@pytest.mark.parametrize(
    ("repeats", "stored"),
    [(Repeats.KEEP, 23), (Repeats.SKIP_STORED_IDS, 12), (Repeats.SKIP_EQUAL_ROWS, 12)],
)
def test_redelivered_rows_follow_duplicate_policy(spark, warehouse, repeats, stored):
    updated_record = "10,2022-05-23,u3,50,eth,complete"
    new_record = "11,2022-05-25,u1,1,mxn,complete"
    redelivered = create_source_dfs(
        spark,
        {"deposits": [*RECORDS["deposits"], updated_record, new_record, new_record]},
    )
    policy = LoadPolicy(repeats=repeats)
    load_batch(warehouse, create_source_dfs(spark, INITIAL_RECORDS), 1, policy=policy)
    for _ in range(2):
        load_batch(warehouse, redelivered, 2, policy=policy)
    deposits_df = warehouse.read(DEPOSIT_FACT)
    assert sorted(collect_tuples(deposits_df, "deposit_sk")) == [
        (key,) for key in range(1, stored + 1)
    ]
    assert deposits_df.filter("id = 11").count() == (
        1 if repeats is Repeats.SKIP_EQUAL_ROWS else 2
    )


def test_invalid_rows_fail_load_before_any_write(spark, warehouse, tmp_path):
    with pytest.raises(InvalidBatchError) as exc_info:
        load_batch(warehouse, create_source_dfs(spark, INVALID_RECORDS), 1)
    assert exc_info.value.counts == {
        ("users", "user_id:null"): 1,
        ("deposits", "user_id:unknown"): 1,
        ("deposits", "currency:too_long"): 1,
        ("withdrawals", "amount:null"): 1,
        ("withdrawals", "user_id:unknown"): 1,
    }
    assert not (tmp_path / "warehouse").exists()


def test_out_of_order_load_is_rejected_before_any_write(spark, warehouse):
    load_batch(warehouse, create_source_dfs(spark, INITIAL_RECORDS), 1)
    load_batch(
        warehouse, create_source_dfs(spark, {"deposits": RECORDS["deposits"]}), 3
    )
    with pytest.raises(LoadOrderError):
        load_batch(
            warehouse, create_source_dfs(spark, {"users": ["u6"], "deposits": []}), 2
        )
    load_batch(warehouse, create_source_dfs(spark, INITIAL_RECORDS), 1)
    assert (warehouse.read(USERS).count(), warehouse.read(DEPOSIT_FACT).count()) == (
        5,
        20,
    )


def test_reused_load_number_cannot_write_facts_without_dimension_keys(spark, warehouse):
    load_batch(warehouse, create_source_dfs(spark, INITIAL_RECORDS), 1)
    with pytest.raises(Exception, match="dim_currencies lacks a value"):
        load_batch(
            warehouse,
            create_source_dfs(spark, {"withdrawals": RECORDS["withdrawals"]}),
            1,
        )
    assert count_fact_rows(warehouse) == [10, 0, 0]


def test_facts_quarantined_only_for_unknown_user_are_released_once(spark, warehouse):
    policy = LoadPolicy(quarantine=True, release_waiting=True)
    load_batch(warehouse, create_source_dfs(spark, INVALID_RECORDS), 1, policy=policy)
    quarantined_df = warehouse.quarantine("withdrawals").read()
    assert collect_tuples(quarantined_df, "id", "reasons") == [
        (22, "amount:null,user_id:unknown")
    ]
    assert collect_tuples(warehouse.waiting(DEPOSIT_FACT), "id") == [(20,)]

    for load_no in (2, 2, 3):
        load_batch(
            warehouse,
            create_source_dfs(spark, {"users": ["u9"]}),
            load_no,
            policy=policy,
        )
    stored_rows = collect_multiset(
        warehouse.all_facts(), "id", "user_sk", "received_load", "load_no"
    )
    assert stored_rows == Counter([(23, 1, 1, 1), (20, 2, 1, 2)])
    assert warehouse.waiting(DEPOSIT_FACT).count() == 0


@pytest.mark.parametrize("dies_at", ["dim_currencies", "fact_events"])
def test_failed_daily_job_completes_on_retry(
    spark, zone, warehouse, tmp_path, monkeypatch, dies_at
):
    records_with_bad_id = {**RECORDS, "events": [*RECORDS["events"], "x,,u1,login"]}
    raw_dir = write_exports(tmp_path / "raw", records_with_bad_id)
    original_append = LoadTable.append

    def append_or_fail(table, df, load_no):
        if table.path.endswith(dies_at):
            raise SimulatedJobFailure
        original_append(table, df, load_no)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(LoadTable, "append", append_or_fail)
        run_daily_job(raw_dir, zone, warehouse, DAY, policy=QUARANTINE_POLICY)
    assert count_fact_rows(warehouse) == (
        [10, 4, 0] if dies_at == "fact_events" else [0, 0, 0]
    )

    run_daily_job(raw_dir, zone, warehouse, DAY, policy=QUARANTINE_POLICY)
    assert count_fact_rows(warehouse) == [10, 4, 5]
    columns = DEPOSIT_FACT.columns
    joined_rows = collect_multiset(warehouse.read_through_keys(DEPOSIT_FACT), *columns)
    assert joined_rows == collect_multiset(warehouse.read(DEPOSIT_FACT), *columns)
    assert collect_tuples(
        unreadable_records(warehouse).read(), "line_no", "outcome"
    ) == [(7, "bad_id")]
    stage = Stage(spark, f"{warehouse.root}/stage")
    assert dict(collect_tuples(stage.row_counts())) == dict.fromkeys(TABLES, 0)


def test_rejected_day_adds_no_dimension_rows_and_can_be_corrected_after_later_day(
    zone, warehouse, tmp_path
):
    def run_job(name, day, deposit):
        raw_dir = write_exports(
            tmp_path / name, {"users": ["u1"], "deposits": [deposit]}
        )
        run_daily_job(raw_dir, zone, warehouse, day)

    with pytest.raises(InvalidBatchError, match="user_id:unknown"):
        run_job("refused", DAY, "1,2022-05-23 10:00:00,u9,1,JUNK,complete")
    run_job("next", DAY + timedelta(days=1), "2,2022-05-24 10:00:00,u1,1,mxn,complete")
    run_job("corrected", DAY, "1,2022-05-23 10:00:00,u1,1,usd,complete")
    run_job("replayed", DAY, "3,2022-05-23 10:00:00,u1,1,eth,complete")
    assert sorted(collect_tuples(warehouse.read(CURRENCIES), "currency_name")) == [
        ("mxn",),
        ("usd",),
    ]
    assert sorted(collect_tuples(warehouse.read(DEPOSIT_FACT), "deposit_sk", "id")) == [
        (1, 2),
        (2, 1),
    ]


def test_streaming_and_daily_loads_can_interleave(spark, warehouse, tmp_path):
    def create_deposit_sources(deposit_id):
        return create_source_dfs(
            spark, {"deposits": [f"{deposit_id},2022-05-23,u1,1,mxn,complete"]}
        )

    def stream_deposit(deposit_id):
        landing_dir = str(tmp_path / "landing")
        df = create_deposit_sources(deposit_id)["deposits"]
        df.write.mode("append").parquet(landing_dir)
        stream_df = read_file_stream(spark, landing_dir, df.schema)
        await_all([start_fact_load(stream_df, "deposits", warehouse, AVAILABLE_NOW)])

    load_batch(
        warehouse,
        create_source_dfs(spark, {"users": ["u1"]}) | create_deposit_sources(1),
        DAY,
    )
    stream_deposit(2)
    load_batch(warehouse, create_deposit_sources(3), DAY + timedelta(days=1))
    stream_deposit(4)
    assert sorted(collect_tuples(warehouse.read(DEPOSIT_FACT), "id", "load_no")) == [
        (n, n) for n in (1, 2, 3, 4)
    ]
    with pytest.raises(LoadOrderError, match="name the batch"):
        load_batch(warehouse, create_deposit_sources(5), 4)


def test_failed_batch_completes_on_retry_after_later_batch(
    spark, warehouse, monkeypatch
):
    original_append = LoadTable.append

    def append_or_fail(table, df, load_no):
        if table.path.endswith("fact_events"):
            raise SimulatedJobFailure
        original_append(table, df, load_no)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(LoadTable, "append", append_or_fail)
        load_batch(warehouse, create_source_dfs(spark), DAY)
    load_batch(
        warehouse,
        create_source_dfs(spark, {"events": ["9,2022-05-24,u1,login"]}),
        "another",
    )
    load_batch(warehouse, create_source_dfs(spark), DAY)
    assert count_fact_rows(warehouse) == [10, 4, 6]


def test_reconciliation_reports_mismatches_caused_by_missing_fact(spark, warehouse):
    incomplete_records = {**RECORDS, "deposits": RECORDS["deposits"][1:]}
    load_batch(warehouse, create_source_dfs(spark, incomplete_records), 1)
    reconciliation_df = reconcile(
        warehouse, create_source_dfs(spark), DAY, logins_from=DAY
    )
    missing_day = DAY.replace(day=19)
    assert sorted(
        collect_tuples(reconciliation_df.filter("NOT agrees").drop("agrees"))
    ) == [
        ("active_users", missing_day, None, None, 1, None),
        ("deposit_currencies", missing_day, None, None, 1, None),
        ("deposit_total", missing_day, "mxn", None, 10, None),
        ("frequent_depositors", None, None, "u1", 5, None),
    ]


def test_staging_zone_is_overwritten_and_reports_files_with_missing_columns(
    zone, warehouse, tmp_path
):
    zone.extract(write_exports(tmp_path / "monday"))
    tuesday_dir = write_exports(tmp_path / "tuesday", {"users": ["u7"]})
    (tmp_path / "tuesday" / "event_sample_data.csv").write_text(
        "id,user_id\n1,u7\n2,u7\n"
    )
    with pytest.raises(InvalidBatchError, match="events missing_column"):
        run_daily_job(tuesday_dir, zone, warehouse, DAY)
    assert (collect_tuples(zone.read("users")), zone.read("deposits").count()) == (
        [("u7",)],
        0,
    )
    [(path, entity, record_count)] = collect_tuples(zone.files_lacking_columns())
    assert (path.split("/")[-1], entity, record_count) == (
        "event_sample_data.csv",
        "events",
        2,
    )


def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, both_plan_sizes
):
    raw_dir = write_exports(
        tmp_path / "raw", {"users": [f"user{n}" for n in range(2, 300)]}
    )
    (tmp_path / "raw" / "old_user_id_sample_data.csv").write_text(
        "user_id\nnot an export\n"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines = sorted(
            collect_tuples(read_export_lines(spark, raw_dir), "line_no", "line_text")
        )
    assert lines == [(1, "user_id"), *((n, f"user{n}") for n in range(2, 300))]


def test_restoring_exports_in_chunks_preserves_records(spark, odd_dir, tmp_path):
    archive_df = read_table(spark, odd_dir, "raw_csv_lines")
    restore_exports(archive_df, str(tmp_path / "raw"), lines_per_piece=25)
    restored_df = read_export_lines(spark, str(tmp_path / "raw"))
    assert collect_multiset(parse_records(restored_df)) == collect_multiset(
        parse_records(archive_df)
    )


def test_large_export_errors_report_original_path_and_line_numbers(
    spark, zone, tmp_path
):
    line_no = F.col("id")
    record = F.when(line_no == 150_000, "too,many").otherwise("u1")

    def create_export_df(path, header):
        line_text = F.when(line_no == 1, header).otherwise(record)
        lines_df = spark.range(1, 250_001).filter(line_no != 120_000)
        return lines_df.select(F.lit(path), line_no, F.lit("users"), line_text).toDF(
            *EXPORT_LINE.names
        )

    archive_df = create_export_df("temp/a b/users.csv", "user_id").union(
        create_export_df("temp/lacking.csv", "name")
    )
    restore_exports(archive_df, str(tmp_path / "raw"))
    zone.extract(str(tmp_path / "raw"))
    assert collect_tuples(zone.files_lacking_columns()) == [
        ("temp/lacking.csv", "users", 249_998)
    ]
    bad_field_count_df = zone.refused_records().filter("outcome = 'field_count'")
    assert collect_tuples(bad_field_count_df, "file_path", "line_no") == [
        ("temp/a b/users.csv", 150_000)
    ]


def test_empty_source_leaves_its_staging_tables_unchanged(spark, tmp_path):
    stage = Stage(spark, str(tmp_path))
    stage.write(create_source_dfs(spark, INITIAL_RECORDS))
    assert stage.write(create_source_dfs(spark, {"users": ["u8"], "deposits": []})) == [
        "dim_users"
    ]
    counts = {
        table: row_count
        for table, row_count in collect_tuples(stage.row_counts())
        if row_count
    }
    assert counts == {
        "dim_users": 1,
        "fact_deposits": 10,
        "dim_currencies": 4,
        "dim_statuses": 2,
    }


def test_rejected_batch_adds_no_dimension_rows_and_records_reasons(spark, warehouse):
    load_batch(warehouse, create_source_dfs(spark, {"users": ["u1"]}), 1)
    records = ["1,2022-05-23,u1,1,mxn,complete", "2,2022-05-24,u1,1,dai,complete"]
    records += ["3,,u1,1,mxn,held"]
    deposits_df = create_source_dfs(spark, {"deposits": records})["deposits"]
    next_day = DAY + timedelta(days=1)
    deposits_df = deposits_df.withColumn(
        "batch_date", F.when(F.col("id") > 1, next_day).otherwise(DAY)
    )
    strict.load_valid_batches(warehouse, {"deposits": deposits_df}, 2)

    assert collect_tuples(warehouse.read(CURRENCIES), "currency_name") == [("mxn",)]
    outcomes = sorted(collect_tuples(strict.get_batch_outcomes(warehouse, 2)))
    assert outcomes == [(DAY, 1, 0, True, 1), (next_day, 2, 1, False, 0)]
    violations_df = strict.batch_checks(warehouse).read().filter("reasons <> ''")
    assert collect_tuples(violations_df, "batch_date", "reasons") == [
        (next_day, "event_timestamp:null")
    ]


def test_registered_views_can_be_queried_by_table_name(spark, warehouse):
    load_batch(warehouse, create_source_dfs(spark, INITIAL_RECORDS), 1)
    warehouse.register_views()
    counts = {
        table: spark.sql(f"SELECT count(*) FROM {table}").first()[0] for table in TABLES
    }
    nonzero_counts = {
        "dim_users": 5,
        "dim_currencies": 4,
        "dim_statuses": 2,
        "fact_deposits": 10,
    }
    assert counts == dict.fromkeys(TABLES, 0) | nonzero_counts


def test_export_overwrites_previous_output_and_preserves_all_rows(
    spark, odd_dir, warehouse, tmp_path
):
    load_batch(warehouse, read_sources(spark, odd_dir), 1, policy=QUARANTINE_POLICY)
    for _ in range(2):
        export.export_warehouse(warehouse, str(tmp_path / "export"))
    for name, spec in TABLES.items():
        exported_df = export.read_export(spark, str(tmp_path / "export"), name)
        assert collect_multiset(exported_df) == collect_multiset(
            warehouse.read(spec).drop("event_month")
        )


def test_current_transactions_are_independent_of_load_order(spark, odd_dir, tmp_path):
    deposits_df = read_table(spark, odd_dir, "deposits")
    full_load_table, incremental_table = (
        CurrentTransactions(spark, str(tmp_path / name))
        for name in ("at_once", "piecemeal")
    )
    full_load_table.merge({"deposits": deposits_df}, 1)
    is_recent = F.col("batch_date") >= DAY
    for load_no, batch_filter in [(1, is_recent), (2, ~is_recent), (2, ~is_recent)]:
        incremental_table.merge({"deposits": deposits_df.filter(batch_filter)}, load_no)
    assert collect_multiset(incremental_table.read()) == collect_multiset(
        full_load_table.read()
    )
    assert (
        incremental_table.without_id.read().count()
        == deposits_df.filter("id IS NULL").count()
        > 0
    )


def test_updating_one_transaction_writes_one_row(spark, tmp_path):
    table = CurrentTransactions(spark, str(tmp_path))
    table.merge(create_source_dfs(spark, {"deposits": RECORDS["deposits"]}), 1)
    table.merge(
        create_source_dfs(spark, {"deposits": ["10,2022-05-24,u3,50,eth,reversed"]}), 2
    )
    assert table.versions.read(loads=[2]).count() == 1
    lookup_df = table.read().filter("id = 10")
    assert (
        "EqualTo(id,10)"
        in get_physical_plan(lookup_df).split("PushedFilters")[1].splitlines()[0]
    )
    assert (collect_tuples(lookup_df, "tx_status"), table.read().count()) == (
        [("reversed",)],
        10,
    )


def test_daily_report_applies_late_data_idempotently(spark, tmp_path):
    report = DailyReport(spark, str(tmp_path))
    report.update(Activity.from_sources(create_source_dfs(spark)), 1)
    before = {day: metrics for day, *metrics in collect_tuples(report.read())}
    late_records = {
        **RECORDS,
        "deposits": ["30,2022-05-23,u5,4.5,mxn,complete"],
        "withdrawals": [],
    }
    for _ in range(2):
        report.update(Activity.from_sources(create_source_dfs(spark, late_records)), 2)
    assert before[DAY] == [3, 3, 2, 115.5]
    after = {day: metrics for day, *metrics in collect_tuples(report.read())}
    assert after == before | {DAY: [4, 3, 2, 120]}


def test_database_is_configured_from_session_settings(spark):
    # The URL and username are placeholders.
    url = "jdbc:postgresql://db.invalid/x"
    with settings(
        spark, {f"{SETTINGS_PREFIX}url": url, f"{SETTINGS_PREFIX}user": "etl"}
    ):
        database = Database.from_session(spark)
    assert database == Database(url, {"user": "etl"})


@pytest.fixture
def large_load_plans(spark, cluster_like, monkeypatch):
    """Treat every materialized batch as large and capture the plans that prepare its facts."""
    plans = []
    original_assign_keys = loader.assign_keys

    def capture_plan(df, key, **options):
        if "is_valid" in df.columns:
            plans.append(get_physical_plan(df))
        return original_assign_keys(df, key, **options)

    monkeypatch.setattr(loader, "assign_keys", capture_plan)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            BROADCAST_THRESHOLD_SETTING: "10k",
        },
    ):
        yield plans


def materialize_sources(spark, records):
    return {
        entity: materialize(df)
        for entity, df in create_source_dfs(spark, records).items()
    }


def count_shuffles(column, plan):
    return sum(
        f"{column}#" in node for node in plan.split("\n\n") if ") Exchange\n" in node
    )


def test_valid_facts_filters_without_shuffling_fact_rows(spark):
    users_df = spark.range(20_000).select(
        F.concat(F.lit("u"), F.col("id") * 2).alias("user_id")
    )
    records = [
        f"{n},2022-05-25,{user_id},1,mxn,complete"
        for n, user_id in enumerate(["u2", "u3", ""])
    ]
    deposits_df = create_source_dfs(spark, {"deposits": records * 2})["deposits"]
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "10k"}):
        valid_df = constraints.valid_facts(
            "deposits", materialize(deposits_df), materialize(users_df)
        )
        assert count_shuffles("amount", get_physical_plan(valid_df)) == 0
        assert collect_tuples(valid_df, "id", "user_id") == [(0, "u2")] * 2


def test_large_load_shuffles_facts_once(spark, warehouse, large_load_plans):
    load_batch(
        warehouse,
        materialize_sources(spark, INITIAL_RECORDS | {"users": MANY_USERS}),
        1,
    )
    assert [count_shuffles("amount", plan) for plan in large_load_plans] == [1]
    keys = collect_tuples(warehouse.read(DEPOSIT_FACT), "deposit_sk")
    assert sorted(keys) == [(key,) for key in range(1, 11)]


def test_skewed_user_rows_are_deduplicated_in_one_salted_shuffle(
    spark, warehouse, large_load_plans
):
    policy = LoadPolicy(quarantine=True, repeats=Repeats.SKIP_EQUAL_ROWS)
    skewed_records = [
        f"{n},2022-05-25,u1,{amount},mxn,complete"
        for amount in ("", 0)
        for n in range(900)
    ]
    invalid_records = ["1,2022-05-25,u9,,mxn,complete", "2,,u1,,mxn,complete"] * 2
    first_batch = {"users": MANY_USERS, "deposits": skewed_records + invalid_records}
    second_batch = {
        "deposits": [
            *skewed_records,
            *invalid_records,
            "1,2022-05-25,u1,5,mxn,complete",
        ]
    }
    for load_no, records, broadcast_threshold in [
        (1, first_batch, "10k"),
        (2, second_batch, "-1"),
    ]:
        sources = create_source_dfs(spark, records)
        sources["deposits"] = materialize(sources["deposits"].repartition(3))
        with settings(spark, {BROADCAST_THRESHOLD_SETTING: broadcast_threshold}):
            load_batch(warehouse, sources, load_no, policy=policy)

    assert "_salt" in large_load_plans[0]
    assert count_shuffles("amount", large_load_plans[0]) == 1
    stored_rows = collect_multiset(
        warehouse.read(DEPOSIT_FACT), "id", "amount", "load_no"
    )
    assert stored_rows == Counter([*((n, 0, 1) for n in range(900)), (1, 5, 2)])
    quarantined_rows = collect_multiset(
        warehouse.quarantine("deposits").read(), "id", "amount"
    )
    assert quarantined_rows == Counter({(1, None): 4, (2, None): 4})


def get_compression_codecs(directory):
    footers = map(pq.read_metadata, directory.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_facts_are_stored_with_zstd_and_exported_uncompressed(
    spark, warehouse, tmp_path
):
    load_batch(warehouse, create_source_dfs(spark, INITIAL_RECORDS), 1)
    assert get_compression_codecs(tmp_path / "warehouse" / "fact_deposits") == {"ZSTD"}
    export.export_warehouse(warehouse, str(tmp_path / "export"))
    files = (tmp_path / "export" / "fact_deposits").glob("*.csv")
    assert sum(len(file.read_text().splitlines()) - 1 for file in files) == 10


def test_staging_tables_are_stored_with_zstd(spark, tmp_path):
    stage = Stage(spark, str(tmp_path))
    sources = create_source_dfs(spark, INITIAL_RECORDS)
    stage.write(sources)
    assert get_compression_codecs(tmp_path) == {"ZSTD"}
    assert collect_multiset(stage.read("fact_deposits")) == collect_multiset(
        sources["deposits"]
    )
