"""Test scratch storage and table sinks, including recovery from interrupted writes."""

from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spreadhouse import storage
from spreadhouse.concurrency import run_concurrently
from spreadhouse.schemas import AMOUNT, DATE, TIMESTAMP, INT, LONG, TEXT, schema_of
from spreadhouse.sinks import load_table as load_tables
from spreadhouse.sinks.commits import Manifest
from spreadhouse.sinks.csv_dataset import read_csv, write_csv
from spreadhouse.sinks.load_table import LoadTable
from spreadhouse.sinks.merge_table import MergeTable
from tests.support import at, collect_multiset, create_df, get_physical_plan, settings

MAY, JUNE = date(2022, 5, 23), date(2022, 6, 1)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def test_scratch_tables_use_checkpoint_dir_and_are_removed_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "someone else's").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(
            spark, {"spark.checkpoint.dir": str(tmp_path)}
        ), storage.scratch_scope(spark):
            run_concurrently(
                spark, [2, 3], lambda size: storage.materialize(spark.range(size))
            )
            assert len(list(tmp_path.iterdir())) == 3
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "runs_in_one_process", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda name, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(spark, "rows")


@pytest.fixture
def load_table(spark, tmp_path):
    return LoadTable(
        spark, str(tmp_path / "table"), schema_of(sk=LONG, event_date=DATE)
    )


def create_table_df(table, *rows):
    return create_df(table.spark, rows, table.schema)


def test_append_is_idempotent_and_enforces_load_order(load_table):
    assert load_table.read().count() == load_table.last_key("sk") == 0
    load_table.append(create_table_df(load_table, (1, MAY), (2, JUNE)), 2)
    load_table.append(create_table_df(load_table), 10)
    load_table.append(create_table_df(load_table, (1, MAY), (2, JUNE)), 2)
    assert collect_multiset(load_table.read(), "sk", "load_no") == Counter(
        [(1, 2), (2, 2)]
    )
    assert (load_table.loads(), load_table.last_key("sk")) == ([2, 10], 2)
    with pytest.raises(ValueError, match="out of order"):
        load_table.append(create_table_df(load_table, (3, MAY)), 9)


def test_uncommitted_load_is_ignored_and_can_be_retried(load_table):
    partial_df = create_table_df(load_table, (1, MAY))
    partial_df.write.parquet(
        f"{load_table.path}/loads=1_1_stopped/event_month=2022-05-01"
    )
    assert load_table.read().count() == 0
    load_table.append(create_table_df(load_table, (1, MAY), (2, JUNE)), 1)
    assert collect_multiset(load_table.read(), "sk") == Counter([(1,), (2,)])


def test_read_by_day_prunes_month_partitions(load_table):
    load_table.append(create_table_df(load_table, (1, MAY), (2, JUNE)), 1)
    june_df = load_table.read(days=[JUNE])
    assert collect_multiset(june_df, "sk") == Counter([(2,)])
    assert (
        "2022-06-01"
        in get_physical_plan(june_df).split("PartitionFilters")[1].splitlines()[0]
    )


def test_read_by_day_lists_only_files_from_matching_loads(load_table):
    for load_no, day in enumerate([MAY, MAY.replace(day=2), JUNE]):
        load_table.append(create_table_df(load_table, (load_no, day)), load_no)
    [input_file] = load_table.read(days=[MAY]).inputFiles()
    assert "/loads=0_0_" in input_file
    assert load_table.read(days=[MAY.replace(day=9)]).inputFiles() == []


def test_compaction_of_small_loads_preserves_load_numbers(load_table, monkeypatch):
    monkeypatch.setattr(load_tables, "SEGMENTS_PER_MERGE", 2)
    load_numbers = [1, 2, 3, 7, 8]
    for load_no in [*load_numbers, 2]:
        load_table.append(create_table_df(load_table, (load_no, MAY)), load_no)
    assert collect_multiset(load_table.read(), "sk", "load_no") == Counter(
        zip(load_numbers, load_numbers)
    )
    assert (len(load_table.read().inputFiles()), len(load_table.unused_folders())) == (
        2,
        6,
    )
    assert (load_table.loads(), load_table.last_key("sk")) == (load_numbers, 8)
    assert collect_multiset(load_table.read_previous(7), "sk") == Counter([(3,)])


def test_changes_are_aggregated_on_read_and_during_compaction(
    spark, tmp_path, monkeypatch
):
    def sum_by_name(df):
        return df.groupBy("name").agg(
            F.sum("n").alias("n"), F.max("load_no").alias("load_no")
        )

    monkeypatch.setattr(load_tables, "SEGMENTS_PER_MERGE", 2)
    table = LoadTable(
        spark, str(tmp_path), schema_of(name=TEXT, n=LONG), fold=sum_by_name
    )
    for load_no in range(3):
        table.append(create_table_df(table, ("a", 1)), load_no)
    assert (collect_multiset(table.current()), table.read().count()) == (
        Counter([("a", 3)]),
        2,
    )


def test_manifest_read_returns_latest_version(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    assert manifest.read() == {}
    for version in range(20):
        manifest.write({"version": version, "note": "ñ"})
        assert manifest.read() == {"version": version, "note": "ñ"}


def test_unseen_uses_null_safe_equality(load_table, both_plan_sizes):
    load_table.append(create_table_df(load_table, (1, MAY), (None, MAY)), 1)
    incoming_df = create_table_df(
        load_table, (1, MAY), (None, MAY), (None, JUNE), (2, MAY)
    )
    assert collect_multiset(
        load_table.unseen(incoming_df, incoming_df.columns)
    ) == Counter([(None, JUNE), (2, MAY)])


@pytest.fixture
def merge_table(spark, tmp_path):
    schema = schema_of(name=TEXT, total=LONG, load_no=INT, part=INT)
    table = MergeTable(
        spark, str(tmp_path / "table"), schema, key=("name",), partition="part"
    )
    table.upsert(create_table_df(table, ("a", 1, 0, 1), ("b", 2, 0, 1), ("c", 3, 0, 2)))
    return table


def read_totals(table):
    return sorted(map(tuple, table.read().select("name", "total").collect()))


def test_upsert_rewrites_only_affected_partitions(merge_table):
    unaffected_files = set(Path(merge_table.path, "current/part=2").iterdir())
    merge_table.upsert(create_table_df(merge_table, ("a", 10, 1, 1), ("d", 4, 1, 3)))
    assert read_totals(merge_table) == [("a", 10), ("b", 2), ("c", 3), ("d", 4)]
    assert set(Path(merge_table.path, "current/part=2").iterdir()) == unaffected_files
    assert not list(Path(merge_table.path, "staged").iterdir())


def test_accumulate_is_idempotent_per_load(merge_table):
    increments_df = create_table_df(merge_table, ("a", 10, None, 1), ("d", 4, None, 1))
    for load_no in (1, 1, 2):
        merge_table.accumulate(increments_df, load_no)
    assert read_totals(merge_table) == [("a", 21), ("b", 2), ("c", 3), ("d", 8)]


def test_upsert_recovers_from_partial_partition_overwrite(merge_table, monkeypatch):
    def fail_during_publish(table, staged):
        table._overwrite_partitions(create_table_df(table, ("a", 10, 1, 1)))
        raise SimulatedJobFailure

    updates_df = create_table_df(merge_table, ("a", 10, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(MergeTable, "_publish", fail_during_publish)
        merge_table.upsert(updates_df)
    assert ("b", 2) not in read_totals(merge_table)
    merge_table.upsert(updates_df)
    merge_table.upsert(create_table_df(merge_table, ("b", 20, 2, 1)))
    merge_table.upsert(create_table_df(merge_table, ("c", 30, 3, 2)))
    assert read_totals(merge_table) == [("a", 10), ("b", 20), ("c", 30)]


EDGE_CASE_STRINGS = [
    " a ",
    " ",
    "#a",
    'a"b',
    "a,b",
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\r",
    "ñ🪙",
    None,
]


def test_csv_round_trip_preserves_values(spark, cluster_like, tmp_path):
    schema = schema_of(text=TEXT, amount=AMOUNT, time=TIMESTAMP, last=TEXT)
    amounts = [Decimal(0), Decimal("-1e-18"), Decimal(f"{'9' * 18}.{'9' * 18}")] * 4
    timestamp = at("2022-03-13T02:30:00.250001")
    rows = [
        (text, amount, timestamp, text)
        for text, amount in zip(EDGE_CASE_STRINGS, amounts)
    ]
    write_csv(spark.createDataFrame(rows, schema).coalesce(1), str(tmp_path), "rows")
    assert collect_multiset(read_csv(spark, str(tmp_path), "rows", schema)) == Counter(
        rows
    )
    assert next(tmp_path.glob("rows/*.csv")).read_text().splitlines()[:2] == [
        "text,amount,time,last",
        " a ,0.000000000000000000,2022-03-13 02:30:00.250001+0000, a ",
    ]


def test_single_column_csv_preserves_blank_and_null_rows(spark, tmp_path):
    schema = schema_of(text=TEXT)
    rows = [(text,) for text in [*EDGE_CASE_STRINGS, "text"]]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path), "rows")
    assert collect_multiset(read_csv(spark, str(tmp_path), "rows", schema)) == Counter(
        rows
    )
