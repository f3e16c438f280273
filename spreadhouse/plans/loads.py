"""Queries that load a new warehouse and return the resulting data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse.functions.times import DAY
from spreadhouse.operators.frames import union_all, union_with_label
from spreadhouse.plans.inputs import (
    QUARANTINE_POLICY,
    create_loaded_warehouse,
    create_empty_warehouse,
    prepare_raw_zone,
)
from spreadhouse.plans.parameters import HISTORY_START, REPORT_DAY, loads
from spreadhouse.schemas import RECORD
from spreadhouse.sources.tables import read_sources
from spreadhouse.storage import scratch_folder
from spreadhouse.warehouse import constraints, export, strict
from spreadhouse.warehouse.current_transactions import CurrentTransactions
from spreadhouse.warehouse.extract import StageZone, run_daily_job
from spreadhouse.warehouse.loader import (
    InvalidBatchError,
    LoadPolicy,
    Repeats,
    get_committed_load,
    load_batch,
    load_staged,
    stage_and_load,
)
from spreadhouse.warehouse.model import (
    DEPOSIT_FACT,
    DIMENSIONS,
    EVENT_FACT,
    FACTS,
    LOOKUP_DIMENSIONS,
    TRANSACTIONS,
    USERS,
    WITHDRAWAL_FACT,
    Dimension,
    Fact,
)
from spreadhouse.warehouse.stage import build_stage_tables
from spreadhouse.warehouse.store import Warehouse

_FACT_COLUMNS = ("id", "event_timestamp", "event_date", "user_id", "user_sk")


def _read_warehouse_rows(
    warehouse: Warehouse,
    dimensions: Iterable[Dimension],
    read_fact: Callable[[Fact], DataFrame],
) -> DataFrame:
    """Union the given dimensions and all fact tables, using source column names.

    Each table's surrogate key is renamed to ``sk``.
    """
    tables = {
        dimension.table: warehouse.read(dimension).withColumnsRenamed(
            {dimension.key: "sk", dimension.name: dimension.column}
        )
        for dimension in dimensions
    }
    for fact in FACTS:
        tables[fact.table] = read_fact(fact).withColumnRenamed(fact.key, "sk")
    return union_with_label(tables, "table_name")


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, register the eight tables as SQL views and return all their rows."""
    warehouse = create_empty_warehouse(spark)
    stage_and_load(
        warehouse, read_sources(spark, data_dir), 1, policy=QUARANTINE_POLICY
    )
    warehouse.register_views()
    warehouse_df = _read_warehouse_rows(
        warehouse, DIMENSIONS, warehouse.read_through_keys
    )
    return warehouse_df.select("table_name", "sk", *RECORD.names)


def warehouse_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily batch's outcome in strict mode, where any invalid fact fails the batch."""
    warehouse = create_loaded_warehouse(spark, data_dir, "users")
    strict.load_valid_batches(
        warehouse, read_sources(spark, data_dir, *TRANSACTIONS, "events"), 2
    )
    return strict.get_batch_outcomes(warehouse, 2)


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts and lookup dimensions after backfilling a rejected day out of order.

    ``load_no`` is the attempt number: the valid history, the unfiltered report day, the valid later
    days, and the report day without its invalid rows. The last two are then replayed.
    """
    warehouse = create_loaded_warehouse(spark, data_dir, "users")
    users_df = warehouse.read(USERS)
    history_facts, report_day_facts, later_facts = loads(
        read_sources(spark, data_dir, *TRANSACTIONS, "events")
    ).values()

    def filter_valid_facts(facts: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {
            entity: constraints.valid_facts(entity, df, users_df)
            for entity, df in facts.items()
        }

    catchup_batches = [
        ("later days", filter_valid_facts(later_facts)),
        (REPORT_DAY, filter_valid_facts(report_day_facts)),
    ]
    attempts = [
        ("history", filter_valid_facts(history_facts)),
        (REPORT_DAY, report_day_facts),
        *catchup_batches,
        *catchup_batches,
    ]
    attempt_by_load_no = {}
    for attempt, (batch_id, facts) in enumerate(attempts, start=1):
        try:
            load_batch(warehouse, facts, batch_id)
            attempt_by_load_no.setdefault(
                get_committed_load(warehouse, batch_id), attempt
            )
        except InvalidBatchError as exc:
            logging.getLogger(__name__).warning("%s: %s", batch_id, exc)

    attempt = F.map_from_arrays(
        F.lit([*attempt_by_load_no]), F.lit([*attempt_by_load_no.values()])
    )
    return _read_warehouse_rows(warehouse, LOOKUP_DIMENSIONS, warehouse.read).select(
        "table_name", attempt[F.col("load_no")].alias("load_no"), "sk", *RECORD.names
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after three idempotent incremental loads that skip existing IDs.

    The second load is interrupted after its first fact table and retried. The third runs twice.
    """
    warehouse = create_empty_warehouse(spark)
    policy = LoadPolicy(quarantine=True, repeats=Repeats.SKIP_STORED_IDS)
    batches = loads(read_sources(spark, data_dir))
    load_batch(warehouse, batches[1], 1, policy=policy)
    stage_tables = build_stage_tables(batches[2])
    partial_stage_tables = {
        spec.table: stage_tables[spec.table] for spec in (*DIMENSIONS, FACTS[0])
    }
    load_staged(warehouse, partial_stage_tables, 2, policy=policy)
    for load_no in (2, 3, 3):
        load_batch(warehouse, batches[load_no], load_no, policy=policy)
    return warehouse.all_facts().select("entity", "load_no", "sk", *RECORD.names)


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job from raw CSV exports to the star schema and return the facts."""
    warehouse = create_empty_warehouse(spark)
    staging_zone = StageZone(spark, scratch_folder(spark, "stage-zone"))
    raw_root = prepare_raw_zone(spark, data_dir)
    run_daily_job(
        raw_root, staging_zone, warehouse, REPORT_DAY, policy=QUARANTINE_POLICY
    )
    return warehouse.all_facts().select("entity", *RECORD.names)


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a fully loaded warehouse to CSV and compute control totals from the export."""
    export_root = scratch_folder(spark, "export")
    export.export_warehouse(create_loaded_warehouse(spark, data_dir), export_root)
    return export.compute_control_totals(spark, export_root)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the early-arriving facts quarantined for a missing user across three loads.

    Each row includes the load that received it and the load that released it, if any.
    """
    warehouse = create_empty_warehouse(spark)
    policy = LoadPolicy(quarantine=True, release_waiting=True)
    for load_no, batch in loads(read_sources(spark, data_dir)).items():
        load_batch(warehouse, batch, load_no, policy=policy)
    released_df = warehouse.all_facts().filter(
        F.col("received_load") < F.col("load_no")
    )
    pending_df = union_with_label(
        {fact.entity: warehouse.waiting(fact) for fact in FACTS}, "entity"
    )
    early_arriving_df = union_all(
        [
            released_df.withColumnRenamed("load_no", "released_load"),
            pending_df.withColumnRenamed("load_no", "received_load"),
        ]
    )
    return early_arriving_df.select(
        "entity", "id", "event_timestamp", "user_id", "received_load", "released_load"
    )


def transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches and return the current version of every deposit and withdrawal."""
    table = CurrentTransactions(spark, scratch_folder(spark, "transactions"))
    for load_no, batch in loads(read_sources(spark, data_dir, *TRANSACTIONS)).items():
        table.merge(batch, load_no)
    return table.read()


def dim_lookups_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four lookup dimensions after three incremental loads.

    The loads cover the first day, the remaining history, and the report day onward.
    """
    warehouse = create_empty_warehouse(spark)
    facts = read_sources(spark, data_dir, *TRANSACTIONS, "events")
    for load_no, batch in loads(facts, [HISTORY_START + DAY, REPORT_DAY]).items():
        stage_tables = build_stage_tables(batch)
        load_staged(
            warehouse,
            {d.table: stage_tables[d.table] for d in LOOKUP_DIMENSIONS},
            load_no,
        )
    members = {
        dimension.table: warehouse.read(dimension).select(
            F.col(dimension.name).alias("member_name"),
            "load_no",
            F.col(dimension.key).alias("sk"),
        )
        for dimension in LOOKUP_DIMENSIONS
    }
    return union_with_label(members, "table_name")


def dim_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension after three loads, each continuing the surrogate key sequence."""
    warehouse = create_empty_warehouse(spark)
    for load_no, batch in loads(read_sources(spark, data_dir, "users")).items():
        load_batch(warehouse, batch, load_no, policy=QUARANTINE_POLICY)
    return warehouse.read(USERS).select("user_id", "load_no", "user_sk")


def fact_deposits_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deposit fact table with its user, currency and status keys."""
    deposits_df = create_loaded_warehouse(spark, data_dir, "users", "deposits").read(
        DEPOSIT_FACT
    )
    return deposits_df.select(
        "deposit_sk",
        *_FACT_COLUMNS,
        "amount",
        "currency",
        "currency_sk",
        "tx_status",
        "status_sk",
    )


def fact_withdrawals_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the withdrawal fact table with its user, interface, currency and status keys."""
    withdrawals_df = create_loaded_warehouse(
        spark, data_dir, "users", "withdrawals"
    ).read(WITHDRAWAL_FACT)
    lookup_columns = (
        "interface",
        "interface_sk",
        "currency",
        "currency_sk",
        "tx_status",
        "status_sk",
    )
    return withdrawals_df.select(
        "withdrawal_sk", *_FACT_COLUMNS, "amount", *lookup_columns
    )


def fact_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event fact table after three append loads, with all users preloaded."""
    warehouse = create_loaded_warehouse(spark, data_dir, "users")
    for load_no, batch in loads(read_sources(spark, data_dir, "events")).items():
        load_batch(warehouse, batch, load_no, policy=QUARANTINE_POLICY)
    return warehouse.read(EVENT_FACT).select(
        "event_sk", *_FACT_COLUMNS, "event_name", "event_dim_sk", "load_no"
    )
