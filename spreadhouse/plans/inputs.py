"""Shared inputs for the predefined queries, derived from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadhouse.accounts.transactions import union_transactions
from spreadhouse.market.quotes import to_quotes
from spreadhouse.sinks.restore import restore_exports, restore_lake
from spreadhouse.sources.tables import read_sources, read_table
from spreadhouse.storage import scratch_folder
from spreadhouse.warehouse.loader import LoadPolicy, load_batch
from spreadhouse.warehouse.store import Warehouse

QUARANTINE_POLICY = LoadPolicy(quarantine=True)


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order-book snapshots and extract their quotes."""
    return to_quotes(read_table(spark, data_dir, "book_snapshots"))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all deposits and withdrawals into one DataFrame."""
    return union_transactions(
        **read_sources(spark, data_dir, "deposits", "withdrawals")
    )


def prepare_legacy_lake(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived spread lake as files and return the root of its per-book directories."""
    markets_root = f"{scratch_folder(spark, 'inherited-lake')}/markets"
    restore_lake(read_table(spark, data_dir, "lake_csv_lines"), markets_root)
    return markets_root


def prepare_raw_zone(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV exports as files and return their root directory."""
    raw_root = f"{scratch_folder(spark, 'exports')}/raw"
    restore_exports(read_table(spark, data_dir, "raw_csv_lines"), raw_root)
    return raw_root


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch storage."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def create_loaded_warehouse(
    spark: SparkSession, data_dir: str, *entities: str
) -> Warehouse:
    """Create a warehouse and load one batch of the given entities (all four by default)."""
    warehouse = create_empty_warehouse(spark)
    load_batch(
        warehouse, read_sources(spark, data_dir, *entities), 1, policy=QUARANTINE_POLICY
    )
    return warehouse
