"""Export the warehouse to CSV and compute control totals to verify the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse.concurrency import run_concurrently
from spreadhouse.operators.frames import union_with_label
from spreadhouse.schemas import INT
from spreadhouse.sinks.csv_dataset import read_csv, write_csv
from spreadhouse.warehouse.model import TABLES
from spreadhouse.warehouse.store import Warehouse

_SCHEMAS = {name: spec.schema.add("load_no", INT) for name, spec in TABLES.items()}


def export_warehouse(warehouse: Warehouse, export_root: str) -> None:
    """Write each table as CSV to ``<export_root>/<table>``, overwriting any previous export."""

    def export_table(name: str) -> None:
        df = warehouse.read(TABLES[name]).select(*_SCHEMAS[name].names)
        write_csv(df, export_root, name)

    run_concurrently(warehouse.spark, TABLES, export_table)


def read_export(spark: SparkSession, export_root: str, table: str) -> DataFrame:
    """Read an exported table. Warehouse strings are never null, so empty ones are read as ``""``."""
    return read_csv(spark, export_root, table, _SCHEMAS[table]).fillna("")


def compute_control_totals(spark: SparkSession, export_root: str) -> DataFrame:
    """Compute each table's row count, total amount and event time range from the exported files."""

    def compute_table_totals(table: str) -> DataFrame:
        df = read_export(spark, export_root, table)
        aggregations = [F.count("*").alias("row_count")]
        if "amount" in df.columns:
            aggregations.append(F.sum("amount").alias("total_amount"))
        if "event_timestamp" in df.columns:
            aggregations.append(F.min("event_timestamp").alias("first_event_at"))
            aggregations.append(F.max("event_timestamp").alias("last_event_at"))
        return df.agg(*aggregations)

    return union_with_label(
        {table: compute_table_totals(table) for table in TABLES}, "table_name"
    )
