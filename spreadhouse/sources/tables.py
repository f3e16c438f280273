"""Readers for Parquet source tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadhouse import schemas

ENTITY_TABLES = {
    "users": "exchange_users",
    "deposits": "deposits",
    "withdrawals": "withdrawals",
    "events": "user_events",
}

TABLE_SCHEMAS = {
    **{table: schemas.source_schema(entity) for entity, table in ENTITY_TABLES.items()},
    "raw_csv_lines": schemas.EXPORT_LINE,
    "book_snapshots": schemas.BOOK_SNAPSHOT,
    "book_responses": schemas.BOOK_RESPONSE,
    "lake_csv_lines": schemas.FILE_LINE,
    "insured_activity": schemas.INSURED_ACTIVITY,
    "takeover_claims": schemas.TAKEOVER_CLAIM,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_sources(
    spark: SparkSession, data_dir: str, *entities: str
) -> dict[str, DataFrame]:
    """Read the account-activity tables for ``entities`` (all four by default), keyed by entity."""
    return {
        entity: read_table(spark, data_dir, ENTITY_TABLES[entity])
        for entity in entities or ENTITY_TABLES
    }
