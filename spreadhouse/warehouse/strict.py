"""Bulk loading of daily batches, with all-or-nothing validation per batch."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadhouse.operators.frames import union_with_label
from spreadhouse.schemas import DATE, LONG, TEXT, schema_of
from spreadhouse.sinks.load_table import LoadTable
from spreadhouse.warehouse.constraints import with_violation_reasons
from spreadhouse.warehouse.loader import load_batch
from spreadhouse.warehouse.model import USERS
from spreadhouse.warehouse.store import Warehouse


def batch_checks(warehouse: Warehouse) -> LoadTable:
    """Return the table of row counts by batch, entity and ``reasons`` (empty for valid rows)."""
    schema = schema_of(batch_date=DATE, entity=TEXT, reasons=TEXT, row_count=LONG)
    return LoadTable(warehouse.spark, f"{warehouse.root}/batch_checks", schema)


def load_valid_batches(
    warehouse: Warehouse,
    facts: Mapping[str, DataFrame],
    load_no: int,
    loaded_at: datetime | None = None,
) -> None:
    """Validate facts using the stored users and load each ``batch_date`` with no invalid rows.

    A rejected batch writes no facts or dimension members; :func:`batch_checks` holds the reasons.
    All batches are validated in one pass, so a long backlog needs no more jobs than a single day.
    """
    users_df = warehouse.read(USERS)
    checked_facts = {
        entity: with_violation_reasons(entity, df, users_df)
        for entity, df in facts.items()
    }
    checks_table = batch_checks(warehouse)
    checks_table.append(
        union_with_label(checked_facts, "entity")
        .groupBy("batch_date", "entity", "reasons")
        .agg(F.count("*").alias("row_count")),
        load_no,
    )
    violations_df = checks_table.read(loads=[load_no]).filter(F.col("reasons") != "")
    rejected_dates = [
        row.batch_date
        for row in violations_df.select("batch_date").distinct().collect()
    ]
    is_accepted = ~F.col("batch_date").isin(rejected_dates)
    accepted_facts = {entity: df.filter(is_accepted) for entity, df in facts.items()}
    load_batch(warehouse, accepted_facts, load_no, loaded_at=loaded_at)


def get_batch_outcomes(warehouse: Warehouse, load_no: int) -> DataFrame:
    """Return acceptance status and source, invalid and loaded row counts per batch of a load."""
    is_in_load = F.col("load_no") == load_no
    invalid_row_count = F.sum(
        F.when(F.col("reasons") != "", F.col("row_count")).otherwise(0)
    )
    validation_df = (
        batch_checks(warehouse)
        .read()
        .filter(is_in_load)
        .groupBy("batch_date")
        .agg(
            F.sum("row_count").alias("source_rows"),
            invalid_row_count.alias("invalid_rows"),
            (invalid_row_count == 0).alias("accepted"),
        )
    )
    loaded_facts_df = warehouse.all_facts().filter(is_in_load)
    loaded_counts_df = loaded_facts_df.groupBy("batch_date").agg(
        F.count("*").alias("loaded_rows")
    )
    return validation_df.join(loaded_counts_df, "batch_date", "left").fillna(
        {"loaded_rows": 0}
    )
