"""Extract raw CSV exports into the staging zone and run the end-to-end daily job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse.concurrency import run_concurrently
from spreadhouse.schemas import (
    ENTITY_COLUMNS,
    EXPORT_LINE,
    TEXT,
    columns_of,
    record_schema,
    schema_of,
)
from spreadhouse.sinks.csv_dataset import read_csv, write_csv
from spreadhouse.sinks.load_table import LoadTable
from spreadhouse.sources.raw_exports import (
    MISSING_COLUMN,
    OK,
    read_export_lines,
    parse_records,
)
from spreadhouse.storage import materialize, scratch_scope
from spreadhouse.warehouse.loader import (
    InvalidBatchError,
    LoadPolicy,
    get_committed_load,
    stage_and_load,
)
from spreadhouse.warehouse.store import Warehouse

_REJECTED_RECORD_SCHEMA = schema_of(**columns_of(EXPORT_LINE), outcome=TEXT)


@dataclass(frozen=True)
class StageZone:
    """One CSV dataset per entity under ``root``, with a header and only the required columns."""

    spark: SparkSession
    root: str

    def extract(self, raw_root: str) -> None:
        """Overwrite the zone with records parsed from ``raw_root``, storing rejects separately."""
        is_ok = F.col("outcome") == OK
        with scratch_scope(self.spark):
            parsed_df = parse_records(read_export_lines(self.spark, raw_root))
            records_df = materialize(
                parsed_df.withColumn("line_text", F.when(~is_ok, F.col("line_text"))),
                ["entity"],
            )

            def write_entity(entity: str) -> None:
                entity_df = records_df.filter(is_ok & (F.col("entity") == entity))
                write_csv(entity_df.select(*ENTITY_COLUMNS[entity]), self.root, entity)

            rejected_df = (
                records_df.filter(~is_ok)
                .select(*_REJECTED_RECORD_SCHEMA.names)
                .hint("rebalance")
            )
            rejected_df.write.mode("overwrite").parquet(f"{self.root}/refused_records")
            run_concurrently(self.spark, ENTITY_COLUMNS, write_entity)

    def read(self, entity: str) -> DataFrame:
        """Read an entity's records with their typed schema."""
        return read_csv(self.spark, self.root, entity, record_schema(entity))

    def read_text(self, entity: str) -> DataFrame:
        """Read an entity's records with every column as a string."""
        schema = schema_of(**dict.fromkeys(ENTITY_COLUMNS[entity], TEXT))
        return read_csv(self.spark, self.root, entity, schema)

    def refused_records(self) -> DataFrame:
        """Return the raw lines rejected by the last extract, each with its ``outcome``."""
        return self.spark.read.schema(_REJECTED_RECORD_SCHEMA).parquet(
            f"{self.root}/refused_records"
        )

    def files_lacking_columns(self) -> DataFrame:
        """Count the records rejected per raw file because its header is missing a column."""
        missing_column_df = self.refused_records().filter(
            F.col("outcome") == MISSING_COLUMN
        )
        return missing_column_df.groupBy("file_path", "entity").agg(
            F.count("*").alias("records")
        )


def unreadable_records(warehouse: Warehouse) -> LoadTable:
    """Return the quarantine table that retains rejected raw lines across staging zone overwrites."""
    path = f"{warehouse.root}/quarantine/unreadable_records"
    return LoadTable(warehouse.spark, path, _REJECTED_RECORD_SCHEMA)


def run_daily_job(
    raw_root: str,
    zone: StageZone,
    warehouse: Warehouse,
    batch_date: date,
    *,
    policy: LoadPolicy = LoadPolicy(),
    loaded_at: datetime | None = None,
) -> None:
    """Extract the raw exports, stage them and load the star schema.

    Batch dates can be loaded in any order. Rerunning a date resumes an interrupted run, and a
    rejected batch can be retried once it is corrected.
    """
    if get_committed_load(warehouse, batch_date) is not None:
        return
    zone.extract(raw_root)
    rejected_by_table = {}
    if policy.quarantine:
        rejected_by_table[unreadable_records(warehouse)] = zone.refused_records()
    elif (
        counts := zone.refused_records().groupBy("entity", "outcome").count().collect()
    ):
        raise InvalidBatchError(
            {(entity, outcome): count for entity, outcome, count in counts}
        )
    sources = {
        entity: zone.read(entity).withColumn("batch_date", F.lit(batch_date))
        for entity in ENTITY_COLUMNS
    }
    stage_and_load(
        warehouse,
        sources,
        batch_date,
        policy=policy,
        loaded_at=loaded_at,
        set_aside=rejected_by_table,
    )
