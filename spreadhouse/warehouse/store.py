"""Access to a warehouse's stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse.operators.frames import union_with_label
from spreadhouse.operators.joins import lookup_join
from spreadhouse.schemas import (
    ENTITY_COLUMNS,
    TIMESTAMP,
    TEXT,
    columns_of,
    schema_of,
    source_schema,
)
from spreadhouse.sinks.commits import BatchLedger
from spreadhouse.sinks.load_table import LoadTable
from spreadhouse.storage import DENSE_CODEC
from spreadhouse.warehouse.constraints import UNKNOWN_USER
from spreadhouse.warehouse.model import FACTS, TABLES, USERS, Dimension, Fact


def to_dimension_lookup(dimension: Dimension, members_df: DataFrame) -> DataFrame:
    """Select a dimension's value and key, aliased to the column names used in fact tables."""
    return members_df.select(
        F.col(dimension.name).alias(dimension.column),
        F.col(dimension.key).alias(dimension.foreign_key),
    )


@dataclass(frozen=True)
class Warehouse:
    """Eight Parquet tables and a quarantine under ``root``. Tables not yet written are empty."""

    spark: SparkSession
    root: str

    @property
    def ledger(self) -> BatchLedger:
        """The ledger of accepted batch names and their load numbers."""
        return BatchLedger(self.spark, f"{self.root}/ledger")

    def next_load_no(self) -> int:
        """Return a load number higher than any used so far, including by incomplete loads."""
        tables = [
            *map(self.table, TABLES.values()),
            *map(self.quarantine, ENTITY_COLUMNS),
        ]
        return max(
            self.ledger.given_out().stop, *((t.last_load() or 0) + 1 for t in tables)
        )

    def table(self, spec: Dimension | Fact) -> LoadTable:
        """Return the table for a dimension or fact. Its loads come from files ready to copy."""
        # Spark decides to broadcast by file size, so avoid compressing dimensions heavily.
        codec = DENSE_CODEC if isinstance(spec, Fact) else None
        path = f"{self.root}/{spec.table}"
        return LoadTable(self.spark, path, spec.schema, gather=False, compression=codec)

    def read(self, spec: Dimension | Fact) -> DataFrame:
        """Read all rows of a dimension or fact table."""
        return self.table(spec).read()

    def quarantine(self, entity: str) -> LoadTable:
        """Return the table of an entity's rejected rows, unmodified, with their ``reasons``."""
        schema = schema_of(
            **columns_of(source_schema(entity)), reasons=TEXT, create_at=TIMESTAMP
        )
        return LoadTable(self.spark, f"{self.root}/quarantine/{entity}", schema)

    def waiting(self, fact: Fact) -> DataFrame:
        """Return facts quarantined solely for an unknown user who is still missing."""
        unmatched_df = (
            self.quarantine(fact.entity).read().filter(F.col("reasons") == UNKNOWN_USER)
        )
        return lookup_join(
            unmatched_df, self.read(USERS).select("user_id"), ["user_id"], "left_anti"
        )

    def all_facts(self) -> DataFrame:
        """Union the three fact tables, labelled by ``entity``, with each key renamed to ``sk``."""
        facts = {
            fact.entity: self.read(fact).withColumnRenamed(fact.key, "sk")
            for fact in FACTS
        }
        return union_with_label(facts, "entity")

    def read_through_keys(self, fact: Fact) -> DataFrame:
        """Read a fact table, resolving its dimension values through their foreign keys."""
        fact_df = self.read(fact).drop(
            *(dimension.column for dimension in fact.dimensions)
        )
        for dimension in fact.dimensions:
            lookup_df = to_dimension_lookup(dimension, self.read(dimension))
            fact_df = lookup_join(fact_df, lookup_df, [dimension.foreign_key], "left")
        return fact_df

    def register_views(self) -> None:
        """Register current snapshots of the eight tables as temporary views for ``spark.sql``."""
        for name, spec in TABLES.items():
            self.read(spec).createOrReplaceTempView(name)
