"""Definitions of the five dimensions and three facts, shared by loading, validation and export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

from spreadhouse.schemas import (
    DATE,
    ENTITY_COLUMNS,
    TIMESTAMP,
    INT,
    LONG,
    RECORD,
    TEXT,
    schema_of,
)

# Maximum length, in characters, of the string columns in each entity's warehouse table.
MAX_LENGTHS = {
    "users": {"user_id": 50},
    "deposits": {"user_id": 50, "currency": 5, "tx_status": 16},
    "withdrawals": {"user_id": 50, "interface": 16, "currency": 8, "tx_status": 16},
    "events": {"user_id": 40, "event_name": 50},
}

# The only nullable source columns; the warehouse stores their nulls as 0.
ZERO_IF_NULL = {"deposits": ("amount",)}


@dataclass(frozen=True)
class Dimension:
    """An insert-only table of the distinct values of ``column`` across the source ``entities``."""

    table: str
    key: str
    name: str
    max_length: int
    column: str
    entities: tuple[str, ...]
    key_in_facts: str | None = None

    @property
    def foreign_key(self) -> str:
        """The name of the fact table column that references this dimension."""
        return self.key_in_facts or self.key

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return schema_of(**{self.key: LONG, self.name: TEXT}, create_at=TIMESTAMP)


TRANSACTIONS = ("deposits", "withdrawals")

USERS = Dimension("dim_users", "user_sk", "user_id", 50, "user_id", ("users",))
INTERFACES = Dimension(
    "dim_interfaces",
    "interface_sk",
    "interface_name",
    16,
    "interface",
    ("withdrawals",),
)
CURRENCIES = Dimension(
    "dim_currencies", "currency_sk", "currency_name", 16, "currency", TRANSACTIONS
)
STATUSES = Dimension(
    "dim_statuses", "status_sk", "status_name", 16, "tx_status", TRANSACTIONS
)
# The event fact uses event_sk as its own surrogate key, so the foreign key needs another name.
EVENTS = Dimension(
    "dim_events",
    "event_sk",
    "event_name",
    50,
    "event_name",
    ("events",),
    "event_dim_sk",
)

LOOKUP_DIMENSIONS = (INTERFACES, CURRENCIES, STATUSES, EVENTS)
DIMENSIONS = (USERS, *LOOKUP_DIMENSIONS)


@dataclass(frozen=True)
class Fact:
    """An append-only table of one entity's valid rows, with both natural and surrogate keys."""

    table: str
    key: str
    entity: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The source column names."""
        return ENTITY_COLUMNS[self.entity]

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        """The dimensions referenced by this fact."""
        return tuple(
            dimension for dimension in DIMENSIONS if dimension.column in self.columns
        )

    @property
    def schema(self) -> StructType:
        """The table schema; ``received_load < load_no`` for rows released from quarantine."""
        foreign_keys = {
            dimension.column: dimension.foreign_key for dimension in self.dimensions
        }
        columns = {self.key: LONG}
        for name in self.columns:
            columns[name] = RECORD[name].dataType
            if name in foreign_keys:
                columns[foreign_keys[name]] = LONG
        return schema_of(
            **columns,
            event_date=DATE,
            batch_date=DATE,
            received_load=INT,
            create_at=TIMESTAMP,
        )


DEPOSIT_FACT = Fact("fact_deposits", "deposit_sk", "deposits")
WITHDRAWAL_FACT = Fact("fact_withdrawals", "withdrawal_sk", "withdrawals")
EVENT_FACT = Fact("fact_events", "event_sk", "events")

FACTS = (DEPOSIT_FACT, WITHDRAWAL_FACT, EVENT_FACT)
TABLES = {spec.table: spec for spec in (*DIMENSIONS, *FACTS)}
