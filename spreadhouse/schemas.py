"""Explicit schemas for every dataset the library reads. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
AMOUNT = DecimalType(36, 18)
TOTAL = DecimalType(38, 18)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column name to data type, for composing other schemas."""
    return {field.name: field.dataType for field in schema}


# Superset of the columns across all account activity record types.
RECORD = schema_of(
    id=LONG,
    event_timestamp=TIMESTAMP,
    user_id=TEXT,
    amount=AMOUNT,
    interface=TEXT,
    currency=TEXT,
    tx_status=TEXT,
    event_name=TEXT,
)

# Columns provided by the source system for each entity.
ENTITY_COLUMNS = {
    "users": ("user_id",),
    "deposits": ("id", "event_timestamp", "user_id", "amount", "currency", "tx_status"),
    "withdrawals": (
        "id",
        "event_timestamp",
        "user_id",
        "amount",
        "interface",
        "currency",
        "tx_status",
    ),
    "events": ("id", "event_timestamp", "user_id", "event_name"),
}


def record_schema(entity: str) -> StructType:
    """Return the record schema for an entity."""
    return StructType([RECORD[name] for name in ENTITY_COLUMNS[entity]])


def source_schema(entity: str) -> StructType:
    """Return an entity's record schema plus ``batch_date``, the date of the row's daily batch."""
    return record_schema(entity).add("batch_date", DATE)


INSURED_ACTIVITY = schema_of(entity=TEXT, **columns_of(RECORD), batch_date=DATE)

TAKEOVER_CLAIM = schema_of(
    claim_id=LONG, user_id=TEXT, claimed_date=DATE, filed_at=TIMESTAMP, verdict=TEXT
)

BOOK_SIDE = ArrayType(schema_of(price=TEXT, amount=TEXT))
BOOK_SIDE_PRICES = ArrayType(schema_of(price=TEXT))

BOOK_SNAPSHOT = schema_of(
    snapshot_id=LONG,
    book=TEXT,
    received_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    sequence_no=LONG,
    bids=BOOK_SIDE,
    asks=BOOK_SIDE,
)

BOOK_RESPONSE = schema_of(
    response_id=LONG,
    book=TEXT,
    received_at=TIMESTAMP,
    http_status=INT,
    response_body=TEXT,
)

# The payload also contains "bids" and "asks", each a BOOK_SIDE. Numbers are declared as strings
# because the exchange sends them both quoted and unquoted.
RESPONSE_BODY = schema_of(payload=schema_of(updated_at=TEXT, sequence=TEXT))

SPREAD_ROW = schema_of(
    orderbook_timestamp=TIMESTAMP, book=TEXT, bid=DOUBLE, ask=DOUBLE, spread=DOUBLE
)

FILE_LINE = schema_of(file_path=TEXT, line_no=LONG, line_text=TEXT)

EXPORT_LINE = schema_of(file_path=TEXT, line_no=LONG, entity=TEXT, line_text=TEXT)
