"""Track the latest version of each deposit and withdrawal for sources that resend updated rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse.operators.frames import union_all, union_with_label
from spreadhouse.schemas import DATE, TEXT, columns_of, schema_of, source_schema
from spreadhouse.sinks.load_table import LoadTable
from spreadhouse.storage import empty_dataframe

_KEY_COLUMNS = ["entity", "id"]
_TRANSACTION_SCHEMA = schema_of(entity=TEXT, **columns_of(source_schema("withdrawals")))
_CURRENT_SCHEMA = schema_of(**columns_of(_TRANSACTION_SCHEMA), first_batch_date=DATE)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each transaction's latest version, using a total ordering independent of load order."""
    version_order = F.struct(
        "batch_date",
        (~F.col("tx_status").eqNullSafe("pending")).alias("is_settled"),
        "event_timestamp",
        "tx_status",
        "amount",
        "user_id",
        "currency",
        "interface",
    )
    latest_df = versions.groupBy(*_KEY_COLUMNS).agg(
        F.max(version_order).alias("winner"),
        F.min("first_batch_date").alias("first_batch_date"),
        F.max("load_no").alias("load_no"),
    )
    return latest_df.select(*_KEY_COLUMNS, "first_batch_date", "load_no", "winner.*")


@dataclass(frozen=True)
class CurrentTransactions:
    """A merge-on-read table under ``root`` with one row per entity and id.

    The latest batch takes precedence, and within a batch any other status supersedes ``pending``.
    A load writes only its own transactions without reading existing ones; superseded versions are
    dropped on read and in later merges.
    """

    spark: SparkSession
    root: str

    @property
    def versions(self) -> LoadTable:
        """The table holding the latest version of each transaction within each load."""
        return LoadTable(
            self.spark,
            f"{self.root}/transactions",
            _CURRENT_SCHEMA,
            fold=_get_latest_versions,
        )

    @property
    def without_id(self) -> LoadTable:
        """The table of source rows that cannot be merged because their id is null."""
        return LoadTable(self.spark, f"{self.root}/without_id", _TRANSACTION_SCHEMA)

    def merge(self, transactions: Mapping[str, DataFrame], load_no: int) -> None:
        """Merge one load of deposits, withdrawals or both, keyed by entity."""
        incoming_df = union_with_label(transactions, "entity")
        incoming_df = union_all(
            [empty_dataframe(self.spark, _TRANSACTION_SCHEMA), incoming_df]
        )
        has_id = F.col("id").isNotNull()
        self.without_id.append(incoming_df.filter(~has_id), load_no)

        load_metadata = {
            "first_batch_date": F.col("batch_date"),
            "load_no": F.lit(load_no),
        }
        latest_df = _get_latest_versions(
            incoming_df.filter(has_id).withColumns(load_metadata)
        )
        self.versions.append(latest_df, load_no)

    def read(self) -> DataFrame:
        """Return the current version of each transaction with its first batch date.

        Filters on entity or id are pushed down to the scan.
        """
        return self.versions.current()
