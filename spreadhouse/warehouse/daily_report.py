"""A materialized report with one row per day, updated incrementally for late-arriving data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse.functions.activity import is_complete
from spreadhouse.functions.numbers import total
from spreadhouse.schemas import DATE, INT, LONG, TEXT, TOTAL, schema_of
from spreadhouse.sinks.load_table import LoadTable, collect_event_dates
from spreadhouse.sinks.merge_table import MergeTable
from spreadhouse.warehouse.questions import Activity

_COUNT_COLUMNS = ("active_users", "currencies_deposited", "currencies_withdrawn")
_MEMBERS_SCHEMA = schema_of(event_date=DATE, counted_in=TEXT, member=TEXT, amount=TOTAL)
_REPORT_SCHEMA = schema_of(
    event_date=DATE,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    mxn_deposited=TOTAL,
    year=INT,
)


def _members(transactions_df: DataFrame) -> DataFrame:
    """Aggregate transactions into the distinct users and currencies for each daily metric."""
    is_deposit = F.col("entity") == "deposits"
    member_columns = [
        F.when(F.col("amount") > 0, F.col("user_id")).alias("active_users"),
        F.when(is_deposit, F.col("currency")).alias("currencies_deposited"),
        F.when(~is_deposit, F.col("currency")).alias("currencies_withdrawn"),
    ]
    return (
        transactions_df.unpivot(
            ["event_date", "amount"], member_columns, "counted_in", "member"
        )
        .filter(F.col("member").isNotNull())
        .groupBy("event_date", "counted_in", "member")
        .agg(F.sum("amount").alias("amount"))
    )


@dataclass(frozen=True)
class DailyReport:
    """Daily active users, currency counts and MXN deposit totals, stored under ``root``.

    Distinct counts are not additive, so each load's distinct members are stored alongside the
    report and used to recompute the dates affected by a load.
    """

    spark: SparkSession
    root: str

    @property
    def _report(self) -> MergeTable:
        path = f"{self.root}/report"
        return MergeTable(
            self.spark, path, _REPORT_SCHEMA, key=("event_date",), partition="year"
        )

    def update(self, batch: Activity, load_no: int) -> None:
        """Update the report with one load's completed transactions. Idempotent per load."""
        members_table = LoadTable(self.spark, f"{self.root}/members", _MEMBERS_SCHEMA)
        completed_df = batch.of_listed_users(batch.transactions().filter(is_complete()))
        members_table.append(_members(completed_df), load_no)

        def is_metric(name: str) -> Column:
            return F.col("counted_in") == name

        is_mxn_deposit = is_metric("currencies_deposited") & (F.col("member") == "mxn")
        updates_df = (
            members_table.read(
                days=collect_event_dates(members_table.read(loads=[load_no]))
            )
            .groupBy("event_date", "counted_in", "member")
            .agg(F.sum("amount").alias("amount"))
            .groupBy("event_date", F.year("event_date").alias("year"))
            .agg(
                *(F.count_if(is_metric(name)).alias(name) for name in _COUNT_COLUMNS),
                total(F.when(is_mxn_deposit, F.col("amount"))).alias("mxn_deposited"),
            )
        )
        self._report.upsert(updates_df)

    def read(self) -> DataFrame:
        """Return the current report."""
        return self._report.read().drop("year")
