"""Business metric queries for the star schema.

Each query takes an :class:`Activity`, so it can run on the stored warehouse or directly on the
sources without loading them. Omitting a day, user or currency computes the metric for all values in
one pass. Days are based on the event time in UTC.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.functions.activity import (
    has_login_name,
    is_complete,
    is_qualifying_transaction,
)
from spreadhouse.functions.times import DAY, start_of_day
from spreadhouse.operators.frames import union_with_label
from spreadhouse.operators.joins import lookup_join
from spreadhouse.schemas import TOTAL
from spreadhouse.warehouse.constraints import conform, is_well_formed, listed_users
from spreadhouse.warehouse.model import FACTS, TRANSACTIONS, USERS
from spreadhouse.warehouse.store import Warehouse


@dataclass(frozen=True)
class Activity:
    """Known users and facts by entity. Facts may reference unknown users unless ``is_loaded``."""

    users: DataFrame
    facts: Mapping[str, DataFrame]
    is_loaded: bool

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Activity:
        """Read the stored tables. Facts include natural keys, so no dimension joins are needed."""
        facts = {fact.entity: warehouse.read(fact) for fact in FACTS}
        return cls(warehouse.read(USERS).select("user_id"), facts, is_loaded=True)

    @classmethod
    def from_sources(cls, sources: Mapping[str, DataFrame]) -> Activity:
        """Build an instance from the source rows that a load would accept."""
        facts = {
            entity: conform(entity, df.filter(is_well_formed(entity)))
            for entity, df in sources.items()
            if entity != "users"
        }
        return cls(listed_users(sources["users"]), facts, is_loaded=False)

    def between(self, entity: str, first: date | None, last: date | None) -> DataFrame:
        """Return an entity's facts in an inclusive date range; ``None`` leaves a bound open."""
        df = self.facts[entity]
        if first is not None:
            df = df.filter(F.col("event_timestamp") >= start_of_day(first))
        if last is not None:
            df = df.filter(F.col("event_timestamp") < start_of_day(last + DAY))
        if self.is_loaded and first is not None:
            df = df.filter(F.col("event_month") >= first.replace(day=1))
            df = df.filter(F.col("event_date") >= first)
        if self.is_loaded and last is not None:
            df = df.filter(
                (F.col("event_month") <= last) & (F.col("event_date") <= last)
            )
        return df

    def transactions(
        self, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Return the union of deposits and withdrawals, labeled by ``entity``."""
        transactions_by_entity = {
            entity: self.between(entity, first, last) for entity in TRANSACTIONS
        }
        return union_with_label(transactions_by_entity, "entity")

    def of_listed_users(self, df: DataFrame, *, reduced: bool = False) -> DataFrame:
        """Keep only rows that belong to known users. Apply this after other filters.

        Set ``reduced`` to skip skew detection when there is one row per user or per user and day.
        """
        if self.is_loaded:
            return df
        if reduced:
            return df.join(self.users, "user_id", "left_semi")
        return lookup_join(df, self.users, ["user_id"], "left_semi")


def _aggregate_metric(df: DataFrame, metric: Column, **filters: object) -> DataFrame:
    """Aggregate ``metric``, grouping by the ``filters`` set to ``None`` and filtering on the rest.

    If every filter has a value, the result has exactly one row, even if no input rows match.
    """
    active_filters = {
        name: F.lit(value) for name, value in filters.items() if value is not None
    }
    for name, value in active_filters.items():
        df = df.filter(F.col(name) == value)
    aggregated_df = df.groupBy(
        *(name for name in filters if name not in active_filters)
    ).agg(metric)
    return aggregated_df.withColumns(active_filters).select(
        *filters, aggregated_df.columns[-1]
    )


def qualifying_transactions(activity: Activity, day: date) -> DataFrame:
    """Return completed, positive transactions through ``day``, with an ``on_day`` flag."""
    return activity.of_listed_users(
        activity.transactions(last=day).filter(is_qualifying_transaction())
    ).select(
        "entity",
        "id",
        "event_timestamp",
        "user_id",
        "amount",
        "currency",
        (F.col("event_date") == day).alias("on_day"),
    )


def active_users(activity: Activity, day: date | None = None) -> DataFrame:
    """Count the users who completed a deposit or withdrawal with a positive amount."""
    qualifying_df = activity.transactions(day, day).filter(is_qualifying_transaction())
    user_days_df = qualifying_df.select("user_id", "event_date").distinct()
    known_users_df = activity.of_listed_users(user_days_df, reduced=True)
    return _aggregate_metric(
        known_users_df, F.count("*").alias("active_users"), event_date=day
    )


def active_user_pairs(activity: Activity, day: date) -> DataFrame:
    """Count same-user pairs of a qualifying deposit and withdrawal with at least one on ``day``.

    This legacy metric is retained for comparison with past reports. It is computed from four counts
    per user, as all pairs minus those with neither transaction on ``day``.
    """
    is_deposit = F.col("entity") == "deposits"
    is_other_day = F.col("event_date") != day
    all_pairs = F.count_if(is_deposit) * F.count_if(~is_deposit)
    other_day_pairs = F.count_if(is_deposit & is_other_day) * F.count_if(
        ~is_deposit & is_other_day
    )
    per_user_df = (
        activity.transactions()
        .filter(is_qualifying_transaction())
        .groupBy("user_id")
        .agg((all_pairs - other_day_pairs).alias("pairs"))
        .filter(F.col("pairs") > 0)
    )
    return activity.of_listed_users(per_user_df, reduced=True).agg(
        F.lit(day).alias("event_date"),
        F.coalesce(F.sum("pairs"), F.lit(0)).alias("pairs"),
    )


def users_without_deposits(
    activity: Activity, *, only_complete: bool = False
) -> DataFrame:
    """Return users with no deposits, or with no completed deposits if ``only_complete`` is set."""
    deposits_df = activity.facts["deposits"]
    if only_complete:
        deposits_df = deposits_df.filter(is_complete())
    return activity.users.join(
        deposits_df.select("user_id").distinct(), "user_id", "left_anti"
    )


def frequent_depositors(
    activity: Activity, day: date, min_deposits: int = 5
) -> DataFrame:
    """Return users with at least ``min_deposits`` completed, positive deposits through ``day``.

    Results are sorted by deposit count in ascending order.
    """
    depositors_df = (
        activity.between("deposits", None, day)
        .filter(is_qualifying_transaction())
        .groupBy("user_id")
        .agg(F.count("*").alias("historical_deposits"))
        .filter(F.col("historical_deposits") >= min_deposits)
    )
    known_users_df = activity.of_listed_users(depositors_df, reduced=True)
    return known_users_df.orderBy("historical_deposits", "user_id")


def _aggregate_logins_per_user(
    activity: Activity, events_df: DataFrame, user_id: str | None, metric: Column
) -> DataFrame:
    if user_id is not None:
        events_df = events_df.filter(F.col("user_id") == user_id)
    per_user_df = events_df.filter(has_login_name()).groupBy("user_id").agg(metric)
    return activity.of_listed_users(per_user_df, reduced=True)


def last_login(activity: Activity, user_id: str | None = None) -> DataFrame:
    """Return each user's latest login date, omitting users who never logged in."""
    latest_date = F.max("event_date").alias("last_login")
    return _aggregate_logins_per_user(
        activity, activity.facts["events"], user_id, latest_date
    )


def login_count(
    activity: Activity, first: date, last: date, user_id: str | None = None
) -> DataFrame:
    """Count each user's logins from ``first`` to ``last`` inclusive, omitting users with none."""
    events_df = activity.between("events", first, last)
    return _aggregate_logins_per_user(
        activity, events_df, user_id, F.count("*").alias("login_count")
    )


def _count_distinct_currencies(
    activity: Activity, entity: str, day: date | None, metric_name: str
) -> DataFrame:
    completed_df = activity.of_listed_users(
        activity.between(entity, day, day).filter(is_complete())
    )
    return _aggregate_metric(
        completed_df, F.count_distinct("currency").alias(metric_name), event_date=day
    )


def deposit_currencies(activity: Activity, day: date | None = None) -> DataFrame:
    """Count the distinct currencies in completed deposits, regardless of amount."""
    return _count_distinct_currencies(
        activity, "deposits", day, "total_unique_currencies_deposited"
    )


def withdrawal_currencies(activity: Activity, day: date | None = None) -> DataFrame:
    """Count the distinct currencies in completed withdrawals, regardless of amount."""
    return _count_distinct_currencies(
        activity, "withdrawals", day, "total_unique_currencies_withdrew"
    )


def deposit_total(
    activity: Activity, currency: str | None = None, day: date | None = None
) -> DataFrame:
    """Return the exact sum of completed deposits, or null if a given currency and day have none."""
    completed_df = activity.of_listed_users(
        activity.between("deposits", day, day).filter(is_complete())
    )
    total_amount = F.sum("amount").alias("total_amount_deposited")
    return _aggregate_metric(
        completed_df, total_amount, currency=currency, event_date=day
    )


def day_digest(activity: Activity, day: date, currency: str = "mxn") -> DataFrame:
    """Return a daily summary with one (``question``, ``answer``) row per metric."""
    count = F.count("*")
    results = {
        "active_users": active_users(activity, day),
        "active_user_pairs": active_user_pairs(activity, day),
        "users_without_deposits": users_without_deposits(activity).agg(count),
        "frequent_depositors": frequent_depositors(activity, day).agg(count),
        "users_last_seen": last_login(activity)
        .filter(F.col("last_login") == day)
        .agg(count),
        "logins": login_count(activity, day, day).agg(
            F.coalesce(F.sum("login_count"), F.lit(0))
        ),
        "deposit_currencies": deposit_currencies(activity, day),
        "withdrawal_currencies": withdrawal_currencies(activity, day),
        f"{currency}_deposited": deposit_total(activity, currency, day),
    }
    metrics = {
        metric_name: df.select(df[-1].cast(TOTAL).alias("answer"))
        for metric_name, df in results.items()
    }
    return union_with_label(metrics, "question")
