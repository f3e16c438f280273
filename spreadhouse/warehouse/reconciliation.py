"""Reconcile business metrics between the warehouse and its sources."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.operators.frames import union_with_label
from spreadhouse.schemas import TOTAL
from spreadhouse.warehouse import questions
from spreadhouse.warehouse.questions import Activity
from spreadhouse.warehouse.store import Warehouse


def reconcile(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    day: date,
    logins_from: date,
    min_deposits: int = 5,
) -> DataFrame:
    """Compare source and warehouse metrics by day, currency or user, flagging whether they match.

    Depositors are counted through ``day``, and logins from ``logins_from`` through ``day``. Last
    login dates are encoded as yyyyMMdd numbers. A value missing from one side is null. Nothing is
    written. Mismatches usually indicate facts that were rejected because their user arrived late.
    """
    activity_by_side = {
        "source_answer": Activity.from_sources(sources),
        "warehouse_answer": Activity.from_warehouse(warehouse),
    }
    metrics = {
        side: _compute_metrics(activity, day, logins_from, min_deposits)
        for side, activity in activity_by_side.items()
    }

    def get_metric_value(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("answer"))).alias(side)

    return (
        union_with_label(metrics, "side")
        .groupBy("question", "event_date", "currency", "user_id")
        .agg(*map(get_metric_value, activity_by_side))
        .withColumn(
            "agrees", F.col("source_answer").eqNullSafe(F.col("warehouse_answer"))
        )
    )


def _compute_metrics(
    activity: Activity, day: date, logins_from: date, min_deposits: int
) -> DataFrame:
    login_date_key = F.date_format("last_login", "yyyyMMdd")
    results = {
        "active_users": questions.active_users(activity),
        "deposit_currencies": questions.deposit_currencies(activity),
        "withdrawal_currencies": questions.withdrawal_currencies(activity),
        "deposit_total": questions.deposit_total(activity),
        "frequent_depositors": questions.frequent_depositors(
            activity, day, min_deposits
        ),
        "login_count": questions.login_count(activity, logins_from, day),
        "last_login": questions.last_login(activity).withColumn(
            "last_login", login_date_key
        ),
        "users_without_deposits": questions.users_without_deposits(activity).withColumn(
            "deposits", F.lit(0)
        ),
    }
    metrics = {
        metric_name: df.select(*df.columns[:-1], df[-1].cast(TOTAL).alias("answer"))
        for metric_name, df in results.items()
    }
    return union_with_label(metrics, "question")
