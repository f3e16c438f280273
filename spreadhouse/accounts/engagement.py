"""User engagement metrics: active users, retention, sessions and conversion funnels.

Window functions run over per-user daily, monthly or half-hourly aggregates instead of raw rows,
so partition size is bounded by the time range even for very active accounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadhouse.accounts.profiles import listings
from spreadhouse.functions.activity import (
    has_login_name,
    is_login,
    is_qualifying_transaction,
)
from spreadhouse.functions.nulls import all_not_null
from spreadhouse.functions.times import (
    HOUR,
    MINUTE,
    floor_timestamp,
    to_micros,
    micros_between,
    utc_date,
    utc_month,
)
from spreadhouse.operators.joins import lookup_join
from spreadhouse.storage import materialize


def compute_rolling_active_users(
    transactions: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact distinct user counts over the trailing ``window_days`` for each active day.

    Each user's activity is forward-filled until their next active day, so they are counted once per
    day without collecting user sets. ``new_users`` counts users active for the first time.
    """
    user_window = Window.partitionBy("user_id").orderBy("active_on")
    days_until_next = F.datediff(F.lead("active_on").over(user_window), "active_on")
    activity_intervals = (
        transactions.filter(is_qualifying_transaction())
        .select("user_id", utc_date("event_timestamp").alias("active_on"))
        .distinct()
        .select(
            "active_on",
            F.least(days_until_next, F.lit(max(window_days))).alias("days"),
            F.lag("active_on").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("active_on", "days")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("newcomers"))
    )
    age = F.col("age")
    return (
        activity_intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("active_on", age).alias("event_date"))
        .agg(
            *(
                F.sum(F.when(age < days, F.col("users"))).alias(f"active_{days}d")
                for days in window_days
            ),
            F.sum(F.when(age == 0, F.col("newcomers"))).alias("new_users"),
        )
        .filter(F.col("new_users").isNotNull())
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each user's first active month."""
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    month_offset = F.months_between("month", "cohort_month").cast("int")
    return (
        transactions.filter(is_qualifying_transaction())
        .select("user_id", utc_month("event_timestamp").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", month_offset.alias("months_later"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_month",
            "months_later",
            cohort_size.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def sessionize_events(
    events: DataFrame, session_timeout: timedelta = 30 * MINUTE
) -> DataFrame:
    """Group each user's events into sessions, splitting on gaps longer than ``session_timeout``."""
    # Pre-aggregate into timeout-sized buckets, since events in one bucket always share a session.
    time_buckets = (
        events.filter(all_not_null("user_id", "event_timestamp"))
        .groupBy("user_id", floor_timestamp("event_timestamp", session_timeout))
        .agg(
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
            F.count("*").alias("events"),
            F.count_if(has_login_name()).alias("logins"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    gap_micros = micros_between(F.lag("last_at").over(user_window), "first_at")
    return (
        time_buckets.withColumn(
            "follows_pause", gap_micros > to_micros(session_timeout)
        )
        .withColumn("visit", F.count_if("follows_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("events").alias("event_count"),
            F.sum("logins").alias("login_count"),
        )
        .drop("visit")
    )


def build_conversion_funnel(
    users: DataFrame,
    events: DataFrame,
    deposits: DataFrame,
    withdrawals: DataFrame,
    conversion_window: timedelta = 720 * HOUR,
) -> DataFrame:
    """Count users at each funnel step (login, deposit, withdrawal) by the month first listed.

    Each step uses the user's earliest event within ``conversion_window`` after the previous step.
    """
    reached_at = F.min("event_timestamp").alias("reached_at")

    def find_conversions(
        previous_step: DataFrame, transactions: DataFrame
    ) -> DataFrame:
        candidates = transactions.filter(is_qualifying_transaction()).select(
            "user_id", "event_timestamp"
        )
        elapsed_micros = micros_between("reached_at", "event_timestamp")
        conversions = lookup_join(candidates, previous_step, ["user_id"]).filter(
            elapsed_micros.between(0, to_micros(conversion_window))
        )
        return conversions.groupBy("user_id").agg(reached_at)

    steps = {
        "logged_in": materialize(
            events.filter(is_login()).groupBy("user_id").agg(reached_at)
        )
    }
    steps["deposited"] = materialize(find_conversions(steps["logged_in"], deposits))
    steps["withdrew"] = find_conversions(steps["deposited"], withdrawals)

    funnel = listings(users)
    for step, step_df in steps.items():
        funnel = funnel.join(
            step_df.withColumnRenamed("reached_at", step), "user_id", "left"
        )
    return funnel.groupBy(F.trunc("listed_on", "month").alias("listed_month")).agg(
        F.count("*").alias("listed_users"),
        *(F.count(step).alias(step) for step in steps),
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return users with at least ``min_share`` of a month's logins, with exact login counts."""
    login_counts = (
        events.filter(is_login())
        .groupBy(utc_month("event_timestamp").alias("event_month"), "user_id")
        .agg(F.count("*").alias("logins"))
    )
    monthly_totals = login_counts.groupBy("event_month").agg(
        F.sum("logins").alias("month_logins")
    )
    # At most 1 / min_share users can qualify, so a rank limit lets each task prune locally.
    rank_window = Window.partitionBy("event_month").orderBy(F.desc("logins"))
    candidates = login_counts.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= int(1 / min_share) + 1)
    return (
        candidates.join(monthly_totals, "event_month")
        .filter(F.col("logins") / F.col("month_logins") >= min_share)
        .select("event_month", "user_id", "month_logins", "logins")
    )
