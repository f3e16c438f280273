"""Queries on user activity, cash flows and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadhouse.accounts import audiences, engagement, flows, profiles, risk
from spreadhouse.plans.inputs import read_transactions
from spreadhouse.sources.tables import read_sources, read_table
from spreadhouse.storage import scratch_folder


def user_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per user in the users table."""
    sources = read_sources(spark, data_dir, "users", "events")
    return profiles.build_user_master(
        transactions=read_transactions(spark, data_dir), **sources
    )


def daily_currency_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inflow, outflow and running net position per currency."""
    return flows.compute_daily_currency_flows(read_transactions(spark, data_dir))


def user_net_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative net funding per user and currency."""
    return flows.compute_user_net_funding(read_transactions(spark, data_dir))


def transaction_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of dashboard metrics over month, currency, status and interface."""
    return flows.build_transaction_cube(read_transactions(spark, data_dir))


def top_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten largest depositors per currency and month."""
    return flows.find_top_depositors(read_table(spark, data_dir, "deposits"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active user counts and new user counts for each day."""
    return engagement.compute_rolling_active_users(read_transactions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by month of first transaction."""
    return engagement.compute_cohort_retention(read_transactions(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user events, ending a session after more than 30 minutes of inactivity."""
    return engagement.sessionize_events(read_table(spark, data_dir, "user_events"))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each month's new users go on to log in, deposit and withdraw."""
    return engagement.build_conversion_funnel(**read_sources(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who account for at least 1% of a month's logins."""
    heavy_hitters = engagement.find_heavy_hitters(
        read_table(spark, data_dir, "user_events")
    )
    return heavy_hitters.withColumnRenamed("logins", "estimated_logins")


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per day, week and month from stored daily sketches."""
    sketches = audiences.ActiveUserSketches(spark, scratch_folder(spark, "sketches"))
    sketches.add(read_transactions(spark, data_dir))
    return sketches.active_users()


def approx_currency_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap for each pair of currencies."""
    return audiences.estimate_currency_overlap(read_transactions(spark, data_dir))


def withdrawal_last_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each withdrawal to the user's latest login at or before it."""
    return risk.join_last_login(
        **read_sources(spark, data_dir, "withdrawals", "events")
    )


def quick_cash_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals made within 24 hours after a deposit by the same user."""
    return risk.find_quick_cash_outs(
        **read_sources(spark, data_dir, "deposits", "withdrawals")
    )


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by matching crypto withdrawals and deposits."""
    return risk.find_linked_user_groups(read_transactions(spark, data_dir))
