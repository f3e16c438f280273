"""User profiles with one row per user in the users table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadhouse.accounts.transactions import is_deposit
from spreadhouse.functions.activity import has_login_name, is_complete, is_login
from spreadhouse.functions.nulls import all_not_null


def listings(users: DataFrame) -> DataFrame:
    """Return distinct users with their earliest batch date as ``listed_on``."""
    valid_users = users.filter(all_not_null("user_id"))
    return valid_users.groupBy("user_id").agg(F.min("batch_date").alias("listed_on"))


def count_user_activity(
    users: DataFrame, transactions: DataFrame, events: DataFrame
) -> DataFrame:
    """Count logins, completed deposits and completed withdrawals for each user in ``users``."""
    login_counts = (
        events.filter(has_login_name())
        .groupBy("user_id")
        .agg(F.count("*").alias("login_count"))
    )
    tx_counts = (
        transactions.filter(is_complete())
        .groupBy("user_id")
        .agg(
            F.count_if(is_deposit()).alias("deposit_count"),
            F.count_if(~is_deposit()).alias("withdrawal_count"),
        )
    )
    user_ids = listings(users).select("user_id")
    return (
        user_ids.join(login_counts, "user_id", "left")
        .join(tx_counts, "user_id", "left")
        .fillna(0)
    )


def build_user_master(
    users: DataFrame, transactions: DataFrame, events: DataFrame
) -> DataFrame:
    """Build the user master: counts, first and last timestamps, and most used withdrawal interface.

    Incomplete transactions and rows with a null timestamp are excluded.
    """
    completed = transactions.filter(
        is_complete() & all_not_null("user_id", "event_timestamp")
    )
    event_time = F.col("event_timestamp")
    tx_stats = completed.groupBy("user_id").agg(
        F.count_if(is_deposit()).alias("deposit_count"),
        F.count_if(~is_deposit()).alias("withdrawal_count"),
        F.count_distinct("currency").alias("currency_count"),
        F.min(F.when(is_deposit(), event_time)).alias("first_deposit_at"),
        F.max(event_time).alias("last_transaction_at"),
    )
    most_used_interface = F.min_by("interface", F.struct(-F.col("count"), "interface"))
    main_interfaces = (
        completed.filter(all_not_null("interface"))
        .groupBy("user_id", "interface")
        .count()
        .groupBy("user_id")
        .agg(most_used_interface.alias("main_interface"))
    )
    login_stats = (
        events.filter(is_login())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("login_count"), F.max(event_time).alias("last_login_at")
        )
    )
    master = listings(users)
    for stats_df in (tx_stats, main_interfaces, login_stats):
        master = master.join(stats_df, "user_id", "left")
    count_cols = ["deposit_count", "withdrawal_count", "login_count", "currency_count"]
    timestamp_cols = ["first_deposit_at", "last_transaction_at", "last_login_at"]
    columns = ["user_id", "listed_on", *count_cols, *timestamp_cols, "main_interface"]
    return master.fillna(0, count_cols).select(*columns)
