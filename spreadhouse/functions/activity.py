"""Business rules for logins, completed transactions and active users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spreadhouse.functions.nulls import all_not_null

# Source system values for settled transactions and successful logins.
STATUS_COMPLETE = "complete"
LOGIN_EVENTS = ("login", "login_api")


def is_complete() -> Column:
    """Return whether the transaction is complete, regardless of amount."""
    return F.col("tx_status") == STATUS_COMPLETE


def is_qualifying_transaction() -> Column:
    """Return whether the transaction qualifies its user as active.

    It must be complete, with a positive amount and a non-null user id and timestamp.
    """
    return (
        is_complete()
        & (F.col("amount") > 0)
        & all_not_null("user_id", "event_timestamp")
    )


def has_login_name() -> Column:
    """Return whether ``event_name`` is a login event, without validating other columns."""
    return F.col("event_name").isin(*LOGIN_EVENTS)


def is_login() -> Column:
    """Return whether the event is a login with a non-null user id and timestamp."""
    return has_login_name() & all_not_null("user_id", "event_timestamp")


def login_sort_key(
    timestamp_col: str = "event_timestamp", name_col: str = "event_name"
) -> Column:
    """Build a struct that sorts logins by time, with ``login`` after ``login_api`` on ties."""
    return F.struct(
        F.col(timestamp_col).alias("last_login_at"),
        (F.col(name_col) == "login").alias("interactive"),
        F.col(name_col).alias("login_name"),
    )
