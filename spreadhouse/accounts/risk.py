"""Fraud and compliance signals, computed without pairwise joins of a user's rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadhouse.accounts.transactions import is_deposit
from spreadhouse.functions.activity import (
    is_login,
    is_qualifying_transaction,
    login_sort_key,
)
from spreadhouse.functions.times import DAY, MINUTE, to_micros, micros_between
from spreadhouse.operators.components import connected_components
from spreadhouse.operators.joins import lookup_join
from spreadhouse.operators.series import Series
from spreadhouse.operators.temporal import asof_join, trailing_sums
from spreadhouse.schemas import TOTAL

_TIMESTAMP_COL = "event_timestamp"


def join_last_login(withdrawals: DataFrame, events: DataFrame) -> DataFrame:
    """Add the timestamp and type of the user's latest login at or before each withdrawal."""
    left_df = withdrawals.select("id", "user_id", _TIMESTAMP_COL, "interface")
    joined = asof_join(
        left_df,
        events.filter(is_login()),
        ["user_id"],
        _TIMESTAMP_COL,
        login=login_sort_key(),
    )
    return joined.select(*left_df.columns, "login.last_login_at", "login.login_name")


def find_quick_cash_outs(
    deposits: DataFrame, withdrawals: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Return withdrawals within ``lookback`` after the same user's deposit, with deposit totals."""
    columns = ["id", "user_id", _TIMESTAMP_COL, "currency", "amount"]
    deposits = deposits.filter(is_qualifying_transaction())
    with_counts = trailing_sums(
        withdrawals.filter(is_qualifying_transaction()).select(*columns),
        deposits,
        ["user_id"],
        _TIMESTAMP_COL,
        lookback,
        newest="last_deposit_at",
        recent_deposits=F.lit(1),
    )
    with_totals = trailing_sums(
        with_counts.filter(F.col("recent_deposits") > 0),
        deposits,
        ["user_id", "currency"],
        _TIMESTAMP_COL,
        lookback,
        paid_in=F.col("amount"),
    )
    deposit_total = F.coalesce("paid_in", F.lit(0).cast(TOTAL)).alias(
        "same_currency_deposited"
    )
    return with_totals.select(
        *columns, "recent_deposits", "last_deposit_at", deposit_total
    )


def build_transfer_edges(transactions: DataFrame, max_delay: timedelta) -> DataFrame:
    """Build ``(user_id, linked_to)`` edges with the same connectivity as the full transfer graph.

    A transfer is a withdrawal followed within ``max_delay`` by a deposit of the same currency and
    amount. Common amounts would produce a quadratic number of pairs, so each transaction emits at
    most one edge: to the preceding withdrawal, if the next deposit (the transaction itself, if it
    is a deposit) matches that withdrawal. All withdrawals matching a deposit are consecutive, so
    they form a path to it.
    """
    match_keys = ["currency", "amount"]
    order_cols = [_TIMESTAMP_COL, "is_deposit", "user_id"]
    deduped = (
        transactions.withColumn("is_deposit", is_deposit())
        .select(*match_keys, *order_cols)
        .distinct()
    )
    deposit_time = F.when(F.col("is_deposit"), F.col(_TIMESTAMP_COL))
    with_neighbours = Series.of(deduped, match_keys, order_cols).around(
        before={
            "sender": (
                F.max,
                F.when(~F.col("is_deposit"), F.struct(_TIMESTAMP_COL, "user_id")),
            )
        },
        after={"next_deposit_at": (F.min, deposit_time)},
    )
    delay = micros_between(
        f"sender.{_TIMESTAMP_COL}", F.coalesce(deposit_time, "next_deposit_at")
    )
    matched = with_neighbours.rows.filter(delay <= to_micros(max_delay))
    return matched.select("user_id", F.col("sender.user_id").alias("linked_to"))


def find_linked_user_groups(
    transactions: DataFrame,
    max_delay: timedelta = 10 * MINUTE,
    ignored_currencies: Sequence[str] = ("mxn", "usd"),
) -> DataFrame:
    """Find connected components of users linked directly or transitively by crypto transfers.

    ``group_id`` is the smallest user id in the component. Unlinked users are omitted.
    """
    currency = F.col("currency")
    crypto_transactions = transactions.filter(
        is_qualifying_transaction()
        & currency.isNotNull()
        & ~currency.isin(list(ignored_currencies))
    )
    edges = build_transfer_edges(crypto_transactions, max_delay)
    members = connected_components(edges, "user_id", "linked_to").toDF(
        "user_id", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    with_sizes = lookup_join(members, group_sizes, ["group_id"])
    return with_sizes.select("user_id", "group_id", "group_size")
