"""Unified view of deposits and withdrawals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.functions.numbers import negate
from spreadhouse.operators.frames import union_with_label


def union_transactions(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Union batch or streaming deposits and withdrawals, recording the source in ``entity``.

    ``interface`` is null for deposits.
    """
    return union_with_label(
        {"deposits": deposits, "withdrawals": withdrawals}, "entity"
    )


def is_deposit() -> Column:
    """Return whether the transaction is a deposit."""
    return F.col("entity") == "deposits"


def signed_amount() -> Column:
    """Return the amount as a change in the exchange's holdings, negated for withdrawals."""
    return F.when(is_deposit(), F.col("amount")).otherwise(negate(F.col("amount")))
