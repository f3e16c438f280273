"""Best bid, best ask and spread expressions for order books."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spreadhouse.functions.numbers import parse_doubles


def parse_levels(side: Column) -> Column:
    """Parse each level's ``price`` and ``amount``, preserving order; invalid values become null."""
    levels = F.arrays_zip(parse_doubles(side["price"]), parse_doubles(side["amount"]))
    return levels.cast("array<struct<price:double,amount:double>>")


def best_bid(bids: Column) -> Column:
    """Return the highest parseable bid price, or null if there is none."""
    return F.array_max(parse_doubles(bids["price"]))


def best_ask(asks: Column) -> Column:
    """Return the lowest parseable ask price, or null if there is none."""
    return F.array_min(parse_doubles(asks["price"]))


def spread_percent(bid: Column, ask: Column) -> Column:
    """Return the bid-ask spread as a percentage of the ask, or null if the ask is 0.

    The result is unrounded, and negative for a crossed book.
    """
    return F.try_divide((ask - bid) * 100, ask)
