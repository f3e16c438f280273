"""Derive quotes (best bid, best ask and percentage spread) from order-book snapshots.

All transformations are row-wise and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.functions.nulls import all_not_null
from spreadhouse.functions.prices import best_ask, best_bid, spread_percent
from spreadhouse.operators.frames import with_columns_evaluated_once
from spreadhouse.sources.responses import OK, decode_responses

TIMESTAMP_COL = "orderbook_timestamp"
# Sort keys for a book's snapshots: by exchange event time and by arrival time.
TIME_ORDER = (TIMESTAMP_COL, "sequence_no", "snapshot_id")
ARRIVAL_ORDER = ("received_at", "snapshot_id")


def price_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``bid``, ``ask`` and ``spread`` to every snapshot, with nulls where a side has no price.

    Renames ``updated_at`` to ``orderbook_timestamp``.
    """
    priced = with_columns_evaluated_once(
        snapshots, bid=best_bid(F.col("bids")), ask=best_ask(F.col("asks"))
    )
    spread = spread_percent(F.col("bid"), F.col("ask"))
    return priced.withColumnRenamed("updated_at", TIMESTAMP_COL).withColumn(
        "spread", spread
    )


def is_quote() -> Column:
    """Check whether a priced snapshot is a valid quote: it has a timestamp, a bid and a nonzero ask."""
    return all_not_null(TIMESTAMP_COL, "spread")


def to_quotes(snapshots: DataFrame) -> DataFrame:
    """Price snapshots and return the valid quotes, without deduplicating them."""
    return price_snapshots(snapshots).filter(is_quote())


def price_responses(responses: DataFrame) -> DataFrame:
    """Decode and price every response, adding a rejection ``reason`` that is null for valid quotes."""
    reason = (
        F.when(F.col("outcome") != OK, F.col("outcome"))
        .when(F.col("bid").isNull(), "no_bid")
        .when(F.col("ask").isNull(), "no_ask")
        .when(F.col("ask") == 0, "zero_ask")
    )
    priced = price_snapshots(decode_responses(responses, amounts=False))
    return priced.withColumn("reason", reason).drop("outcome", "bids", "asks")


def response_quotes(responses: DataFrame) -> DataFrame:
    """Extract valid quotes from raw responses."""
    return price_responses(responses).filter(F.col("reason").isNull())
