"""Exchange rates derived from quotes: cross rates, conversion routes and deposit valuation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.functions.activity import is_complete
from spreadhouse.functions.nulls import all_not_null
from spreadhouse.functions.times import SECOND, to_micros, micros_between, utc_date
from spreadhouse.market.quotes import TIMESTAMP_COL, TIME_ORDER
from spreadhouse.operators.frames import union_all
from spreadhouse.operators.temporal import asof_join
from spreadhouse.storage import materialize


def _join_quote_as_of(
    df: DataFrame, quotes: DataFrame, book: Column, time_col: str, output_col: str
) -> DataFrame:
    """Add the latest quote for ``book`` at or before ``time_col`` as the struct ``output_col``."""
    return asof_join(
        df.withColumns({"_book": book, "_time": F.col(time_col)}),
        quotes.withColumns({"_book": F.col("book"), "_time": F.col(TIMESTAMP_COL)}),
        ["_book"],
        "_time",
        **{output_col: F.struct(*TIME_ORDER, "bid", "ask")},
    ).drop("_book", "_time")


def compute_cross_rate_gaps(
    quotes: DataFrame,
    currency: str = "mxn",
    via: str = "usd",
    max_age: timedelta = 10 * SECOND,
) -> DataFrame:
    """Compare each quote in ``currency`` with the implied cross rate through ``via``.

    Both legs must have a quote no older than ``max_age``. ``has_gap`` is true when the direct and
    implied bid-ask ranges do not overlap, indicating an arbitrage opportunity.
    """
    book = F.col("book")
    is_direct = book.endswith(f"_{currency}")
    is_coin_leg = book.endswith(f"_{via}")
    bridge_book = f"{via}_{currency}"
    quotes = materialize(
        quotes.filter(is_direct | is_coin_leg).select("book", *TIME_ORDER, "bid", "ask")
    )
    coin_book = F.concat(F.left(book, F.length(book) - len(currency)), F.lit(via))
    legs = {
        "coin_leg": (coin_book, is_coin_leg),
        "bridge_leg": (F.lit(bridge_book), book == bridge_book),
    }
    direct_cols = ["snapshot_id", "book", TIMESTAMP_COL, "bid", "ask"]
    df = quotes.filter(is_direct).select(*direct_cols)
    for leg, (leg_book, is_leg) in legs.items():
        df = _join_quote_as_of(df, quotes.filter(is_leg), leg_book, TIMESTAMP_COL, leg)
        df = df.filter(
            micros_between(f"{leg}.{TIMESTAMP_COL}", TIMESTAMP_COL)
            <= to_micros(max_age)
        )

    implied_bid = F.col("coin_leg.bid") * F.col("bridge_leg.bid")
    implied_ask = F.col("coin_leg.ask") * F.col("bridge_leg.ask")
    return df.select(
        *direct_cols,
        implied_bid.alias("implied_bid"),
        implied_ask.alias("implied_ask"),
        ((F.col("bid") > implied_ask) | (F.col("ask") < implied_bid)).alias("has_gap"),
    )


def compute_deposit_valuation(
    deposits: DataFrame, quotes: DataFrame, currency: str = "mxn"
) -> DataFrame:
    """Value each completed deposit in ``currency`` using the latest bid as of its timestamp.

    There is no limit on quote age. Deposits already in that currency have a rate of 1. Other
    deposits with no prior quote get a null value.
    """
    deposit_cols = ["id", "event_timestamp", "user_id", "currency", "amount"]
    deposits = deposits.filter(
        is_complete() & all_not_null("event_timestamp", "currency", "amount")
    )
    is_domestic = F.col("currency") == currency
    foreign_df = _join_quote_as_of(
        deposits.filter(~is_domestic).select(*deposit_cols),
        quotes.filter(F.col("book").endswith(f"_{currency}")),
        F.concat("currency", F.lit(f"_{currency}")),
        "event_timestamp",
        "quote",
    ).select(
        *deposit_cols,
        F.col("quote.bid").alias("rate"),
        F.col(f"quote.{TIMESTAMP_COL}").alias("quoted_at"),
    )
    domestic_df = deposits.filter(is_domestic).select(
        *deposit_cols, F.lit(1.0).alias("rate")
    )
    value = F.col("amount").cast("double") * F.col("rate")
    return union_all([foreign_df, domestic_df]).withColumn(f"value_{currency}", value)


def compute_daily_conversion_rates(quotes: DataFrame) -> DataFrame:
    """Return each book's daily closing ``rate`` from ``source`` to ``target`` in both directions."""
    daily_close_df = (
        quotes.filter(F.col("book").rlike(r"\A[^_]+_[^_]+\z"))
        .groupBy(utc_date(TIMESTAMP_COL).alias("quote_date"), "book")
        .agg(F.max(F.struct(*TIME_ORDER, "bid", "ask")).alias("close"))
    )
    bid, ask = F.col("close.bid"), F.col("close.ask")
    base = F.substring_index("book", "_", 1)
    counter = F.substring_index("book", "_", -1)
    sell = F.struct(base.alias("source"), counter.alias("target"), bid.alias("rate"))
    buy = F.struct(
        counter.alias("source"), base.alias("target"), (1 / ask).alias("rate")
    )
    return daily_close_df.filter((bid > 0) & (ask > 0)).select(
        "quote_date", F.inline(F.array(sell, buy))
    )


def find_best_conversion_routes(
    quotes: DataFrame, currency: str = "mxn", max_steps: int = 4
) -> DataFrame:
    """Find each other currency's best daily rate into ``currency`` within ``max_steps`` conversions.

    Routes are acyclic. A breadth-first search expands backwards from the target over daily closing
    rates, keeping only the best route per source currency and set of visited currencies.
    """
    rates_df = materialize(
        compute_daily_conversion_rates(quotes).filter(
            F.col("source") != F.col("target")
        )
    )
    frontier_df = rates_df.filter(F.col("target") == currency).select(
        "quote_date",
        F.col("source").alias("currency"),
        F.array("source", "target").alias("visited"),
        F.col("rate").alias("best_rate"),
    )
    route_dfs = [frontier_df]
    for _ in range(max_steps - 1):
        frontier_df = (
            frontier_df.withColumnRenamed("currency", "target")
            .join(rates_df, ["quote_date", "target"])
            .filter(~F.array_contains("visited", F.col("source")))
            .groupBy(
                "quote_date",
                F.col("source").alias("currency"),
                F.sort_array(F.array_append("visited", F.col("source"))).alias(
                    "visited"
                ),
            )
            .agg(F.max(F.col("rate") * F.col("best_rate")).alias("best_rate"))
        )
        route_dfs.append(frontier_df)
    return (
        union_all(route_dfs)
        .groupBy("quote_date", "currency")
        .agg(
            F.max("best_rate").alias("best_rate"),
            F.min(F.array_size("visited") - 1).alias("fewest_steps"),
        )
    )
