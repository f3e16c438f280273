"""Order-book price-level transformations. Snapshots are processed independently, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.functions.prices import parse_levels
from spreadhouse.market.quotes import TIMESTAMP_COL
from spreadhouse.operators.frames import with_columns_evaluated_once

_SIDE_COLS = {"bid": "bids", "ask": "asks"}


def _explode_sides(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot into two rows, each with a ``side`` and its parsed ``levels``."""
    sides = (
        F.struct(F.lit(side).alias("side"), F.col(column).alias("sent"))
        for side, column in _SIDE_COLS.items()
    )
    exploded = snapshots.select(
        "snapshot_id", "book", "updated_at", F.inline(F.array(*sides))
    )
    return with_columns_evaluated_once(exploded, levels=parse_levels(F.col("sent")))


def explode_book_levels(snapshots: DataFrame) -> DataFrame:
    """Return one row per level, numbered in source order, with per-side price and amount columns."""
    levels = _explode_sides(snapshots).select(
        "*", F.posexplode("levels").alias("index", "level")
    )
    level_no = (F.col("index") + 1).alias("level_no")
    value_cols = (
        F.when(F.col("side") == side, F.col(f"level.{field}")).alias(f"{side}_{field}")
        for side in _SIDE_COLS
        for field in ("price", "amount")
    )
    return levels.select(
        "snapshot_id",
        "book",
        F.col("updated_at").alias(TIMESTAMP_COL),
        "side",
        level_no,
        *value_cols,
    )


def sort_book_levels(snapshots: DataFrame) -> DataFrame:
    """Rank each side's levels by descending price, breaking ties by source order."""

    def build_sort_key(level: Column, index: Column) -> Column:
        return F.struct(level["price"].alias("price"), (-index).alias("earliness"))

    # Null prices sort last, so filtering them out leaves no gaps in the ranks.
    sorted_keys = F.sort_array(F.transform("levels", build_sort_key), asc=False)
    source_index = -F.col("rung.earliness")
    return (
        _explode_sides(snapshots)
        .select("*", F.posexplode(sorted_keys).alias("place", "rung"))
        .filter(F.col("rung.price").isNotNull())
        .select(
            "snapshot_id",
            "side",
            (F.col("place") + 1).alias("price_rank"),
            (source_index + 1).alias("level_no"),
            "rung.price",
            F.get("levels", source_index)["amount"].alias("amount"),
        )
    )


def compute_book_depth(
    snapshots: DataFrame, bands: Sequence[float] = (0.1, 0.5, 1.0)
) -> DataFrame:
    """Compute each quote's bid and ask volume within ``band`` percent of the mid price."""
    parsed = with_columns_evaluated_once(
        snapshots.filter(F.col("updated_at").isNotNull()),
        bid_levels=parse_levels(F.col("bids")),
        ask_levels=parse_levels(F.col("asks")),
    )
    bid = F.array_max("bid_levels.price")
    ask = F.array_min("ask_levels.price")
    quotes = with_columns_evaluated_once(parsed, mid=F.when(ask != 0, (bid + ask) / 2))
    mid, band = F.col("mid"), F.col("band")

    def sum_depth(levels_col: str) -> Column:
        def add_volume(acc: Column, level: Column) -> Column:
            is_included = (F.abs(level["price"] - mid) * 100 <= band * mid) & (
                level["amount"] > 0
            )
            return F.when(is_included, acc + level["amount"]).otherwise(acc)

        return F.aggregate(levels_col, F.lit(0.0), add_volume)

    banded = quotes.filter(mid.isNotNull()).withColumn(
        "band", F.explode(F.lit([float(width) for width in bands]))
    )
    depths = with_columns_evaluated_once(
        banded, bid_depth=sum_depth("bid_levels"), ask_depth=sum_depth("ask_levels")
    )
    bid_share = F.try_divide("bid_depth", F.col("bid_depth") + F.col("ask_depth"))
    return depths.select(
        "snapshot_id",
        "book",
        "band",
        "bid_depth",
        "ask_depth",
        bid_share.alias("bid_share"),
    )


def compute_order_fill_cost(
    snapshots: DataFrame,
    currency: str = "mxn",
    budgets: Sequence[int] = (10_000, 100_000),
) -> DataFrame:
    """Simulate a market buy for each budget in every book quoted in ``currency``.

    The lowest asks fill first. ``cost_ratio`` is the average fill price divided by the best ask.
    """
    asks = parse_levels(F.col("asks"))
    sorted_asks = F.sort_array(
        F.filter(asks, lambda ask: (ask["price"] > 0) & (ask["amount"] > 0))
    )
    budget = F.col("budget")

    def make_fill(spent: Column, bought: Column) -> Column:
        return F.struct(spent.alias("spent"), bought.alias("bought"))

    def fill_level(acc: Column, ask: Column) -> Column:
        affordable_amount = (budget - acc["spent"]) / ask["price"]
        return make_fill(
            F.least(acc["spent"] + ask["price"] * ask["amount"], budget.cast("double")),
            acc["bought"] + F.least(ask["amount"], affordable_amount),
        )

    orders = (
        with_columns_evaluated_once(
            snapshots.filter(F.col("book").endswith(f"_{currency}")), ladder=sorted_asks
        )
        .filter(F.array_size("ladder") > 0)
        .withColumn("budget", F.explode(F.lit(list(budgets))))
    )
    filled = with_columns_evaluated_once(
        orders,
        fill=F.aggregate("ladder", make_fill(F.lit(0.0), F.lit(0.0)), fill_level),
    )
    average_price = F.try_divide("fill.spent", "fill.bought")
    return filled.select(
        "snapshot_id",
        "book",
        "budget",
        "fill.*",
        average_price.alias("average_price"),
        (average_price / F.col("ladder")[0]["price"]).alias("cost_ratio"),
    )
