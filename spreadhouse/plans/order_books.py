"""Queries on individual order-book snapshots and snapshot batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse.market import batches, levels
from spreadhouse.market.level_changes import compute_level_changes
from spreadhouse.market.quotes import TIMESTAMP_COL, price_snapshots
from spreadhouse.schemas import SPREAD_ROW
from spreadhouse.sources.responses import decode_responses
from spreadhouse.sources.tables import read_table


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_snapshots")


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw response's timestamp, sequence number and depth, or its failure reason."""
    responses_df = read_table(spark, data_dir, "book_responses")
    return decode_responses(responses_df, amounts=False).select(
        "response_id",
        "book",
        "outcome",
        F.col("updated_at").alias(TIMESTAMP_COL),
        "sequence_no",
        F.array_size("bids").alias("bid_levels"),
        F.array_size("asks").alias("ask_levels"),
    )


def snapshot_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid, best ask and spread of every snapshot, including one-sided books."""
    return price_snapshots(_read_snapshots(spark, data_dir)).select(
        "snapshot_id", *SPREAD_ROW.names
    )


def book_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode snapshots into one typed row per price level."""
    return levels.explode_book_levels(_read_snapshots(spark, data_dir))


def sorted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the levels on each side of every snapshot by descending price."""
    return levels.sort_book_levels(_read_snapshots(spark, data_dir))


def book_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price levels added, resized or removed in each snapshot."""
    return compute_level_changes(_read_snapshots(spark, data_dir))


def book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume within 0.1, 0.5 and 1 percent of every quote's mid price."""
    return levels.compute_book_depth(_read_snapshots(spark, data_dir))


def order_fill_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate market buys of 10,000 and 100,000 MXN against every MXN book snapshot."""
    return levels.compute_order_fill_cost(_read_snapshots(spark, data_dir))


def observation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each book's snapshots and assign batches of 600 and file numbers within each hour."""
    return batches.assign_observation_batches(_read_snapshots(spark, data_dir))


def pooled_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread across all levels in each batch of 600 consecutive snapshots per book."""
    return batches.pooled_spreads(_read_snapshots(spark, data_dir))
