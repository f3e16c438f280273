"""Split each book's time series into fixed-size batches of observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadhouse.functions.prices import spread_percent
from spreadhouse.functions.times import HOUR, floor_timestamp
from spreadhouse.market.quotes import TIMESTAMP_COL, TIME_ORDER, price_snapshots
from spreadhouse.operators.joins import lookup_join
from spreadhouse.operators.series import Series

# Ten minutes of one-second observations.
BATCH_SIZE = 600


def batch_number(observation_no: Column, batch_size: int) -> Column:
    """Return the zero-based batch number for a book's one-based ``observation_no``."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, not {batch_size}")
    return F.floor((observation_no - 1) / batch_size)


def _filter_timestamped_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(F.col("updated_at").isNotNull())


def build_priced_batches(
    snapshots: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return prices and ``batch_no`` for every timestamped snapshot, including invalid quotes."""
    priced = price_snapshots(_filter_timestamped_snapshots(snapshots)).select(
        "book", *TIME_ORDER, "bid", "ask"
    )
    numbered = Series.of(priced, ["book"], TIME_ORDER).numbered("observation_no").rows
    return numbered.withColumns(
        {
            "batch_no": batch_number(F.col("observation_no"), batch_size),
            "spread": spread_percent(F.col("bid"), F.col("ask")),
        }
    )


def assign_observation_batches(
    snapshots: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Number each book's snapshots in time order and assign their batch and file numbers.

    ``file_no`` resets to 0 every hour, so a batch that crosses an hour boundary spans two files.
    """
    timestamped = _filter_timestamped_snapshots(snapshots).withColumnRenamed(
        "updated_at", TIMESTAMP_COL
    )
    series = Series.of(timestamped.select("book", *TIME_ORDER), ["book"], TIME_ORDER)
    hour_start = floor_timestamp(TIMESTAMP_COL, HOUR).alias("hour_start")

    cumulative_window = Window.partitionBy("book").orderBy("hour_start")
    first_observation_no = F.sum("count").over(cumulative_window) - F.col("count") + 1
    first_batch_by_hour = (
        series.rows.groupBy("book", hour_start)
        .count()
        .select(
            "book",
            "hour_start",
            batch_number(first_observation_no, batch_size).alias("first_batch"),
        )
    )
    numbered = series.numbered("observation_no").rows.select("*", hour_start)
    batch_no = batch_number(F.col("observation_no"), batch_size)
    return lookup_join(
        numbered, first_batch_by_hour, ["book", "hour_start"], likely_small=True
    ).select(
        "snapshot_id",
        "book",
        "observation_no",
        batch_no.alias("batch_no"),
        "hour_start",
        (batch_no - F.col("first_batch")).cast("int").alias("file_no"),
    )


def pooled_spreads(snapshots: DataFrame, pool_size: int = BATCH_SIZE) -> DataFrame:
    """Compute one spread across all levels of every ``pool_size`` consecutive snapshots of a book.

    Each pool uses its first snapshot's timestamp. Its spread is negative if prices moved by more
    than the bid-ask spread. Pools with no bid or no ask are dropped.
    """
    return (
        build_priced_batches(snapshots, pool_size)
        .groupBy("book", F.col("batch_no").alias("pool_no"))
        .agg(
            F.min(TIMESTAMP_COL).alias(TIMESTAMP_COL),
            F.count("*").alias("snapshots"),
            F.max("bid").alias("bid"),
            F.min("ask").alias("ask"),
        )
        .withColumn("spread", spread_percent(F.col("bid"), F.col("ask")))
        .filter(F.col("spread").isNotNull())
    )
