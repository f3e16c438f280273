"""Spread aggregates and feed quality metrics for each order book."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadhouse.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_timestamp,
    to_micros,
    micros_between,
    shift,
    utc_date,
    utc_hour,
    utc_month,
)
from spreadhouse.market.quotes import ARRIVAL_ORDER, TIMESTAMP_COL, TIME_ORDER
from spreadhouse.operators.quantiles import exact_quantiles
from spreadhouse.operators.series import Series
from spreadhouse.operators.smoothing import exponential_average
from spreadhouse.storage import materialize


def build_spread_bars(quotes: DataFrame) -> DataFrame:
    """Build one-minute OHLC spread bars for each book, including the mean spread."""
    quote = F.struct(*TIME_ORDER, "spread", "bid", "ask")
    bars_df = quotes.groupBy(
        "book", floor_timestamp(TIMESTAMP_COL, MINUTE).alias("minute_start")
    ).agg(
        F.count("*").alias("quotes"),
        F.min(quote).alias("open"),
        F.max(quote).alias("close"),
        F.max("spread").alias("high_spread"),
        F.min("spread").alias("low_spread"),
        F.avg("spread").alias("mean_spread"),
    )
    return bars_df.select(
        "book",
        "minute_start",
        "quotes",
        F.col("open.spread").alias("open_spread"),
        "high_spread",
        "low_spread",
        F.col("close.spread").alias("close_spread"),
        "mean_spread",
        F.col("close.bid").alias("close_bid"),
        F.col("close.ask").alias("close_ask"),
    )


def build_hourly_spread_profile(quotes: DataFrame) -> DataFrame:
    """Compute mean, median and p95 spread and threshold breach counts per book and hour of day."""
    group_cols = ["book", "hour_of_day"]
    spread = F.col("spread")
    quotes = materialize(
        quotes.select(
            "book",
            utc_hour(TIMESTAMP_COL).alias(group_cols[1]),
            utc_date(TIMESTAMP_COL).alias("day"),
            spread,
        )
    )
    profile_df = quotes.groupBy(*group_cols).agg(
        F.count("*").alias("quotes"),
        F.count_distinct("day").alias("days_seen"),
        F.avg(spread).alias("mean_spread"),
        F.count_if(spread > 0.1).alias("above_tenth"),
        F.count_if(spread > 0.5).alias("above_half"),
        F.count_if(spread > 1.0).alias("above_one"),
    )
    quantiles_df = exact_quantiles(
        quotes, group_cols, "spread", median_spread=0.5, p95_spread=0.95
    )
    return profile_df.join(quantiles_df, group_cols).select(
        *group_cols,
        "quotes",
        "days_seen",
        "mean_spread",
        "median_spread",
        "p95_spread",
        "above_tenth",
        "above_half",
        "above_one",
    )


def estimate_spread_quantiles(
    quotes: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate monthly spread quantiles per book in one pass, with rank error <= n / ``accuracy``."""
    probabilities = F.lit([float(quantile) for quantile in quantiles])
    monthly_df = quotes.groupBy(
        "book", utc_month(TIMESTAMP_COL).alias("month_start")
    ).agg(
        F.count("*").alias("quotes"),
        F.percentile_approx("spread", probabilities, accuracy).alias("found"),
    )
    return monthly_df.select("*", F.posexplode("found")).select(
        "book",
        "month_start",
        F.get(probabilities, "pos").alias("quantile"),
        "quotes",
        F.col("col").alias("spread_estimate"),
    )


def compute_time_weighted_spread(
    quotes: DataFrame, max_age: timedelta = MINUTE
) -> DataFrame:
    """Compute the time-weighted average spread per book and hour.

    A quote is valid until the next one, up to ``max_age``, so feed outages do not count towards
    coverage. Intervals that cross an hour boundary are split between the hours.
    """
    series = Series.of(
        quotes.select("book", *TIME_ORDER, "spread"), ["book"], TIME_ORDER
    )
    intervals_df = series.after(
        next_time=(F.min, F.col(TIMESTAMP_COL))
    ).rows.withColumn("until", F.least("next_time", shift(TIMESTAMP_COL, max_age)))
    hour_starts = F.sequence(
        F.unix_micros(floor_timestamp(TIMESTAMP_COL, HOUR)),
        F.unix_micros("until"),
        F.lit(to_micros(HOUR)),
    )
    hour_end = shift("hour_start", HOUR)
    duration = micros_between(
        F.greatest(TIMESTAMP_COL, "hour_start"), F.least("until", hour_end)
    )
    duration_above_half = F.when(F.col("spread") > 0.5, duration).otherwise(0)
    return (
        intervals_df.withColumn("hour_start", F.explode(hour_starts))
        .withColumn("hour_start", F.timestamp_micros("hour_start"))
        .filter(duration > 0)
        .groupBy("book", "hour_start")
        .agg(
            (F.sum(duration) / to_micros(SECOND)).alias("covered_seconds"),
            (F.sum(duration * F.col("spread")) / F.sum(duration)).alias(
                "weighted_spread"
            ),
            (F.sum(duration_above_half) / to_micros(SECOND)).alias(
                "seconds_above_half"
            ),
        )
    )


def compute_spread_ema(quotes: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Compute the exponential moving average (EMA) of each book's spread at every quote."""
    spreads_df = quotes.select("book", *TIME_ORDER, "spread")
    smoothed_df = exponential_average(
        spreads_df, ["book"], TIME_ORDER, "spread", alpha, "smoothed"
    )
    return smoothed_df.select(
        "snapshot_id", "book", TIMESTAMP_COL, "spread", "smoothed"
    )


def compute_feed_coverage(
    snapshots: DataFrame, late_after: timedelta = 10 * MINUTE
) -> DataFrame:
    """Measure feed completeness and timeliness per book and hour, expecting one snapshot per second.

    A snapshot is out of order if one with a higher sequence number arrived earlier for its book.
    """
    observations_df = snapshots.filter(F.col("updated_at").isNotNull()).select(
        "book", *ARRIVAL_ORDER, "updated_at", "sequence_no"
    )
    arrival_series = Series.of(observations_df, ["book"], ARRIVAL_ORDER).before(
        highest_before=(F.max, F.col("sequence_no"))
    )
    per_second_df = arrival_series.rows.groupBy(
        "book",
        floor_timestamp("updated_at", HOUR).alias("hour_start"),
        F.unix_seconds("updated_at").alias("second"),
    ).agg(
        F.count("*").alias("snapshots"),
        F.count_if(
            micros_between("updated_at", "received_at") > to_micros(late_after)
        ).alias("late"),
        F.count_if(F.col("sequence_no") < F.col("highest_before")).alias(
            "out_of_order"
        ),
    )
    hour_window = Window.partitionBy("book", "hour_start").orderBy("second")
    gap_seconds = F.col("second") - F.lag("second").over(hour_window) - 1
    return (
        per_second_df.withColumn("gap", F.coalesce(gap_seconds, F.lit(0)))
        .groupBy("book", "hour_start")
        .agg(
            F.sum("snapshots").alias("snapshots"),
            F.count("*").alias("seconds_seen"),
            F.max("gap").alias("longest_gap_seconds"),
            F.sum("late").alias("late_snapshots"),
            F.sum("out_of_order").alias("out_of_order"),
        )
    )
