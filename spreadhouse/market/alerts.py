"""Detect wide spreads using fixed thresholds or a rolling baseline."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.functions.times import MINUTE, to_micros, micros_between
from spreadhouse.market.quotes import TIMESTAMP_COL, TIME_ORDER
from spreadhouse.operators.moments import trailing_moments
from spreadhouse.operators.series import Series
from spreadhouse.storage import materialize

# The markets team's spread alert thresholds, in percent.
STANDARD_THRESHOLDS = (1.0, 0.5, 0.1)


def threshold_array(thresholds: Iterable[float]) -> Column:
    """Return the distinct thresholds as a sorted array literal."""
    return F.lit(sorted({float(threshold) for threshold in thresholds})).cast(
        "array<double>"
    )


def find_spread_alerts(
    quotes: DataFrame, thresholds: Iterable[float] = STANDARD_THRESHOLDS
) -> DataFrame:
    """Return one row per quote and ``threshold`` its spread strictly exceeds. Supports streaming."""
    exploded = quotes.withColumn("threshold", F.explode(threshold_array(thresholds)))
    return exploded.filter(F.col("spread") > F.col("threshold"))


def build_alert_episodes(
    quotes: DataFrame,
    thresholds: Iterable[float] = STANDARD_THRESHOLDS,
    max_gap: timedelta = MINUTE,
) -> DataFrame:
    """Sessionize each book's consecutive quotes above a threshold into alert episodes.

    An episode ends when the spread no longer exceeds the threshold, or when the gap to the next
    quote exceeds ``max_gap``.
    """
    sorted_thresholds = sorted({float(threshold) for threshold in thresholds})
    spread = F.col("spread")
    series = Series.of(
        quotes.select("book", *TIME_ORDER, spread), ["book"], TIME_ORDER
    ).before(previous=(F.max, F.struct(*TIME_ORDER, spread)))
    within_max_gap = micros_between(
        f"previous.{TIMESTAMP_COL}", TIMESTAMP_COL
    ) <= to_micros(max_gap)

    def mark_episode_start(threshold: float) -> Column:
        is_continuation = (
            within_max_gap & (F.col("previous.spread") > threshold)
        ).eqNullSafe(True)
        return F.when(
            ~is_continuation, F.struct(*TIME_ORDER, F.lit(threshold).alias("threshold"))
        )

    start_aggs = {
        f"opening_{i}": (F.max, mark_episode_start(value))
        for i, value in enumerate(sorted_thresholds)
    }
    return (
        series.up_to(**start_aggs)
        .rows.withColumn("opening", F.explode(F.array(*start_aggs)))
        .filter(spread > F.col("opening.threshold"))
        .groupBy(
            "book",
            F.col("opening.threshold").alias("threshold"),
            F.col("opening.snapshot_id").alias("first_snapshot_id"),
        )
        .agg(
            F.min(TIMESTAMP_COL).alias("started_at"),
            F.max(TIMESTAMP_COL).alias("ended_at"),
            F.count("*").alias("quotes"),
            F.max(spread).alias("peak_spread"),
        )
    )


def detect_spread_anomalies(
    quotes: DataFrame,
    lookback: timedelta = 10 * MINUTE,
    min_quotes: int = 30,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Return quotes whose spread is over ``min_z_score`` standard deviations above the baseline mean.

    The baseline is the book's quotes in the ``lookback`` window before the quote's timestamp. It must
    contain at least ``min_quotes`` quotes, and their spreads must not all be equal.
    """
    quotes = materialize(quotes.select("snapshot_id", "book", TIMESTAMP_COL, "spread"))
    z_score = F.try_divide(F.col("spread") - F.col("trailing.mean"), "trailing.stddev")
    has_variance = F.col("trailing.lowest") < F.col("trailing.highest")
    return (
        trailing_moments(quotes, quotes, ["book"], TIMESTAMP_COL, "spread", lookback)
        .filter(
            (F.col("trailing.count") >= min_quotes)
            & has_variance
            & (z_score > min_z_score)
        )
        .select(
            *quotes.columns,
            F.col("trailing.count").alias("baseline_quotes"),
            F.col("trailing.mean").alias("baseline_mean"),
            F.col("trailing.stddev").alias("baseline_stddev"),
            z_score.alias("z_score"),
        )
    )
