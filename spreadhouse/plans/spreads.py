"""Queries on spreads over time and across books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadhouse.market import alerts, correlation, rates, summaries
from spreadhouse.plans.inputs import read_quotes
from spreadhouse.sources.tables import read_table


def spread_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute OHLC spread bars for each book."""
    return summaries.build_spread_bars(read_quotes(spark, data_dir))


def spread_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spread statistics by book and hour of day."""
    return summaries.build_hourly_spread_profile(read_quotes(spark, data_dir))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly median and tail spreads per book, to help set custom alert thresholds."""
    return summaries.estimate_spread_quantiles(read_quotes(spark, data_dir))


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly average spreads, time-weighted to avoid bias from irregular polling."""
    return summaries.compute_time_weighted_spread(read_quotes(spark, data_dir))


def smoothed_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's spread series with its exponential moving average."""
    return summaries.compute_spread_ema(read_quotes(spark, data_dir))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed gaps, late arrivals and out-of-order snapshots by book and hour."""
    return summaries.compute_feed_coverage(
        read_table(spark, data_dir, "book_snapshots")
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which a book's spread exceeded each standard threshold."""
    return alerts.build_alert_episodes(read_quotes(spark, data_dir))


def spread_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes whose spread has a z-score above 3 against the book's previous ten minutes."""
    return alerts.detect_spread_anomalies(read_quotes(spark, data_dir))


def spread_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of per-minute peak spreads for each pair of books."""
    return correlation.compute_spread_correlation(read_quotes(spark, data_dir))


def cross_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare direct MXN quotes with the cross rate implied through USD."""
    return rates.compute_cross_rate_gaps(read_quotes(spark, data_dir))


def conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's best daily conversion rate to MXN, using up to four books."""
    return rates.find_best_conversion_routes(read_quotes(spark, data_dir))


def deposit_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MXN value of each completed deposit as of its event time."""
    deposits = read_table(spark, data_dir, "deposits")
    return rates.compute_deposit_valuation(deposits, read_quotes(spark, data_dir))
