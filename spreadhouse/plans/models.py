"""Queries that train a model and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse.accounts.profiles import count_user_activity
from spreadhouse.models import deposit_forecast
from spreadhouse.models.churn import predict_churn
from spreadhouse.models.segments import segment_users
from spreadhouse.models.spread_breaches import predict_breaches
from spreadhouse.models.takeovers import predict_takeovers
from spreadhouse.models.unusual_activity import detect_anomalous_account_days
from spreadhouse.models.withdrawal_failures import predict_withdrawal_failures
from spreadhouse.plans.inputs import read_quotes, read_transactions
from spreadhouse.plans.parameters import HISTORY_START, MONTH_BEFORE_REPORT, REPORT_DAY
from spreadhouse.sources.tables import read_sources, read_table


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of not logging in for 30 days after the report day."""
    return predict_churn(read_table(spark, data_dir, "user_events"), REPORT_DAY)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all known users into four segments by login, deposit and withdrawal counts."""
    sources = read_sources(spark, data_dir, "users", "events")
    user_activity_df = count_user_activity(
        transactions=read_transactions(spark, data_dir), **sources
    )
    return segment_users(
        user_activity_df, ["login_count", "deposit_count", "withdrawal_count"]
    )


def withdrawal_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each withdrawal's failure probability, starting one month before the report day."""
    return predict_withdrawal_failures(
        read_table(spark, data_dir, "withdrawals"), MONTH_BEFORE_REPORT
    )


def spread_alert_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the spread exceeds 0.5% within a minute of each quote.

    Only quotes from the report day onward that are not already above the threshold are scored.
    """
    return predict_breaches(read_quotes(spark, data_dir), REPORT_DAY)


def deposit_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily deposits per currency for four weeks from the report day."""
    deposits_df = read_table(spark, data_dir, "deposits")
    return deposit_forecast.forecast_deposit_volume(
        deposits_df, HISTORY_START, REPORT_DAY
    )


def unusual_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account-days that deviate from the account's baseline, most anomalous first."""
    events_df = read_table(spark, data_dir, "user_events")
    return detect_anomalous_account_days(read_transactions(spark, data_dir), events_df)


def account_takeover_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict takeover probability per insured account-day, using upheld claims as labels."""
    activity_df = read_table(spark, data_dir, "insured_activity")
    claims_df = read_table(spark, data_dir, "takeover_claims")
    return predict_takeovers(
        activity_df, claims_df, is_held_out=F.crc32("user_id") % 4 == 0
    )
