"""Business queries over the rows that pass load validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadhouse.plans.inputs import (
    QUARANTINE_POLICY,
    create_loaded_warehouse,
    create_empty_warehouse,
)
from spreadhouse.plans.parameters import MONTH_BEFORE_REPORT, REPORT_DAY, loads
from spreadhouse.sources.tables import read_sources
from spreadhouse.storage import scratch_folder
from spreadhouse.warehouse import questions
from spreadhouse.warehouse.daily_report import DailyReport
from spreadhouse.warehouse.loader import load_batch
from spreadhouse.warehouse.model import TRANSACTIONS
from spreadhouse.warehouse.questions import Activity
from spreadhouse.warehouse.reconciliation import reconcile
from spreadhouse.warehouse.status_history import StatusHistory


def _read_activity(spark: SparkSession, data_dir: str, *facts: str) -> Activity:
    return Activity.from_sources(read_sources(spark, data_dir, "users", *facts))


def qualifying_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed transactions with a positive amount on or before the report day."""
    return questions.qualifying_transactions(
        _read_activity(spark, data_dir, *TRANSACTIONS), REPORT_DAY
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users with a deposit or withdrawal per day."""
    return questions.active_users(_read_activity(spark, data_dir, *TRANSACTIONS))


def active_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy activity metric (deposit-withdrawal pair count) for the report day."""
    return questions.active_user_pairs(
        _read_activity(spark, data_dir, *TRANSACTIONS), REPORT_DAY
    )


def users_without_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who have never made a deposit."""
    return questions.users_without_deposits(_read_activity(spark, data_dir, "deposits"))


def frequent_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with five or more deposits as of the report day."""
    return questions.frequent_depositors(
        _read_activity(spark, data_dir, "deposits"), REPORT_DAY
    )


def last_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last login date."""
    return questions.last_login(_read_activity(spark, data_dir, "events"))


def login_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's logins in the month ending on the report day."""
    activity = _read_activity(spark, data_dir, "events")
    return questions.login_count(activity, MONTH_BEFORE_REPORT, REPORT_DAY)


def deposit_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct currencies deposited per day."""
    return questions.deposit_currencies(_read_activity(spark, data_dir, "deposits"))


def withdrawal_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct currencies withdrawn per day."""
    return questions.withdrawal_currencies(
        _read_activity(spark, data_dir, "withdrawals")
    )


def deposit_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deposit amounts by currency and day."""
    return questions.deposit_total(_read_activity(spark, data_dir, "deposits"))


def report_day_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse and return one report-day metric per business query."""
    activity = Activity.from_warehouse(create_loaded_warehouse(spark, data_dir))
    return questions.day_digest(activity, REPORT_DAY)


def daily_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily report after three loads, each updating the affected dates."""
    report = DailyReport(spark, scratch_folder(spark, "report"))
    user_sources = read_sources(spark, data_dir, "users")
    for load_no, batch in loads(read_sources(spark, data_dir, *TRANSACTIONS)).items():
        report.update(Activity.from_sources(user_sources | batch), load_no)
    return report.read()


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile query results between the sources and a warehouse populated by two loads."""
    warehouse = create_empty_warehouse(spark)
    sources = read_sources(spark, data_dir)
    for load_no, batch in loads(sources, [REPORT_DAY]).items():
        load_batch(warehouse, batch, load_no, policy=QUARANTINE_POLICY)
    return reconcile(warehouse, sources, REPORT_DAY, logins_from=MONTH_BEFORE_REPORT)


def user_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each user's activity status and depositor tier.

    The history is built over three loads that apply retroactive corrections.
    """
    history = StatusHistory(spark, scratch_folder(spark, "history"))
    for load_no, batch in loads(
        read_sources(spark, data_dir, "users", *TRANSACTIONS)
    ).items():
        history.update(batch, load_no)
    return history.read()
