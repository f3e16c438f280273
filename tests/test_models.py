"""Evaluate each model on held-out labels against a baseline it must match."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spreadhouse.accounts.transactions import union_transactions
from spreadhouse.functions.times import DAY, start_of_day
from spreadhouse.models.churn import predict_churn
from spreadhouse.models.deposit_forecast import forecast_deposit_volume
from spreadhouse.models.segments import segment_users
from spreadhouse.models.spread_breaches import predict_breaches
from spreadhouse.models.unusual_activity import detect_anomalous_account_days
from spreadhouse.models.withdrawal_failures import predict_withdrawal_failures
from spreadhouse.plans import models, models_sql
from spreadhouse.plans.inputs import read_quotes
from spreadhouse.plans.parameters import MONTH_BEFORE_REPORT, REPORT_DAY
from spreadhouse.schemas import record_schema
from spreadhouse.sources.tables import read_table
from tests.support import assert_matches_sql, at, run_sql

COUNT_COLUMNS = ["login_count", "deposit_count", "withdrawal_count"]


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def compute_roc_auc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def assert_same_scores(left_df, right_df, key_columns):
    score_column = left_df.columns[-1]
    scores = [
        df.orderBy(*key_columns, score_column).toPandas()[score_column]
        for df in (left_df, right_df)
    ]
    assert len(scores[0]) > 0
    assert list(scores[0]) == pytest.approx(list(scores[1]), abs=1e-6)


@pytest.mark.parametrize(
    ("name", "score", "highest"),
    [
        ("churn_model", "churn_probability", 1),
        ("withdrawal_failure_model", "failure_probability", 1),
        ("spread_alert_forecast", "breach_probability", 1),
        ("user_segments", "segment", 3),
    ],
)
def test_scored_rows_match_sql_and_scores_are_in_range(
    spark, data_dir, name, score, highest
):
    scored_df = getattr(models, name)(spark, data_dir)
    statement = getattr(models_sql, f"{name.upper()}_WITHOUT_SCORES")
    assert_matches_sql(scored_df, statement, data_dir, besides=[score])
    assert all(0 <= value <= highest for (value,) in scored_df.select(score).collect())


def test_churn_model_auc_meets_idle_days_baseline(spark, large_dir):
    users = models.churn_model(spark, large_dir).toPandas()
    baseline_auc = compute_roc_auc(users.churned, users.idle_days)
    assert compute_roc_auc(users.churned, users.churn_probability) >= baseline_auc
    assert abs(users.churn_probability.mean() - users.churned.mean()) < 0.1


def test_churn_scores_ignore_future_events(spark, sample_dir):
    events = read_table(spark, sample_dir, "user_events")
    past_events = events.where(
        F.col("event_timestamp") < start_of_day(REPORT_DAY + DAY)
    )
    assert_same_scores(
        *(predict_churn(df, REPORT_DAY) for df in (events, past_events)), ["user_id"]
    )


def test_failure_model_auc_meets_interface_baseline(spark, large_dir):
    scored_pdf = models.withdrawal_failure_model(spark, large_dir).toPandas()
    _, failure_rates = run_sql(
        """SELECT interface, avg((tx_status = 'failed')::INT) FROM withdrawals
        WHERE tx_status IN ('complete', 'failed') AND event_timestamp < '2022-04-23T00:00:00Z'
        GROUP BY ROLLUP (interface) HAVING interface IS NOT NULL OR grouping(interface) = 1""",
        large_dir,
    )
    failure_rates = dict(failure_rates)
    baseline_auc = compute_roc_auc(
        scored_pdf.failed,
        scored_pdf.interface.map(failure_rates).fillna(failure_rates[None]),
    )
    assert (
        compute_roc_auc(scored_pdf.failed, scored_pdf.failure_probability)
        >= baseline_auc
    )
    assert abs(scored_pdf.failure_probability.mean() - scored_pdf.failed.mean()) < 0.03


def test_failure_scores_have_no_label_leakage(spark, sample_dir):
    withdrawals = read_table(spark, sample_dir, "withdrawals")
    status = F.col("tx_status")
    is_scored = (F.col("event_timestamp") >= start_of_day(MONTH_BEFORE_REPORT)) & (
        status == "complete"
    )
    relabeled_df = withdrawals.withColumn(
        "tx_status", F.when(is_scored, "failed").otherwise(status)
    )
    scores = [
        predict_withdrawal_failures(df, MONTH_BEFORE_REPORT)
        for df in (withdrawals, relabeled_df)
    ]
    assert_same_scores(*scores, ["id"])


def test_breach_model_auc_meets_spread_baseline_within_tolerance(spark, large_dir):
    quotes = models.spread_alert_forecast(spark, large_dir).toPandas()
    baseline_auc = compute_roc_auc(quotes.breached, quotes.spread)
    assert (
        compute_roc_auc(quotes.breached, quotes.breach_probability)
        >= baseline_auc - 0.02
    )
    assert abs(quotes.breach_probability.mean() - quotes.breached.mean()) < 0.1


def test_breach_scores_ignore_future_quotes(spark, sample_dir):
    quotes = read_quotes(spark, sample_dir)
    past_quotes = quotes.where(
        F.col("orderbook_timestamp") <= at("2022-05-23T00:00:20")
    )
    past_only_scores = predict_breaches(past_quotes, REPORT_DAY)
    full_data_scores = predict_breaches(quotes, REPORT_DAY).join(
        past_quotes, "snapshot_id", "left_semi"
    )
    assert_same_scores(past_only_scores, full_data_scores, ["snapshot_id"])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segment_inertia_does_not_exceed_login_quartile_baseline(
    spark, data_root, scale
):
    users = models.user_segments(spark, str(data_root / scale)).toPandas()
    users = users.sort_values(["login_count", "user_id"], ignore_index=True)
    features = np.log1p(users[COUNT_COLUMNS])

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(users.segment).mean().to_numpy()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert len(centroids) == 4
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))
    assert (nearest_centroid == users.segment).mean() >= 0.95
    assert users.groupby(COUNT_COLUMNS).segment.nunique().max() == 1
    assert compute_inertia(users.segment) <= compute_inertia(
        users.index * 4 // len(users)
    )


def test_four_distinct_points_yield_four_segments(spark):
    users = spark.createDataFrame(
        [(0,)] * 500 + [(1,), (2,), (10**6,)], "logins bigint"
    )
    assignments = segment_users(users, ["logins"]).distinct().collect()
    assert dict(assignments) == {0: 0, 1: 1, 2: 2, 10**6: 3}


def test_deposit_forecast_matches_least_squares_fit(spark):
    start_date = date(2022, 1, 5)
    train_days = 45
    horizon = 10
    counts = np.random.default_rng(7).poisson(np.linspace(0.5, 4, train_days + horizon))
    rows = [
        (
            1,
            at("2022-01-05T23:59:59") + timedelta(days=day),
            None,
            None,
            "btc",
            "complete",
        )
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    deposits = spark.createDataFrame(rows, record_schema("deposits"))
    result = forecast_deposit_volume(
        deposits, start_date, start_date + (train_days - 1) * DAY, horizon
    )
    result = result.orderBy("event_date").toPandas()

    day_numbers = np.arange(train_days + horizon)
    design_matrix = np.column_stack([day_numbers, np.eye(7)[day_numbers % 7]])
    weights = np.linalg.lstsq(
        design_matrix[:train_days], counts[:train_days], rcond=None
    )[0]
    assert list(result.forecast) == pytest.approx(design_matrix[train_days:] @ weights)
    assert list(result.actual) == list(counts[train_days:])


def test_anomalies_are_detected_against_per_account_baseline(spark, both_plan_sizes):
    days = [at("2022-01-01T12:00") + timedelta(days=n) for n in range(40)]
    logins = {
        (f"user{n}", day): 1 + (n + day.day) % 2 for n in range(30) for day in days
    }
    logins |= {("robot", day): 60 for day in days} | {("user1", days[9]): 60}
    events = [
        (n, day, user, "login")
        for user, day in logins
        for n in range(logins[user, day])
    ]
    events += [(0, days[3], "user3", "login")] * 80 + [(1, None, "user4", "login")]
    amounts = {key: Decimal(100) for key in logins} | {
        ("user2", days[20]): Decimal(10_000)
    }
    withdrawals = [
        (1, day, user, amount, "app", "mxn", "complete")
        for (user, day), amount in amounts.items()
    ]

    transactions = union_transactions(
        spark.createDataFrame(
            [(1, days[0], "user5", None, None, None)], record_schema("deposits")
        ),
        spark.createDataFrame(withdrawals, record_schema("withdrawals")),
    )
    events = spark.createDataFrame(events, record_schema("events"))
    anomalies = (
        detect_anomalous_account_days(transactions, events)
        .orderBy("unusual_rank")
        .toPandas()
    )
    assert set(zip(anomalies.user_id, anomalies.event_date, anomalies.main_signal)) == {
        ("user1", days[9].date(), "logins"),
        ("user2", days[20].date(), "withdrawal_size"),
    }


def test_anomalies_are_ranked_by_score(spark, data_dir):
    anomalies = (
        models.unusual_account_activity(spark, data_dir)
        .orderBy("unusual_rank")
        .toPandas()
    )
    assert list(anomalies.unusual_rank) == list(range(1, len(anomalies) + 1))
    assert pd.Series(anomalies.score).is_monotonic_decreasing
    assert np.isfinite(anomalies.score.astype(float)).all()


def test_confirmed_takeovers_of_held_out_accounts_rank_near_top(
    spark, large_dir, empty_dir
):
    holdout_pdf = (
        models.account_takeover_model(spark, large_dir).where("held_out").toPandas()
    )
    top_scored_pdf = holdout_pdf.nlargest(
        len(holdout_pdf) // 50, "takeover_probability"
    )
    assert top_scored_pdf.upheld.sum() >= holdout_pdf.upheld.sum() / 3 > 10
    assert compute_roc_auc(holdout_pdf.upheld, holdout_pdf.takeover_probability) > 0.8
    assert models.account_takeover_model(spark, empty_dir).count() == 0
