"""Tests for account queries on small synthetic datasets with hand-calculated expected rows."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spreadhouse.accounts import engagement, flows, profiles
from spreadhouse.accounts.transactions import union_transactions
from spreadhouse.warehouse import questions
from spreadhouse.warehouse.batch_quality import batch_quality_report
from spreadhouse.warehouse.stage import dimension_candidates, count_dimension_members
from spreadhouse.warehouse.status_history import StatusHistory
from tests.small_exchange import DAY, create_source_dfs
from tests.support import assert_rows, at

MAY = date(2022, 5, 1)


@pytest.fixture(scope="module")
def exchange(spark):
    return create_source_dfs(spark)


@pytest.fixture(scope="module")
def transactions(exchange):
    return union_transactions(exchange["deposits"], exchange["withdrawals"])


def make_deposit_records(**timestamps_by_user):
    return [
        f"1,{timestamp},{user},1,mxn,complete"
        for user, timestamps in timestamps_by_user.items()
        for timestamp in timestamps.split()
    ]


def combine_deposit_sources(spark, **timestamps_by_user):
    records = {
        "deposits": make_deposit_records(**timestamps_by_user),
        "withdrawals": [],
    }
    return union_transactions(**create_source_dfs(spark, records))


def test_dimension_candidates_are_new_without_exact_match(spark, exchange):
    batch = {
        "users": ["u1", "u6", "u6", ""],
        "deposits": ["1,,u7,1,mxn,Complete"],
        "withdrawals": ["1,,u7,1,,mxn,complete "],
    }
    assert_rows(
        dimension_candidates(
            create_source_dfs(spark, batch), known=count_dimension_members(exchange)
        ),
        "table_name member_name source_rows is_new",
        ("dim_users", "u1", 1, False),
        ("dim_users", "u6", 2, True),
        ("dim_currencies", "mxn", 2, False),
        ("dim_statuses", "Complete", 1, True),
        ("dim_statuses", "complete ", 1, True),
    )


def test_quality_report_distinguishes_duplicate_resent_and_changed_rows(spark):
    with_id = "1,2022-05-23,u1,login"
    without_id = ",2022-05-22 23:59:59.999999,u1,login"
    first_df = create_source_dfs(spark, {"events": [with_id, without_id]})["events"]
    second_rows = [
        with_id,
        with_id,
        without_id,
        "1,2022-05-25,u1,logout",
        "2,2022-05-26,u1,login",
    ]
    second_batch_date = DAY + timedelta(days=2)
    second_df = create_source_dfs(spark, {"events": second_rows})["events"]
    second_df = second_df.withColumn("batch_date", F.lit(second_batch_date))
    assert_rows(
        batch_quality_report({"events": first_df.union(second_df)}),
        "batch_date source_rows repeated_rows late_rows max_delay_days resent_rows changed_rows",
        (DAY, 2, 0, 1, 1, 0, 0),
        (second_batch_date, 5, 1, 3, 3, 3, 1),
    )


def test_qualifying_transactions_include_last_microsecond_of_utc_day(exchange):
    assert_rows(
        questions.qualifying_transactions(
            questions.Activity.from_sources(exchange), DAY
        ),
        "entity id on_day",
        *(("deposits", txn_id, txn_id > 3) for txn_id in (1, 2, 3, 4, 5, 7)),
        *(("withdrawals", txn_id, txn_id != 2) for txn_id in (1, 2, 3)),
    )


def test_day_digest_returns_expected_metrics(exchange):
    assert_rows(
        questions.day_digest(questions.Activity.from_sources(exchange), DAY),
        "question answer",
        ("active_users", 3),
        ("active_user_pairs", 8),
        ("users_without_deposits", 2),
        ("frequent_depositors", 1),
        ("users_last_seen", 1),
        ("logins", 1),
        ("deposit_currencies", 3),
        ("withdrawal_currencies", 2),
        ("mxn_deposited", Decimal("115.5")),
    )


def test_user_master_counts_completed_transactions_of_any_amount(
    exchange, transactions
):
    assert_rows(
        profiles.build_user_master(
            users=exchange["users"],
            transactions=transactions,
            events=exchange["events"],
        ),
        "user_id deposit_count withdrawal_count login_count currency_count last_transaction_at "
        "main_interface",
        ("u1", 6, 2, 3, 2, at("2022-05-24"), "app"),
        ("u2", 3, 0, 0, 2, at("2022-05-23T09:30"), None),
        ("u3", 0, 0, 0, 0, None, None),
        ("u4", 0, 1, 0, 1, at("2022-05-23T13:00"), "app"),
        ("u5", 0, 0, 0, 0, None, None),
    )


def test_daily_flows_accumulate_signed_amounts_without_precision_loss(transactions):
    satoshi = Decimal("1e-8")
    assert_rows(
        flows.compute_daily_currency_flows(transactions).filter(
            F.col("event_date") >= DAY
        ),
        "currency deposited withdrawn net_inflow cumulative_net",
        ("mxn", Decimal("115.5"), 5, Decimal("110.5"), Decimal("140.5")),
        ("mxn", 7, 0, 7, Decimal("147.5")),
        ("btc", satoshi, 0, satoshi, satoshi - 5),
        ("xrp", 0, 1, -1, -1),
    )


def test_net_funding_deduplicates_rows_and_aggregates_by_timestamp(spark):
    records = {
        "deposits": ["1,2022-05-01,u1,10,mxn,complete"] * 2
        + ["2,2022-05-01,u1,10,mxn,complete"],
        "withdrawals": [
            "1,2022-05-01,u1,3,app,mxn,complete",
            "2,2022-05-02,u1,20,,mxn,complete",
        ],
    }
    assert_rows(
        flows.compute_user_net_funding(
            union_transactions(**create_source_dfs(spark, records))
        ),
        "event_timestamp net_change net_funded",
        (at("2022-05-01"), 17, 17),
        (at("2022-05-02"), -20, -3),
    )


def test_transaction_cube_sums_amounts_only_within_currency(transactions):
    interface_or_mxn_filter = "rolled_up = 14 OR rolled_up = 11 AND currency = 'mxn'"
    assert_rows(
        flows.build_transaction_cube(transactions).filter(interface_or_mxn_filter),
        "entity rolled_up interface transactions user_count total_amount",
        ("deposits", 14, None, 10, 3, None),
        ("withdrawals", 14, "app", 2, 2, None),
        ("withdrawals", 14, "web", 2, 2, None),
        ("deposits", 11, None, 7, 2, Decimal("152.5")),
        ("withdrawals", 11, None, 1, 1, 5),
    )


def test_top_depositors_break_ties_by_id_and_report_share_of_total_volume(spark):
    times = dict.fromkeys("abcdefghij", "2022-05-01") | {
        "z": "2022-05-02 2022-05-31T23:59:59"
    }
    deposits_df = create_source_dfs(spark, {"deposits": make_deposit_records(**times)})[
        "deposits"
    ]
    assert_rows(
        flows.find_top_depositors(deposits_df),
        "depositor_rank user_id deposit_count volume_share",
        (1, "z", 2, 2 / 12),
        *((rank, user, 1, 1 / 12) for rank, user in enumerate("abcdefghi", start=2)),
    )


def test_rolling_windows_span_7_and_30_days_including_current_day(spark):
    dates_by_user = {
        "a": "2022-05-01",
        "b": "2022-05-07 2022-05-08 2022-05-30 2022-05-31",
    }
    assert_rows(
        engagement.compute_rolling_active_users(
            combine_deposit_sources(spark, **dates_by_user)
        ),
        "event_date active_1d active_7d active_30d new_users",
        (MAY, 1, 1, 1, 1),
        (date(2022, 5, 7), 1, 2, 2, 1),
        (date(2022, 5, 8), 1, 1, 2, 0),
        (date(2022, 5, 30), 1, 1, 2, 0),
        (date(2022, 5, 31), 1, 1, 1, 0),
    )


def test_cohort_retention_counts_users_returning_after_inactive_month(spark):
    dates_by_user = {
        "a": "2021-12-31T23:59:59 2022-02-01",
        "b": "2021-12-01",
        "c": "2022-01-01",
    }
    assert_rows(
        engagement.compute_cohort_retention(
            combine_deposit_sources(spark, **dates_by_user)
        ),
        "cohort_month months_later cohort_users active_users retention",
        (date(2021, 12, 1), 0, 2, 2, 1.0),
        (date(2021, 12, 1), 2, 2, 1, 0.5),
        (date(2022, 1, 1), 0, 1, 1, 1.0),
    )


def test_session_continues_across_midnight_after_exactly_30_idle_minutes(spark):
    records = [
        *["1,2022-05-22 23:45,u1,login"] * 2,
        "2,2022-05-23 00:15,u1,",
        "3,2022-05-23 00:45:00.000001,u1,login_api",
        "4,,u1,login",
    ]
    next_session_start = at("2022-05-23T00:45:00.000001")
    assert_rows(
        engagement.sessionize_events(
            create_source_dfs(spark, {"events": records})["events"]
        ),
        "started_at ended_at event_count login_count",
        (at("2022-05-22T23:45"), at("2022-05-23T00:15"), 3, 2),
        (next_session_start, next_session_start, 1, 1),
    )


def test_funnel_allows_up_to_720_hours_per_step(spark):
    records = {
        "users": list("abcde"),
        "events": [f"1,2022-03-01,{user},login" for user in "abcd"],
        "deposits": make_deposit_records(
            a="2022-03-31",
            b="2022-03-31T00:00:00.000001",
            c="2022-02-28",
            d="2022-03-01 2022-03-31",
        ),
        "withdrawals": [f"1,2022-04-30,{user},1,app,mxn,complete" for user in "abd"],
    }
    assert_rows(
        engagement.build_conversion_funnel(**create_source_dfs(spark, records)),
        "listed_month listed_users logged_in deposited withdrew",
        (MAY, 5, 4, 2, 1),
    )


def test_heavy_hitters_include_user_with_exactly_one_percent_of_logins(spark):
    users = ["robot"] * 296 + ["edge"] * 3 + ["light"]
    sources = create_source_dfs(
        spark, {"events": [f"1,2022-05-02,{user},login" for user in users]}
    )
    assert_rows(
        engagement.find_heavy_hitters(sources["events"]),
        "user_id month_logins logins",
        ("robot", 300, 296),
        ("edge", 300, 3),
    )


def test_late_arriving_data_updates_status_history_for_affected_users_only(
    spark, tmp_path
):
    history = StatusHistory(spark, str(tmp_path), frequent_from=3)
    first_batch = {
        "users": ["a", "idle"],
        "deposits": make_deposit_records(a="2022-01-01", late="2022-01-05"),
    }
    second_batch = {
        "users": ["late"],
        "deposits": make_deposit_records(a="2022-01-31 2022-03-03"),
    }
    for load_no, records in [(1, first_batch), (2, second_batch), (2, second_batch)]:
        history.update(create_source_dfs(spark, records), load_no)

    assert_rows(
        history.read(),
        "user_id valid_from valid_to depositor_tier is_active",
        ("a", date(2022, 1, 1), date(2022, 3, 2), "occasional", True),
        ("a", date(2022, 3, 2), date(2022, 3, 3), "occasional", False),
        ("a", date(2022, 3, 3), date(2022, 4, 2), "frequent", True),
        ("a", date(2022, 4, 2), None, "frequent", False),
        ("late", date(2022, 1, 5), date(2022, 2, 4), "occasional", True),
        ("late", date(2022, 2, 4), None, "occasional", False),
        ("idle", DAY, None, "none", False),
    )
    assert_rows(
        history.on_day(date(2022, 2, 4)),
        "user_id is_active",
        ("a", True),
        ("late", False),
    )
    assert history.ranges.read(loads=[2]).filter("user_id = 'idle'").isEmpty()
