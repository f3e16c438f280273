"""Approximate results stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from spreadhouse.accounts.audiences import ActiveUserSketches, estimate_currency_overlap
from spreadhouse.plans import accounts, accounts_sql, spreads
from spreadhouse.plans.shared_sql import QUOTES
from tests.support import at, run_sql, collect_tuples


def index_by_key(rows, key_length):
    return {row[:key_length]: row[key_length:] for row in rows}


def test_active_user_estimates(spark, data_dir):
    estimates = index_by_key(
        collect_tuples(accounts.approx_active_users(spark, data_dir)), 2
    )
    exact = index_by_key(run_sql(accounts_sql.EXACT_ACTIVE_USERS, data_dir)[1], 2)
    assert estimates.keys() == exact.keys()
    for period, users in exact.items():
        assert estimates[period] == pytest.approx(users, rel=0.05, abs=2)


def test_currency_overlap_estimates(spark, data_dir):
    estimates = index_by_key(
        collect_tuples(accounts.approx_currency_overlap(spark, data_dir)), 2
    )
    exact = index_by_key(run_sql(accounts_sql.EXACT_CURRENCY_OVERLAP, data_dir)[1], 2)
    assert estimates.keys() == exact.keys()
    for pair, (union, intersection) in exact.items():
        assert estimates[pair] == pytest.approx(
            (union, intersection), abs=max(0.05 * union, 2)
        )


def test_spread_quantile_estimates(spark, data_dir):
    estimates = collect_tuples(spreads.approx_spread_quantiles(spark, data_dir))
    sorted_spreads_sql = f"""WITH {QUOTES}
        SELECT book, date_trunc('month', orderbook_timestamp)::DATE, list(spread ORDER BY spread)
        FROM quotes GROUP BY ALL"""
    groups = index_by_key(run_sql(sorted_spreads_sql, data_dir)[1], 2)
    assert sorted(row[:3] for row in estimates) == [
        (*group, quantile) for group in sorted(groups) for quantile in (0.5, 0.9, 0.99)
    ]
    for book, month, quantile, count, estimate in estimates:
        [sorted_spreads] = groups[book, month]
        min_rank = bisect_left(sorted_spreads, estimate) + 1
        max_rank = bisect_right(sorted_spreads, estimate)
        tolerance = 0.002 * count + 1
        assert count == len(sorted_spreads) and min_rank <= max_rank
        assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def transactions(spark, user_ids, currency, day):
    return spark.range(user_ids.start, user_ids.stop).select(
        F.col("id").cast("string").alias("user_id"),
        F.lit(currency).alias("currency"),
        F.lit(at(day)).alias("event_timestamp"),
        F.lit(1).alias("amount"),
        F.lit("complete").alias("tx_status"),
    )


def test_sketches_stay_accurate_at_high_cardinality(spark, tmp_path):
    monday_df = transactions(spark, range(0, 200_000), "btc", "2022-05-23")
    sunday_df = transactions(spark, range(150_000, 300_000), "mxn", "2022-05-29")
    [(_, _, *overlap)] = collect_tuples(
        estimate_currency_overlap(monday_df.union(sunday_df))
    )
    assert overlap == pytest.approx([300_000, 50_000], abs=7_500)

    sketches = ActiveUserSketches(spark, str(tmp_path))
    for batch_df in (monday_df, sunday_df, monday_df):
        sketches.add(batch_df)
    weekly_df = sketches.active_users().filter("grain = 'week'")
    [(period_start, active_users)] = collect_tuples(
        weekly_df, "period_start", "active_users"
    )
    assert (period_start, active_users) == (
        at("2022-05-23").date(),
        pytest.approx(300_000, rel=0.025),
    )
