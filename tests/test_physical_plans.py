"""Queries compile to scalable physical plans."""

import re

import pytest

from spreadhouse.models import takeovers
from spreadhouse.operators import series
from spreadhouse.plans import accounts, lakes, models, order_books, questions, spreads
from spreadhouse.storage import materialize, get_size_bytes
from tests.support import collect_multiset, get_physical_plan, settings


def extract_scan_details(physical_plan, label):
    return " ".join(re.findall(rf"^{label}: .*", physical_plan, re.MULTILINE))


@pytest.mark.parametrize(
    "plan",
    [
        order_books.snapshot_scan,
        order_books.snapshot_spreads,
        order_books.book_levels,
        order_books.sorted_levels,
        order_books.book_depth,
        order_books.order_fill_cost,
        lakes.spread_alerts,
    ],
)
def test_narrow_queries_avoid_shuffles_and_python_udfs(spark, sample_dir, plan):
    assert not re.search(
        "Exchange|Python|Pandas", get_physical_plan(plan(spark, sample_dir))
    )


def test_quotes_parse_each_side_once_and_prune_amount_fields(spark, sample_dir):
    physical_plan = get_physical_plan(spreads.spread_bars(spark, sample_dir))
    assert physical_plan.count("array_max(") == physical_plan.count("Exchange (") == 1
    assert "amount" not in extract_scan_details(physical_plan, "ReadSchema")


def test_login_count_pushes_down_filters_and_prunes_columns(
    spark, sample_dir, both_plan_sizes
):
    physical_plan = get_physical_plan(questions.login_count(spark, sample_dir))
    pushed_filters = extract_scan_details(physical_plan, "PushedFilters")
    assert "In(event_name, [login,login_api])" in pushed_filters
    assert "GreaterThanOrEqual(event_timestamp" in pushed_filters
    assert "batch_date" not in extract_scan_details(physical_plan, "ReadSchema")


@pytest.mark.parametrize("plan", [accounts.top_depositors, accounts.approx_heavy_users])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(plan(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "plan",
    [
        questions.active_user_pairs,
        questions.deposit_total,
        accounts.approx_currency_overlap,
        accounts.rolling_active_users,
        accounts.withdrawal_last_login,
        spreads.spread_correlation,
    ],
)
def test_large_inputs_avoid_broadcast_and_cartesian_joins(
    spark, odd_dir, cluster_like, plan
):
    assert not re.search("Broadcast|Cartesian", get_physical_plan(plan(spark, odd_dir)))


def test_transaction_cube_uses_many_partitions_per_input_split(spark, sample_dir):
    input_bytes = sum(
        get_size_bytes(spark, f"{sample_dir}/{t}.parquet")
        for t in ("deposits", "withdrawals")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(input_bytes // 2)}):
        cube_df = accounts.transaction_cube(spark, sample_dir)
    [num_partitions] = re.findall(
        r"hashpartitioning\(user_id#\d+, (\d+)\)", get_physical_plan(cube_df)
    )
    assert int(num_partitions) >= 2 * 16
    assert collect_multiset(cube_df) == collect_multiset(
        accounts.transaction_cube(spark, sample_dir)
    )


def test_level_changes_partition_count_scales_with_level_count(
    spark, sample_dir, monkeypatch
):
    expected = collect_multiset(order_books.book_level_changes(spark, sample_dir))
    snapshot_count = spark.read.parquet(f"{sample_dir}/book_snapshots.parquet").count()
    monkeypatch.setattr(series, "_TARGET_SLICE_ROWS", 4 * snapshot_count)
    changes_df = order_books.book_level_changes(spark, sample_dir)
    [shuffle] = re.findall(
        r"hashpartitioning\(snapshot_id#(.*), (\d+)\)", get_physical_plan(changes_df)
    )
    assert "price" not in shuffle[0]
    assert int(shuffle[1]) > 16
    assert collect_multiset(changes_df) == expected


def test_takeover_features_use_many_partitions_per_input_split(
    spark, sample_dir, monkeypatch
):
    physical_plans = []

    def materialize_spy(df):
        physical_plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(takeovers, "materialize", materialize_spy)
    input_bytes = get_size_bytes(spark, f"{sample_dir}/insured_activity.parquet")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(input_bytes)}):
        models.account_takeover_model(spark, sample_dir)
    partition_counts = re.findall(
        r"hashpartitioning\(user_id#\d+, (\d+)\)", physical_plans[-1]
    )
    assert partition_counts and min(map(int, partition_counts)) >= 16
    assert not re.search(r"hashpartitioning\(user_id#.*habit#", "".join(physical_plans))
