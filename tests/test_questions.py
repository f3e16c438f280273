"""Test the business queries against hand-computed results, on both sources and the warehouse."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from spreadhouse.storage import materialize
from spreadhouse.warehouse import questions
from spreadhouse.warehouse.loader import load_batch
from spreadhouse.warehouse.questions import Activity
from spreadhouse.warehouse.store import Warehouse
from tests.small_exchange import DAY, create_source_dfs
from tests.support import collect_multiset, get_physical_plan, collect_tuples

INACTIVE_DAY = date(2020, 1, 1)


@pytest.fixture(scope="module")
def sources(spark):
    return {entity: materialize(df) for entity, df in create_source_dfs(spark).items()}


@pytest.fixture(scope="module")
def stored(spark, sources, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    load_batch(warehouse, sources, 1)
    return Activity.from_warehouse(warehouse)


@pytest.fixture(params=["sources", "warehouse"])
def activity(request, sources, stored):
    return stored if request.param == "warehouse" else Activity.from_sources(sources)


def test_active_users_require_only_one_transaction_type(activity):
    assert collect_tuples(questions.active_users(activity, DAY)) == [(DAY, 3)]
    assert collect_tuples(questions.active_users(activity, INACTIVE_DAY)) == [
        (INACTIVE_DAY, 0)
    ]


def test_active_user_pairs_are_distinct_and_require_both_transaction_types(activity):
    assert collect_tuples(questions.active_user_pairs(activity, DAY)) == [(DAY, 8)]
    assert collect_tuples(questions.active_user_pairs(activity, INACTIVE_DAY)) == [
        (INACTIVE_DAY, 0)
    ]


def test_failed_deposits_count_unless_only_complete_is_set(activity):
    assert sorted(collect_tuples(questions.users_without_deposits(activity))) == [
        ("u4",),
        ("u5",),
    ]
    never_completed_df = questions.users_without_deposits(activity, only_complete=True)
    assert sorted(collect_tuples(never_completed_df)) == [("u3",), ("u4",), ("u5",)]


def test_frequent_depositors_uses_inclusive_minimum_and_sorts_by_count(activity):
    assert collect_tuples(questions.frequent_depositors(activity, DAY)) == [("u1", 5)]
    assert (
        collect_tuples(questions.frequent_depositors(activity, DAY, min_deposits=6))
        == []
    )
    assert collect_tuples(questions.frequent_depositors(activity, DAY, 1)) == [
        ("u2", 1),
        ("u1", 5),
    ]


def test_last_login_filters_by_user(activity):
    assert collect_tuples(questions.last_login(activity, "u1")) == [("u1", DAY)]
    assert collect_tuples(questions.last_login(activity, "u2")) == []


def test_login_count_date_range_is_inclusive(activity):
    assert collect_tuples(
        questions.login_count(activity, date(2022, 4, 23), DAY, "u1")
    ) == [("u1", 2)]
    assert (
        collect_tuples(questions.login_count(activity, date(2022, 4, 23), DAY, "u2"))
        == []
    )


def test_currencies_are_counted_regardless_of_amount(activity):
    assert collect_tuples(questions.deposit_currencies(activity, DAY)) == [(DAY, 3)]
    assert collect_tuples(questions.withdrawal_currencies(activity, DAY)) == [(DAY, 2)]
    assert collect_tuples(questions.deposit_currencies(activity, INACTIVE_DAY)) == [
        (INACTIVE_DAY, 0)
    ]


def test_deposit_totals_are_exact_and_null_without_deposits(activity):
    assert collect_multiset(questions.deposit_total(activity, day=DAY)) == Counter(
        [
            ("mxn", DAY, Decimal("115.5")),
            ("btc", DAY, Decimal("1e-8")),
            ("usd", DAY, Decimal(0)),
        ]
    )
    assert collect_tuples(questions.deposit_total(activity, "eth", DAY)) == [
        ("eth", DAY, None)
    ]


def test_daily_warehouse_query_prunes_partitions_and_avoids_joins(stored):
    plan = get_physical_plan(questions.deposit_total(stored, "mxn", DAY))
    assert "Join" not in plan
    assert "2022-05-01" in plan.split("PartitionFilters")[1].splitlines()[0]
