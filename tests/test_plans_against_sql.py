"""Every deterministic query in the catalog matches its reference SQL."""

from importlib import import_module

import pytest

from spreadhouse.plans.catalog import PLANS
from tests.support import assert_matches_sql

SQL_BY_PLAN = {
    plan: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(plan_runs, plan):
    data_dir, runs = plan_runs
    assert_matches_sql(runs[plan].result(), SQL_BY_PLAN[plan], data_dir)
