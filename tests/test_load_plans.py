"""Load queries match their reference SQL and assign valid surrogate and foreign keys."""

from importlib import import_module
from typing import NamedTuple

import pytest

from spreadhouse.plans import loads, streams
from tests.support import assert_matches_sql


class KeySpec(NamedTuple):
    """A result's surrogate key, the table-name column that scopes it, and its foreign keys."""

    own: str
    table: str | None = None
    foreign: tuple[tuple[str, str], ...] = ()


TRANSACTION_FOREIGN_KEYS = (
    ("user_id", "user_sk"),
    ("currency", "currency_sk"),
    ("tx_status", "status_sk"),
)
EVENT_FOREIGN_KEYS = (("user_id", "user_sk"), ("event_name", "event_dim_sk"))

KEY_SPECS = {
    loads.warehouse_load: KeySpec("sk", "table_name"),
    loads.warehouse_backfill: KeySpec("sk", "table_name"),
    loads.incremental_load: KeySpec("sk", "entity"),
    loads.dim_lookups_load: KeySpec("sk", "table_name"),
    loads.dim_users_load: KeySpec("user_sk"),
    loads.fact_deposits_load: KeySpec("deposit_sk", foreign=TRANSACTION_FOREIGN_KEYS),
    loads.fact_withdrawals_load: KeySpec(
        "withdrawal_sk",
        foreign=(*TRANSACTION_FOREIGN_KEYS, ("interface", "interface_sk")),
    ),
    loads.fact_events_load: KeySpec("event_sk", foreign=EVENT_FOREIGN_KEYS),
    streams.stream_warehouse_load: KeySpec("event_sk", foreign=EVENT_FOREIGN_KEYS),
}


@pytest.mark.parametrize("plan", KEY_SPECS)
def test_load_matches_sql_and_assigns_valid_keys(spark, plan_runs, plan):
    data_dir, runs = plan_runs
    loaded_df = runs[plan].result()
    key_spec = KEY_SPECS[plan]
    sql_module = import_module(f"{plan.__module__}_sql")
    statement = getattr(sql_module, f"{plan.__name__.upper()}_WITHOUT_KEYS")
    key_columns = [key_spec.own, *dict(key_spec.foreign).values()]
    assert_matches_sql(loaded_df, statement, data_dir, besides=key_columns)

    loaded_pdf = loaded_df.drop("event_timestamp", "amount").toPandas()
    for name, table in (
        loaded_pdf.groupby(key_spec.table) if key_spec.table else [(None, loaded_pdf)]
    ):
        assert sorted(table[key_spec.own]) == list(range(1, len(table) + 1))
        if "load_no" in table:
            assert table.sort_values(key_spec.own).load_no.is_monotonic_increasing
        if plan is loads.warehouse_load:
            assert spark.table(name).count() == len(table)
    for natural_key, foreign_key in key_spec.foreign:
        pairs = loaded_pdf[[natural_key, foreign_key]].drop_duplicates()
        assert (
            pairs[natural_key].is_unique
            and pairs[foreign_key].is_unique
            and (pairs[foreign_key] > 0).all()
        )
