"""Property-based tests that check invariants on generated data."""

import csv
import io
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spreadhouse.market.quotes import price_snapshots
from spreadhouse.schemas import BOOK_SIDE, EXPORT_LINE, INT, schema_of
from spreadhouse.sources.raw_exports import parse_records
from spreadhouse.sources.tables import read_sources
from spreadhouse.warehouse.loader import LoadPolicy, Repeats, load_batch
from spreadhouse.warehouse.model import FACTS, TABLES
from spreadhouse.warehouse.store import Warehouse
from tests.support import collect_multiset, collect_tuples

# Each example is an entire table, so a few examples give enough coverage.
spark_test_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

PRICES = st.lists(st.floats(0, 1e9) | st.sampled_from([math.nan, math.inf]), max_size=6)
FIELDS = st.text(
    st.sampled_from('",\\ #') | st.characters(codec="utf-8", exclude_characters="\r\n")
)


@spark_test_settings
@given(st.lists(st.tuples(PRICES, PRICES), min_size=40, max_size=60))
def test_best_prices_are_max_bid_and_min_ask_regardless_of_order(spark, books):
    def build_levels(prices, step):
        return [(repr(price), None) for price in prices[::step]]

    rows = [
        (n, build_levels(b, step), build_levels(a, step))
        for n, (b, a) in enumerate(books)
        for step in (1, -1)
    ]
    snapshots = spark.createDataFrame(
        rows, schema_of(n=INT, bids=BOOK_SIDE, asks=BOOK_SIDE)
    )
    for n, bid, ask in collect_tuples(price_snapshots(snapshots), "n", "bid", "ask"):
        bids, asks = (filter(math.isfinite, prices) for prices in books[n])
        assert (bid, ask) == (max(bids, default=None), min(asks, default=None))


@spark_test_settings
@given(st.lists(st.tuples(FIELDS, FIELDS), min_size=40, max_size=60))
def test_parse_records_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("note", "user_id"), *records])
    lines = [
        ("f", n, "users", line)
        for n, line in enumerate(buffer.getvalue().split("\n"), start=1)
    ]
    parsed_df = parse_records(spark.createDataFrame(lines, EXPORT_LINE))
    assert collect_multiset(parsed_df, "outcome", "user_id") == Counter(
        ("ok", id_ or None) for _, id_ in records
    )


def test_load_batch_is_lossless_and_idempotent(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    sources = read_sources(spark, odd_dir)
    policy = LoadPolicy(quarantine=True, repeats=Repeats.SKIP_STORED_IDS)
    load_batch(warehouse, sources, 1, policy=policy)
    for fact in FACTS:
        quarantined_count = warehouse.quarantine(fact.entity).read().count()
        assert (
            warehouse.read(fact).count() + quarantined_count
            == sources[fact.entity].count()
        )
    quarantine_reasons = collect_multiset(
        warehouse.quarantine("users").read(), "reasons"
    )
    assert quarantine_reasons == Counter([("user_id:null",), ("user_id:too_long",)])

    tables_before = {
        name: collect_multiset(warehouse.read(spec)) for name, spec in TABLES.items()
    }
    load_batch(warehouse, sources, 2, policy=policy)
    assert {
        name: collect_multiset(warehouse.read(spec)) for name, spec in TABLES.items()
    } == tables_before
