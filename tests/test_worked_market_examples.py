"""Tests for market queries on a few synthetic snapshots with hand-calculated expected rows."""

from datetime import date, timedelta
from decimal import Decimal

from spreadhouse.market import alerts, correlation, levels, rates, summaries
from spreadhouse.market.level_changes import compute_level_changes
from spreadhouse.market.quotes import to_quotes
from spreadhouse.schemas import BOOK_SNAPSHOT
from tests.small_exchange import create_source_dfs
from tests.support import assert_rows, at, create_df

TEN_AM = at("2022-05-23T10:00")
ELEVEN_AM = TEN_AM + timedelta(hours=1)
MICROSECOND = 1e-6


def after(seconds):
    return TEN_AM + timedelta(seconds=seconds)


def make_snapshot(seconds, bids, asks="100", book="btc_mxn", delay=0, sequence_no=None):
    """Build an order book snapshot row.

    ``bids`` and ``asks`` are space-separated ``price*amount`` levels. The amount
    defaults to 1, and ``-`` denotes a null level.
    """

    def parse_levels(text):
        return [
            None if level == "-" else (*level.split("*"), "1")[:2]
            for level in text.split()
        ]

    return (
        book,
        after(seconds + delay),
        after(seconds),
        sequence_no,
        parse_levels(bids),
        parse_levels(asks),
    )


def snapshots(spark, *rows):
    return create_df(spark, [(i, *row) for i, row in enumerate(rows)], BOOK_SNAPSHOT)


def quotes(spark, *rows):
    return to_quotes(snapshots(spark, *rows))


def test_explode_book_levels_preserves_positions_and_malformed_levels(spark):
    assert_rows(
        levels.explode_book_levels(
            snapshots(spark, make_snapshot(0, "9.5*2 - NaN*3", "1e1*n/a"))
        ),
        "side level_no bid_price bid_amount ask_price ask_amount",
        ("bid", 1, 9.5, 2.0, None, None),
        ("bid", 2, None, None, None, None),
        ("bid", 3, None, 3.0, None, None),
        ("ask", 1, None, None, 10.0, None),
    )


def test_book_levels_sort_numerically_and_preserve_order_of_ties(spark):
    assert_rows(
        levels.sort_book_levels(
            snapshots(spark, make_snapshot(0, "9.5*1 x 10.5*2 9.50*3", "11 12"))
        ),
        "side price_rank level_no price amount",
        ("bid", 1, 3, 10.5, 2.0),
        ("bid", 2, 1, 9.5, 1.0),
        ("bid", 3, 4, 9.5, 3.0),
        ("ask", 1, 2, 12.0, 1.0),
        ("ask", 2, 1, 11.0, 1.0),
    )


def test_level_changes_ignore_order_and_sum_volume_by_price(spark, both_plan_sizes):
    snapshots_df = snapshots(
        spark,
        make_snapshot(0, "9*0.1 9.0*0.2 8*1", "10*1 0*5"),
        make_snapshot(1, "8*1 9*3e-1", "10*1 11*0"),
        make_snapshot(99_999, "9*0.4 7*1", ""),
    )
    assert_rows(
        compute_level_changes(snapshots_df),
        "snapshot_id side price old_volume new_volume change_kind",
        (0, "bid", 9.0, 0, Decimal("0.3"), "added"),
        (0, "bid", 8.0, 0, 1, "added"),
        (0, "ask", 10.0, 0, 1, "added"),
        (2, "bid", 9.0, Decimal("0.3"), Decimal("0.4"), "resized"),
        (2, "bid", 8.0, 1, 0, "removed"),
        (2, "bid", 7.0, 0, 1, "added"),
        (2, "ask", 10.0, 1, 0, "removed"),
    )


def test_book_depth_includes_levels_on_band_boundary(spark):
    snapshot = make_snapshot(0, "998*1 995*2 995*4 989*8", "1002*3 1010*10 1003*-1")
    assert_rows(
        levels.compute_book_depth(snapshots(spark, snapshot)),
        "band bid_depth ask_depth bid_share",
        (0.1, 0.0, 0.0, None),
        (0.5, 7.0, 3.0, 0.7),
        (1.0, 7.0, 13.0, 0.35),
    )


def test_fill_cost_handles_partial_level_fill_and_insufficient_liquidity(spark):
    asks = "200*100 100*50 1*0"
    snapshots_df = snapshots(
        spark, make_snapshot(0, "", asks), make_snapshot(0, "", asks, book="btc_usd")
    )
    assert_rows(
        levels.compute_order_fill_cost(snapshots_df),
        "budget spent bought average_price cost_ratio",
        (10_000, 10_000.0, 75.0, 400 / 3, 4 / 3),
        (100_000, 25_000.0, 150.0, 500 / 3, 5 / 3),
    )


def test_spread_bars_use_one_minute_event_time_windows(spark):
    quotes_df = quotes(
        spark,
        make_snapshot(60 - MICROSECOND, "101"),
        make_snapshot(0, "96", sequence_no=1),
        make_snapshot(0, "97", delay=500),
        make_snapshot(60, "99"),
    )
    assert_rows(
        summaries.build_spread_bars(quotes_df),
        "minute_start quotes open_spread high_spread low_spread close_spread mean_spread close_bid",
        (TEN_AM, 3, 3.0, 4.0, -1.0, -1.0, 2.0, 101.0),
        (after(60), 1, 1.0, 1.0, 1.0, 1.0, 1.0, 99.0),
    )


def test_quote_duration_is_capped_at_one_minute_and_split_at_hour_boundary(spark):
    quotes_df = quotes(
        spark,
        make_snapshot(0, "90"),
        make_snapshot(0, "99.5"),
        make_snapshot(3_580, "98"),
        make_snapshot(3_610, "99"),
    )
    assert_rows(
        summaries.compute_time_weighted_spread(quotes_df),
        "hour_start covered_seconds weighted_spread seconds_above_half",
        (TEN_AM, 80.0, (60 * 0.5 + 20 * 2) / 80, 20.0),
        (ELEVEN_AM, 70.0, (10 * 2 + 60 * 1) / 70, 70.0),
    )


def test_feed_coverage_detects_gaps_within_hour_and_out_of_order_rows_across_hours(
    spark,
):
    snapshots_df = snapshots(
        spark,
        make_snapshot(0, "", delay=600, sequence_no=1),
        make_snapshot(0.5, "", delay=600 + MICROSECOND),
        make_snapshot(4, "", sequence_no=5),
        make_snapshot(3_600, "", sequence_no=4),
    )
    assert_rows(
        summaries.compute_feed_coverage(snapshots_df),
        "hour_start snapshots seconds_seen longest_gap_seconds late_snapshots out_of_order",
        (TEN_AM, 3, 2, 3, 1, 1),
        (ELEVEN_AM, 1, 1, 0, 0, 1),
    )


def test_alert_episode_continues_across_exactly_one_minute_gap_and_invalid_snapshot(
    spark,
):
    quotes_df = quotes(
        spark,
        make_snapshot(3_570, "98"),
        make_snapshot(3_600, ""),
        make_snapshot(3_630, "97"),
        make_snapshot(3_690 + MICROSECOND, "98"),
        make_snapshot(3_691, "99"),
        make_snapshot(3_692, "96"),
    )
    assert_rows(
        alerts.build_alert_episodes(quotes_df, thresholds=[1.0]),
        "first_snapshot_id ended_at quotes peak_spread",
        (0, after(3_630), 2, 3.0),
        (3, after(3_690 + MICROSECOND), 1, 2.0),
        (5, after(3_692), 1, 4.0),
    )


def test_correlation_requires_three_shared_minutes_and_nonzero_variance(spark):
    bids_by_book = {
        "a": (99, 98, 97),
        "b": (99, 97, 98),
        "flat": (99, 99, 99),
        "short": (99, 98),
    }
    rows = [
        make_snapshot(60 * minute, str(bid), book=book)
        for book, bids in bids_by_book.items()
        for minute, bid in enumerate(bids)
    ]
    assert_rows(
        correlation.compute_spread_correlation(
            quotes(spark, *rows, make_snapshot(1, "99.9", book="a"))
        ),
        "book_a book_b shared_minutes correlation",
        ("a", "b", 3, 0.5),
        ("a", "flat", 3, None),
        ("b", "flat", 3, None),
    )


def test_cross_rate_accepts_legs_up_to_ten_seconds_old(spark):
    quotes_df = quotes(
        spark,
        make_snapshot(0, "4", "5", book="btc_usd"),
        make_snapshot(5, "20", "21", book="usd_mxn"),
        make_snapshot(5, "105", "110"),
        make_snapshot(10, "106", "110"),
        make_snapshot(10 + MICROSECOND, "106", "110"),
    )
    assert_rows(
        rates.compute_cross_rate_gaps(quotes_df),
        "snapshot_id implied_bid implied_ask has_gap",
        (2, 80.0, 105.0, False),
        (3, 80.0, 105.0, True),
    )


def test_best_conversion_route_can_be_longer_than_shortest_path(spark):
    quotes_df = quotes(
        spark,
        make_snapshot(0, "1", "1", book="usd_mxn"),
        make_snapshot(1, "20", "25", book="usd_mxn"),
        make_snapshot(0, "4", "5", book="btc_usd"),
        make_snapshot(0, "70", "90"),
        make_snapshot(0, "1", "2", book="usd_ars"),
    )
    quote_date = date(2022, 5, 23)
    assert_rows(
        rates.find_best_conversion_routes(quotes_df),
        "quote_date currency best_rate fewest_steps",
        (quote_date, "usd", 20.0, 1),
        (quote_date, "btc", 80.0, 1),
        (quote_date, "ars", 10.0, 2),
    )


def test_deposit_valuation_uses_latest_bid_as_of_deposit_time(spark):
    records = [
        "1,2022-05-23 09:59:59.999999,u1,2,btc,complete",
        "2,2022-05-23 10:00:00,u1,2,btc,complete",
        "3,2022-06-30,u1,2,btc,complete",
        "4,2022-06-30,u1,2,mxn,complete",
        "5,2022-06-30,u1,2,btc,failed",
    ]
    deposits_df = create_source_dfs(spark, {"deposits": records})["deposits"]
    assert_rows(
        rates.compute_deposit_valuation(
            deposits_df, quotes(spark, make_snapshot(0, "90"), make_snapshot(1, "95"))
        ),
        "id rate quoted_at value_mxn",
        (1, None, None, None),
        (2, 90.0, TEN_AM, 180.0),
        (3, 95.0, after(1), 190.0),
        (4, 1.0, None, 2.0),
    )
