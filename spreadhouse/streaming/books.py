"""Stateful streaming jobs over order-book snapshots.

There are few books and the stream can be heavily skewed toward one, so these jobs avoid stateful
functions that would send all of a book's rows to one task. Per-book state is instead a small table
written with every micro-batch, and the micro-batch itself is processed in slices.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadhouse.functions.prices import spread_percent
from spreadhouse.functions.times import (
    MINUTE,
    SECOND,
    to_interval_string,
    floor_timestamp,
    utc_date,
)
from spreadhouse.market.alerts import STANDARD_THRESHOLDS, threshold_array
from spreadhouse.market.batches import BATCH_SIZE, batch_number
from spreadhouse.market.quotes import ARRIVAL_ORDER, TIMESTAMP_COL, to_quotes
from spreadhouse.operators.frames import union_all
from spreadhouse.operators.series import Series
from spreadhouse.schemas import BOOLEAN, DATE, DOUBLE, TIMESTAMP, LONG, TEXT, schema_of
from spreadhouse.sinks.load_table import LoadTable
from spreadhouse.sinks.merge_table import MergeTable
from spreadhouse.storage import materialize
from spreadhouse.streaming.feeds import start_batches


def observations_table(spark: SparkSession, root: str) -> LoadTable:
    """Return the output table of :func:`start_observation_counter`."""
    schema = schema_of(
        snapshot_id=LONG,
        book=TEXT,
        observation_no=LONG,
        batch_no=LONG,
        opens_batch=BOOLEAN,
    )
    return LoadTable(spark, f"{root}/observations", schema)


def start_observation_counter(
    snapshots: DataFrame,
    root: str,
    batch_size: int = BATCH_SIZE,
    interval: timedelta | None = MINUTE,
) -> StreamingQuery:
    """Number each book's snapshots by arrival and assign them to batches of ``batch_size``."""
    spark = snapshots.sparkSession
    observations = observations_table(spark, root)
    counters = LoadTable(spark, f"{root}/counters", schema_of(book=TEXT, seen=LONG))

    def number_snapshots(batch: DataFrame, batch_no: int) -> None:
        new_snapshots = batch.select("book", *ARRIVAL_ORDER, F.lit(1).alias("seen"))
        # A stored counter has a null arrival time, so it sorts before the book's new rows.
        series = Series.of(
            union_all([new_snapshots, counters.read_previous(batch_no)]),
            ["book"],
            ARRIVAL_ORDER,
        )
        observation_no = F.col("observation_no")
        opens_batch = (observation_no - 1) % batch_size == 0
        numbered = series.up_to(observation_no=(F.sum, F.col("seen"))).rows.withColumns(
            {
                "batch_no": batch_number(observation_no, batch_size),
                "opens_batch": opens_batch,
            }
        )
        observations.append(numbered.filter(F.col("snapshot_id").isNotNull()), batch_no)
        counters.append(
            series.rows.groupBy("book").agg(F.sum("seen").alias("seen")), batch_no
        )

    return start_batches(
        snapshots, number_snapshots, f"{root}/checkpoint/observations", interval
    )


def alert_changes_table(spark: SparkSession, root: str) -> LoadTable:
    """Return the output table of :func:`start_alert_changes`."""
    schema = schema_of(
        snapshot_id=LONG,
        threshold=DOUBLE,
        book=TEXT,
        orderbook_timestamp=TIMESTAMP,
        spread=DOUBLE,
        alert_state=TEXT,
    )
    return LoadTable(spark, f"{root}/alert_changes", schema)


def start_alert_changes(
    snapshots: DataFrame,
    root: str,
    thresholds: Iterable[float] = STANDARD_THRESHOLDS,
    interval: timedelta | None = 10 * SECOND,
) -> StreamingQuery:
    """Emit ``raised`` when a book's spread exceeds a threshold and ``cleared`` when it drops back.

    A quote older than one already seen for its book is stale and does not change the alert state.
    """
    spark = snapshots.sparkSession
    changes = alert_changes_table(spark, root)
    quote_schema = schema_of(book=TEXT, orderbook_timestamp=TIMESTAMP, spread=DOUBLE)
    current_quotes = LoadTable(spark, f"{root}/current_quotes", quote_schema)
    threshold_values = threshold_array(thresholds)

    def detect_transitions(batch: DataFrame, batch_no: int) -> None:
        # The current quote is the latest by event time, with ties broken by latest arrival. The
        # stored quote has a null arrival time, so it sorts before the new rows.
        sortable_quote = F.struct(TIMESTAMP_COL, *ARRIVAL_ORDER, "spread")
        series = Series.of(
            union_all([batch, current_quotes.read_previous(batch_no)]),
            ["book"],
            ARRIVAL_ORDER,
        )
        is_stale = F.coalesce(
            F.col(TIMESTAMP_COL) < F.col(f"previous.{TIMESTAMP_COL}"), F.lit(False)
        )
        is_raised = F.col("spread") > F.col("threshold")
        was_raised = F.coalesce(
            F.col("previous.spread") > F.col("threshold"), F.lit(False)
        )
        transitions = (
            series.before(previous=(F.max, sortable_quote))
            .rows.filter(F.col("snapshot_id").isNotNull() & ~is_stale)
            .withColumn("threshold", F.explode(threshold_values))
            .filter(is_raised != was_raised)
            .withColumn("alert_state", F.when(is_raised, "raised").otherwise("cleared"))
        )
        changes.append(transitions, batch_no)
        latest_quotes = series.rows.groupBy("book").agg(
            F.max(sortable_quote).alias("quote")
        )
        current_quotes.append(latest_quotes.select("book", "quote.*"), batch_no)

    quotes = to_quotes(snapshots).select(*quote_schema.names, *ARRIVAL_ORDER)
    return start_batches(
        quotes, detect_transitions, f"{root}/checkpoint/alert_changes", interval
    )


def per_second_quotes_table(spark: SparkSession, root: str) -> LoadTable:
    """Return the output table of :func:`start_one_quote_per_second`."""
    schema = schema_of(
        book=TEXT,
        second_start=TIMESTAMP,
        snapshot_id=LONG,
        bid=DOUBLE,
        ask=DOUBLE,
        spread=DOUBLE,
        event_date=DATE,
    )
    return LoadTable(spark, f"{root}/second_quotes", schema)


def start_one_quote_per_second(
    snapshots: DataFrame,
    root: str,
    max_lateness: timedelta | None = None,
    interval: timedelta | None = MINUTE,
) -> StreamingQuery:
    """Deduplicate quotes by book and second, keeping the first to arrive regardless of lateness.

    With ``max_lateness``, deduplication uses watermarked streaming state instead of a table lookup.
    Quotes behind the watermark are dropped, and an arbitrary one is kept among duplicates in the
    same micro-batch.
    """
    table = per_second_quotes_table(snapshots.sparkSession, root)
    dedup_keys = ["book", "second_start", "event_date"]

    def deduplicate_and_append(batch: DataFrame, batch_no: int) -> None:
        first_quotes = (
            batch.groupBy(*dedup_keys)
            .agg(F.min("quote").alias("quote"))
            .select(*dedup_keys, "quote.*")
        )
        table.append(table.unseen(first_quotes, dedup_keys), batch_no)

    def append_batch(batch: DataFrame, batch_no: int) -> None:
        # Materialize even an already stored batch: Spark only updates state if it is computed.
        table.append(materialize(batch), batch_no)

    quotes = to_quotes(snapshots).select(
        "book",
        floor_timestamp(TIMESTAMP_COL, SECOND).alias("second_start"),
        utc_date(TIMESTAMP_COL).alias("event_date"),
        F.struct(*ARRIVAL_ORDER, "bid", "ask", "spread").alias("quote"),
    )
    checkpoint = f"{root}/checkpoint/second_quotes"
    if max_lateness is None:
        return start_batches(quotes, deduplicate_and_append, checkpoint, interval)
    watermarked = quotes.withWatermark("second_start", to_interval_string(max_lateness))
    deduplicated = watermarked.dropDuplicates(dedup_keys).select(*dedup_keys, "quote.*")
    return start_batches(deduplicated, append_batch, checkpoint, interval)


def window_spreads_table(spark: SparkSession, root: str) -> MergeTable:
    """Return the output table of :func:`start_window_spreads`."""
    schema = schema_of(
        book=TEXT,
        window_start=TIMESTAMP,
        quotes=LONG,
        pooled_bid=DOUBLE,
        pooled_ask=DOUBLE,
        pooled_spread=DOUBLE,
        event_date=DATE,
    )
    path = f"{root}/window_spreads"
    return MergeTable(
        spark, path, schema, key=("book", "window_start"), partition="event_date"
    )


def start_window_spreads(
    snapshots: DataFrame,
    root: str,
    period: timedelta = 10 * MINUTE,
    max_lateness: timedelta | None = None,
    interval: timedelta | None = MINUTE,
) -> StreamingQuery:
    """Maintain each book's quote count and pooled spread per tumbling window of ``period``.

    State is one small row per book and window. Setting ``max_lateness`` adds a watermark, which
    lets Spark evict the state of old windows and drop quotes that arrive later than that.
    """
    table = window_spreads_table(snapshots.sparkSession, root)
    quotes = to_quotes(snapshots)
    if max_lateness is not None:
        quotes = quotes.withWatermark(TIMESTAMP_COL, to_interval_string(max_lateness))
    windows = (
        quotes.groupBy("book", F.window(TIMESTAMP_COL, to_interval_string(period)))
        .agg(
            F.count("*").alias("quotes"),
            F.max("bid").alias("pooled_bid"),
            F.min("ask").alias("pooled_ask"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "event_date": utc_date("window.start"),
                "pooled_spread": spread_percent(
                    F.col("pooled_bid"), F.col("pooled_ask")
                ),
            }
        )
    )
    checkpoint = f"{root}/checkpoint/window_spreads"
    return start_batches(
        windows, lambda updates, _: table.upsert(updates), checkpoint, interval
    )
