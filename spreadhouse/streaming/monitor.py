"""Market monitor: stream order-book responses into the lake and raise spread alerts."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spreadhouse.functions.times import MINUTE, SECOND
from spreadhouse.market.alerts import STANDARD_THRESHOLDS, find_spread_alerts
from spreadhouse.market.lake_jobs import ingest_responses
from spreadhouse.market.quotes import response_quotes
from spreadhouse.schemas import DOUBLE, LONG, SPREAD_ROW, columns_of, schema_of
from spreadhouse.sinks.spread_lake import ROWS_PER_FILE
from spreadhouse.streaming.feeds import batch_name, start, start_batches

_ALERT_SCHEMA = schema_of(response_id=LONG, threshold=DOUBLE, **columns_of(SPREAD_ROW))


def start_spread_monitor(
    responses: DataFrame,
    lake_root: str,
    interval: timedelta | None = 10 * MINUTE,
    rows_per_file: int = ROWS_PER_FILE,
) -> StreamingQuery:
    """Append valid responses for all books to the hourly lake and quarantine the rest.

    Each micro-batch is a regular ingest, so backfills can write to the lake between micro-batches.
    """
    checkpoint = f"{lake_root}/checkpoint/spreads"

    def ingest_batch(batch: DataFrame, batch_no: int) -> None:
        run_name = batch_name(batch.sparkSession, checkpoint, batch_no)
        ingest_responses(batch, lake_root, rows_per_file, run=run_name)

    return start_batches(responses, ingest_batch, checkpoint, interval)


def start_spread_alerts(
    responses: DataFrame,
    root: str,
    thresholds: Iterable[float] = STANDARD_THRESHOLDS,
    interval: timedelta | None = SECOND,
) -> StreamingQuery:
    """Append an alert for every response and every threshold that its spread exceeds."""
    alerts = find_spread_alerts(response_quotes(responses), thresholds).select(
        *_ALERT_SCHEMA.names
    )
    writer = alerts.writeStream.format("parquet").option("path", f"{root}/alerts")
    return start(writer, f"{root}/checkpoint/alerts", interval)


def read_spread_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Read the alerts raised so far."""
    return spark.read.schema(_ALERT_SCHEMA).parquet(f"{root}/alerts")
