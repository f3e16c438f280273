"""Dates, thresholds and batch boundaries used by the predefined queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.functions.times import DAY
from spreadhouse.market.alerts import STANDARD_THRESHOLDS

HISTORY_START = date(2021, 4, 1)
REPORT_DAY = date(2022, 5, 23)
MONTH_BEFORE_REPORT = date(2022, 4, 23)

# Boundary between two consecutive order-book collection runs.
COLLECTOR_RESTART = datetime(2022, 5, 22, 23, 59, 45, tzinfo=timezone.utc)
# Cutover from the backfill to the live monitor.
MONITOR_START = datetime(2022, 5, 23, 0, 0, 10, tzinfo=timezone.utc)

# Defines three loads: before, on and after the report day.
INCREMENTAL_LOAD_BOUNDARIES = (REPORT_DAY, REPORT_DAY + DAY)

ALERT_THRESHOLDS = (*STANDARD_THRESHOLDS, 0.25)


def build_range_filters(
    column_name: str, boundaries: Sequence[date | datetime]
) -> list[Column]:
    """Build filters that split ``column_name`` into ``[start, end)`` ranges at ``boundaries``."""
    column = F.col(column_name)
    bounded_filters = [
        (column >= start) & (column < end)
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return [column < boundaries[0], *bounded_filters, column >= boundaries[-1]]


def collection_run_filters() -> list[Column]:
    """Return filters for the rows received before and after the collector restart."""
    return build_range_filters("received_at", [COLLECTOR_RESTART])


def loads(
    sources: Mapping[str, DataFrame],
    boundaries: Sequence[date] = INCREMENTAL_LOAD_BOUNDARIES,
) -> dict[int, dict[str, DataFrame]]:
    """Split the sources by ``batch_date`` into batches keyed by load number, starting at 1."""
    return {
        load_no: {entity: df.filter(range_filter) for entity, df in sources.items()}
        for load_no, range_filter in enumerate(
            build_range_filters("batch_date", boundaries), start=1
        )
    }
