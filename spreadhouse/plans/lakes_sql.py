"""DuckDB reference SQL for the lake queries."""

from spreadhouse.plans.order_books_sql import POOLED_SPREAD
from spreadhouse.plans.shared_sql import (
    ALERT_THRESHOLDS,
    LAKE_PARTITION_COLUMNS,
    LAKE_ROWS,
    QUOTES,
    RESPONSES,
    SPREAD,
    TIME_ORDER,
)

_SPREAD_COLUMNS = "orderbook_timestamp, book, bid, ask, spread"

SPREAD_LAKE_INGEST = f"WITH {RESPONSES} SELECT {_SPREAD_COLUMNS}, {LAKE_PARTITION_COLUMNS} FROM response_quotes"

SPREAD_LAKE_LIFECYCLE = f"""
SELECT *, count(*) AS stored_rows FROM ({SPREAD_LAKE_INGEST}) GROUP BY ALL"""

LAKE_APPEND_RESUME = f"""
WITH {QUOTES},
batched AS (
    SELECT *, {LAKE_PARTITION_COLUMNS}, arrived_at >= '2022-05-22 23:59:45' AS second_run,
        (row_number() OVER (PARTITION BY book, second_run ORDER BY {TIME_ORDER}) - 1) // 600
            AS batch_no
    FROM observations)
SELECT {_SPREAD_COLUMNS}, lake_day, lake_hour,
    dense_rank() OVER (PARTITION BY book, lake_day, lake_hour ORDER BY second_run, batch_no)::INT
        - 1 AS file_no
FROM batched WHERE spread IS NOT NULL"""

POOLED_SPREAD_LAKE = f"""
SELECT book, date_trunc('minute', orderbook_timestamp) AS minute_start, orderbook_timestamp,
    snapshots, bid, ask, spread
FROM ({POOLED_SPREAD})
QUALIFY pool_no = max(pool_no) OVER (PARTITION BY book, minute_start)"""

LAKE_SINK_MINUTE = f"""
WITH {QUOTES}
SELECT book, date_trunc('minute', orderbook_timestamp) AS minute_start, orderbook_timestamp,
    bid, ask, spread
FROM quotes
QUALIFY row_number() OVER (
    PARTITION BY book, minute_start ORDER BY arrived_at DESC, snapshot_id DESC) = 1"""

LAKE_SCAN = f"""
WITH {LAKE_ROWS},
filed AS (
    SELECT lower(folder.book) AS lake_book, folder.day AS lake_day, folder.hour AS lake_hour, {_SPREAD_COLUMNS}
    FROM lake_rows)
SELECT 'book' AS scan_name, * FROM filed WHERE lake_book = 'usd_mxn'
UNION ALL SELECT 'day', * FROM filed WHERE lake_day = '20211224'
UNION ALL SELECT 'hour', * FROM filed WHERE lake_hour = '23'
UNION ALL SELECT 'book_day_hour', * FROM filed
    WHERE lake_book = 'xrp_usd' AND lake_day = '20211224' AND lake_hour = '00'"""

LAKE_COMPACTION = f"WITH {LAKE_ROWS} SELECT DISTINCT {_SPREAD_COLUMNS}, {LAKE_PARTITION_COLUMNS} FROM lake_rows"

LAKE_AUDIT = f"""
WITH {LAKE_ROWS}
SELECT file_path,
    bool_or(line_no = 1 AND line = 'timestamp,book,bid,ask,spread') AS has_header,
    count(*) FILTER (is_row) AS lake_rows,
    count(*) FILTER (NOT is_row AND line NOT IN ('', 'timestamp,book,bid,ask,spread'))
        AS unreadable_lines,
    count(*) FILTER (is_row) - count(DISTINCT ({_SPREAD_COLUMNS})) FILTER (is_row) AS repeated_rows,
    count(*) FILTER (
        is_row AND strftime(orderbook_timestamp, '%Y%m%d%H') <> folder.day || folder.hour)
        AS misfiled_rows,
    count(*) FILTER (is_row AND (ask = 0 OR abs(spread - {SPREAD}) > 1e-9)) AS wrong_spreads
FROM lake_lines GROUP BY file_path"""

SPREAD_ALERTS = f"""
WITH {LAKE_ROWS}
SELECT threshold, {_SPREAD_COLUMNS} FROM lake_rows JOIN {ALERT_THRESHOLDS} ON spread > threshold"""
