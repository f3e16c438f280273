"""Expected final results of the streaming queries, expressed in DuckDB SQL."""

from spreadhouse.plans.lakes_sql import SPREAD_LAKE_INGEST
from spreadhouse.plans.shared_sql import (
    ALERT_THRESHOLDS,
    SOURCE_RECORDS,
    QUOTES,
    RECORD_COLUMNS,
    RESPONSES,
    VALID_FACTS,
)

STREAM_SPREADS = SPREAD_LAKE_INGEST

STREAM_SPREAD_ALERTS = f"""
WITH {RESPONSES}
SELECT response_id, threshold, orderbook_timestamp, book, bid, ask, spread
FROM response_quotes JOIN {ALERT_THRESHOLDS} ON spread > threshold"""

STREAM_BATCHES = """
SELECT snapshot_id, book,
    row_number() OVER (PARTITION BY book ORDER BY received_at, snapshot_id) AS observation_no,
    (observation_no - 1) // 600 AS batch_no, observation_no % 600 = 1 AS opens_batch
FROM book_snapshots"""

STREAM_ALERT_CHANGES = f"""
WITH {QUOTES},
fresh AS (
    SELECT * FROM quotes
    QUALIFY orderbook_timestamp
        = max(orderbook_timestamp) OVER (PARTITION BY book ORDER BY arrived_at, snapshot_id))
SELECT snapshot_id, threshold, book, orderbook_timestamp, spread,
    if(spread > threshold, 'raised', 'cleared') AS alert_state
FROM (SELECT *, unnest([0.1, 0.5, 1.0]::DOUBLE[]) AS threshold FROM fresh)
QUALIFY alert_state <> lag(alert_state, 1, 'cleared')
    OVER (PARTITION BY book, threshold ORDER BY arrived_at, snapshot_id)"""

STREAM_DEDUP = f"""
WITH {QUOTES}
SELECT book, date_trunc('second', orderbook_timestamp) AS second_start,
    snapshot_id, bid, ask, spread
FROM quotes
QUALIFY row_number() OVER (PARTITION BY book, second_start ORDER BY arrived_at, snapshot_id) = 1"""

STREAM_WINDOW_SPREAD = f"""
WITH {QUOTES}
SELECT book, time_bucket(INTERVAL 10 MINUTES, orderbook_timestamp) AS window_start,
    count(*) AS quotes, max(bid) AS pooled_bid, min(ask) AS pooled_ask,
    (pooled_ask - pooled_bid) * 100 / pooled_ask AS pooled_spread
FROM quotes GROUP BY book, window_start"""

STREAM_WAREHOUSE_LOAD_WITHOUT_KEYS = f"""
WITH {VALID_FACTS}
SELECT DISTINCT id, event_timestamp, user_id, event_name FROM valid WHERE entity = 'events'"""

STREAM_DEPOSIT_TOTALS = f"""
WITH {SOURCE_RECORDS},
once AS (
    SELECT DISTINCT {RECORD_COLUMNS}, event_date FROM delivered
    WHERE entity = 'deposits' AND tx_status = 'complete'
        AND event_date IS NOT NULL AND currency IS NOT NULL)
SELECT currency, event_date, count(*) AS deposit_count, coalesce(sum(amount), 0) AS total_amount
FROM once GROUP BY ALL"""

STREAM_ACTIVE_USERS = f"""
WITH {SOURCE_RECORDS}
SELECT event_date, count(DISTINCT user_id) FILTER (entity = 'deposits') AS depositors,
    count(DISTINCT user_id) FILTER (entity = 'withdrawals') AS withdrawers,
    count(DISTINCT user_id) AS active_users
FROM qualifying GROUP BY ALL"""

STREAM_LAST_LOGIN = f"""
WITH {SOURCE_RECORDS}
SELECT user_id, max(event_timestamp) AS last_login_at,
    first(event_name ORDER BY event_timestamp DESC, event_name) AS login_name,
    count(*) AS login_count
FROM logins GROUP BY ALL"""

STREAM_WITHDRAWALS_WITHOUT_LOGIN = f"""
WITH {SOURCE_RECORDS}
SELECT id, user_id, event_timestamp, amount, currency, interface
FROM delivered w
WHERE entity = 'withdrawals' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
    AND NOT EXISTS (
        SELECT 1 FROM logins l
        WHERE l.user_id = w.user_id
            AND l.event_timestamp BETWEEN w.event_timestamp - INTERVAL 1 HOUR
                AND w.event_timestamp)"""
