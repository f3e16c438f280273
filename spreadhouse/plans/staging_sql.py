"""Expected results of the staging queries, expressed in DuckDB SQL."""

from spreadhouse.plans.shared_sql import (
    CSV_RECORDS,
    SOURCE_RECORDS,
    DIMENSION_MEMBERS,
    RECORD_COLUMNS,
    VALID_FACTS,
)

CSV_SCAN = f"""
WITH {CSV_RECORDS}
SELECT * FROM csv_records WHERE outcome = 'ok'
UNION ALL BY NAME
SELECT file_path, line_no, entity, outcome FROM csv_records WHERE outcome <> 'ok'"""

EXTRACT_TO_STAGE = f"""
WITH {CSV_RECORDS}
SELECT entity, id::VARCHAR AS id,
    strftime(event_timestamp, '%Y-%m-%d %H:%M:%S.%f+0000') AS event_timestamp,
    user_id, amount::VARCHAR AS amount, interface, currency, tx_status, event_name
FROM csv_records WHERE outcome = 'ok'"""

STAGE_BATCH = f"""
WITH {SOURCE_RECORDS},
batches AS (
    SELECT entity, load_no > 1 AS is_second, count(*) AS all_rows,
        count(DISTINCT interface) AS interfaces, count(DISTINCT event_name) AS event_names,
        count(DISTINCT tx_status) AS statuses, count(DISTINCT currency) AS currencies
    FROM delivered GROUP BY ALL),
totals AS (
    SELECT arg_max(all_rows, is_second::INT) FILTER (entity = 'users') AS dim_users,
        arg_max(all_rows, is_second::INT) FILTER (entity = 'deposits') AS fact_deposits,
        arg_max(all_rows, is_second::INT) FILTER (entity = 'withdrawals') AS fact_withdrawals,
        arg_max(all_rows, is_second::INT) FILTER (entity = 'events') AS fact_events,
        sum(interfaces) AS dim_interfaces, sum(event_names) AS dim_events,
        sum(statuses) AS dim_statuses, sum(currencies) AS dim_currencies
    FROM batches)
UNPIVOT (SELECT coalesce(COLUMNS(*), 0)::BIGINT FROM totals)
ON COLUMNS(*) INTO NAME table_name VALUE row_count"""

DIM_CANDIDATES = f"""
WITH {SOURCE_RECORDS}, {DIMENSION_MEMBERS}
SELECT table_name, member_name, count(*) FILTER (load_no > 1) AS source_rows,
    min(load_no) > 1 AS is_new
FROM offered GROUP BY ALL HAVING source_rows > 0"""

CONSTRAINT_VIOLATIONS = f"""
WITH {VALID_FACTS},
kinds AS (
    SELECT *, entity <> 'users' AS is_fact, entity = 'withdrawals' AS is_withdrawal,
        entity IN ('deposits', 'withdrawals') AS is_money,
        user_id NOT IN (SELECT user_id FROM listed) AND user_id IS NOT NULL AS is_unknown
    FROM delivered)
SELECT entity, id, user_id, batch_date, concat_ws(',',
    if(is_withdrawal AND amount IS NULL, 'amount:null', NULL),
    if(is_money AND currency IS NULL, 'currency:null', NULL),
    if(length(currency) > if(is_withdrawal, 8, 5), 'currency:too_long', NULL),
    if(entity = 'events' AND event_name IS NULL, 'event_name:null', NULL),
    if(length(event_name) > 50, 'event_name:too_long', NULL),
    if(is_fact AND event_timestamp IS NULL, 'event_timestamp:null', NULL),
    if(is_fact AND id IS NULL, 'id:null', NULL),
    if(is_withdrawal AND interface IS NULL, 'interface:null', NULL),
    if(length(interface) > 16, 'interface:too_long', NULL),
    if(is_money AND tx_status IS NULL, 'tx_status:null', NULL),
    if(length(tx_status) > 16, 'tx_status:too_long', NULL),
    if(user_id IS NULL, 'user_id:null', NULL),
    if(length(user_id) > if(entity = 'events', 40, 50), 'user_id:too_long', NULL),
    if(is_fact AND is_unknown, 'user_id:unknown', NULL)) AS reasons
FROM kinds WHERE reasons <> ''"""

BATCH_QUALITY_REPORT = f"""
WITH {SOURCE_RECORDS},
marked AS (
    SELECT *,
        id IS NOT NULL AND batch_date > min(batch_date) OVER (PARTITION BY entity, id) AS is_resent,
        batch_date = min(batch_date) OVER (PARTITION BY entity, {RECORD_COLUMNS}) AS is_novel
    FROM delivered WHERE entity <> 'users')
SELECT entity, batch_date, count(*) AS source_rows,
    count(*) - count(DISTINCT ({RECORD_COLUMNS})) AS repeated_rows,
    count(*) FILTER (event_date < batch_date) AS late_rows,
    greatest(max(batch_date - event_date), 0)::INT AS max_delay_days,
    count(*) FILTER (is_resent) AS resent_rows,
    count(*) FILTER (is_resent AND is_novel) AS changed_rows
FROM marked GROUP BY entity, batch_date"""

DATABASE_STAGE_SYNC = """
SELECT user_id, min(batch_date) OVER (PARTITION BY user_id) >= '2022-05-23' AS is_new
FROM exchange_users WHERE length(user_id) <= 50
QUALIFY batch_date >= '2022-05-23'"""

DATABASE_STAGE_LOAD = f"""
WITH {SOURCE_RECORDS}, {DIMENSION_MEMBERS},
members AS (SELECT * FROM offered WHERE length(member_name) <= room),
staged AS (
    SELECT DISTINCT table_name, member_name, entity FROM members
    WHERE load_no > 1 AND entity <> 'users'
    UNION ALL
    SELECT 'dim_users', user_id, entity FROM delivered WHERE load_no > 1 AND entity = 'users')
SELECT 'fact_' || entity AS table_name, {RECORD_COLUMNS}
FROM delivered WHERE load_no > 1 AND entity <> 'users'
UNION ALL BY NAME
SELECT table_name,
    if(table_name = 'dim_users', member_name, NULL) AS user_id,
    if(table_name = 'dim_interfaces', member_name, NULL) AS interface,
    if(table_name = 'dim_currencies', member_name, NULL) AS currency,
    if(table_name = 'dim_statuses', member_name, NULL) AS tx_status,
    if(table_name = 'dim_events', member_name, NULL) AS event_name,
    NOT EXISTS (
        SELECT * FROM members m
        WHERE load_no = 1 AND m.table_name = s.table_name AND m.member_name = s.member_name
    ) AS is_new
FROM staged s"""
