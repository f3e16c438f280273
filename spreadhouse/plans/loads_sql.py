"""DuckDB reference SQL for the load queries.

Surrogate key assignment order is unspecified, so the ``*_WITHOUT_KEYS`` statements omit the
surrogate key columns.
"""

from spreadhouse.plans.shared_sql import (
    CSV_RECORDS,
    SOURCE_RECORDS,
    DIMENSION_MEMBERS,
    RECORD_COLUMNS,
    VALID_FACTS,
    VALIDATION,
)

WAREHOUSE_LOAD_WITHOUT_KEYS = f"""
WITH {VALID_FACTS}, {DIMENSION_MEMBERS}
SELECT 'fact_' || entity AS table_name, {RECORD_COLUMNS} FROM valid
UNION ALL BY NAME
SELECT DISTINCT table_name,
    if(table_name = 'dim_users', member_name, NULL) AS user_id,
    if(table_name = 'dim_interfaces', member_name, NULL) AS interface,
    if(table_name = 'dim_currencies', member_name, NULL) AS currency,
    if(table_name = 'dim_statuses', member_name, NULL) AS tx_status,
    if(table_name = 'dim_events', member_name, NULL) AS event_name
FROM offered WHERE length(member_name) <= room"""

WAREHOUSE_LOAD_STRICT = f"""
WITH {VALID_FACTS},
batches AS (
    SELECT batch_date, count(*) AS source_rows FROM delivered WHERE entity <> 'users' GROUP BY ALL),
passed AS (SELECT batch_date, count(*) AS valid_rows FROM valid GROUP BY ALL)
SELECT batch_date, source_rows, source_rows - coalesce(valid_rows, 0) AS invalid_rows,
    invalid_rows = 0 AS accepted, if(accepted, source_rows, 0) AS loaded_rows
FROM batches LEFT JOIN passed USING (batch_date)"""

WAREHOUSE_BACKFILL_WITHOUT_KEYS = f"""
WITH {VALID_FACTS},
report_day AS (
    SELECT count(*) > (SELECT count(*) FROM valid WHERE load_no = 2) AS is_refused
    FROM delivered WHERE load_no = 2 AND entity <> 'users'),
stored AS (
    SELECT 'fact_' || entity AS table_name, if(load_no = 2 AND is_refused, 4, load_no) AS load_no,
        {RECORD_COLUMNS}
    FROM valid, report_day),
members AS (
    SELECT 'dim_events' AS table_name, min(load_no) AS load_no, event_name FROM stored GROUP BY ALL
    UNION ALL BY NAME SELECT 'dim_interfaces' AS table_name, min(load_no) AS load_no, interface
        FROM stored GROUP BY ALL
    UNION ALL BY NAME SELECT 'dim_statuses' AS table_name, min(load_no) AS load_no, tx_status
        FROM stored GROUP BY ALL
    UNION ALL BY NAME SELECT 'dim_currencies' AS table_name, min(load_no) AS load_no, currency
        FROM stored GROUP BY ALL)
SELECT * FROM stored UNION ALL BY NAME
SELECT * FROM members WHERE coalesce(event_name, interface, tx_status, currency) IS NOT NULL"""

_FIRST_LISTINGS = (
    "listings AS (SELECT user_id, min(load_no) AS listed_in FROM listed GROUP BY ALL)"
)

INCREMENTAL_LOAD_WITHOUT_KEYS = f"""
WITH {VALID_FACTS}, {_FIRST_LISTINGS}
SELECT entity, load_no, {RECORD_COLUMNS}
FROM well_formed JOIN listings USING (user_id) WHERE listed_in <= load_no
QUALIFY load_no = min(load_no) OVER (PARTITION BY entity, id)"""

CSV_TO_WAREHOUSE = f"""
WITH {CSV_RECORDS},
delivered AS (SELECT * FROM csv_records WHERE outcome = 'ok'), {VALIDATION}
SELECT entity, {RECORD_COLUMNS} FROM valid"""

WAREHOUSE_EXPORT = f"""
WITH stored AS ({WAREHOUSE_LOAD_WITHOUT_KEYS}),
table_names AS (
    SELECT unnest(['dim_users', 'dim_events', 'dim_interfaces', 'dim_statuses', 'dim_currencies',
        'fact_deposits', 'fact_withdrawals', 'fact_events']) AS table_name)
SELECT table_name, count(stored.table_name) AS row_count, sum(amount) AS total_amount,
    min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
FROM table_names LEFT JOIN stored USING (table_name) GROUP BY table_name"""

QUARANTINE_REPLAY = f"""
WITH {VALID_FACTS}, {_FIRST_LISTINGS}
SELECT entity, id, event_timestamp, user_id, load_no AS received_load, listed_in AS released_load
FROM well_formed LEFT JOIN listings USING (user_id)
WHERE listed_in IS NULL OR listed_in > load_no"""

TRANSACTION_UPSERT = f"""
WITH {SOURCE_RECORDS}
SELECT entity, id, event_timestamp, user_id, amount, interface, currency, tx_status, batch_date,
    min(batch_date) OVER (PARTITION BY entity, id) AS first_batch_date
FROM transactions WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY
    batch_date DESC, tx_status IS DISTINCT FROM 'pending' DESC, event_timestamp DESC NULLS LAST,
    tx_status DESC NULLS LAST, amount DESC NULLS LAST, user_id DESC NULLS LAST,
    currency DESC NULLS LAST, interface DESC NULLS LAST) = 1"""

DIM_LOOKUPS_LOAD_WITHOUT_KEYS = f"""
WITH {SOURCE_RECORDS}, {DIMENSION_MEMBERS}
SELECT table_name, member_name,
    min(CASE WHEN batch_date <= '2021-04-01' THEN 1
        WHEN batch_date < '2022-05-23' THEN 2 ELSE 3 END) AS load_no
FROM offered WHERE table_name <> 'dim_users' AND length(member_name) <= room GROUP BY ALL"""

DIM_USERS_LOAD_WITHOUT_KEYS = f"""
WITH {VALID_FACTS}
SELECT user_id, min(load_no) AS load_no FROM listed GROUP BY ALL"""

FACT_DEPOSITS_LOAD_WITHOUT_KEYS = f"""
WITH {VALID_FACTS}
SELECT id, event_timestamp, event_date, user_id, amount, currency, tx_status
FROM valid WHERE entity = 'deposits'"""

FACT_WITHDRAWALS_LOAD_WITHOUT_KEYS = f"""
WITH {VALID_FACTS}
SELECT id, event_timestamp, event_date, user_id, amount, interface, currency, tx_status
FROM valid WHERE entity = 'withdrawals'"""

FACT_EVENTS_LOAD_WITHOUT_KEYS = f"""
WITH {VALID_FACTS}
SELECT id, event_timestamp, event_date, user_id, event_name, load_no
FROM valid WHERE entity = 'events'"""
