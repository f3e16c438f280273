"""DuckDB reference SQL for the account queries. ``EXACT_*`` are baselines for the sketch estimates."""

from spreadhouse.plans.shared_sql import SOURCE_RECORDS, RECORD_COLUMNS

_SIGNED_AMOUNT = "if(entity = 'deposits', amount, -amount)"
_MONTH = "date_trunc('month', event_date)::DATE"
_LISTINGS = """listings AS (
    SELECT user_id, min(batch_date) AS listed_on
    FROM exchange_users WHERE user_id IS NOT NULL GROUP BY ALL)"""

USER_MASTER = f"""
WITH {SOURCE_RECORDS}, {_LISTINGS},
activity AS (
    SELECT * FROM transactions WHERE tx_status = 'complete' AND event_timestamp IS NOT NULL
    UNION ALL SELECT * FROM logins),
weighted AS (
    SELECT *, count(interface) OVER (PARTITION BY user_id, interface) AS uses FROM activity)
SELECT user_id, listed_on,
    count(*) FILTER (entity = 'deposits') AS deposit_count,
    count(*) FILTER (entity = 'withdrawals') AS withdrawal_count,
    count(*) FILTER (entity = 'events') AS login_count,
    count(DISTINCT currency) AS currency_count,
    min(event_timestamp) FILTER (entity = 'deposits') AS first_deposit_at,
    max(event_timestamp) FILTER (entity <> 'events') AS last_transaction_at,
    max(event_timestamp) FILTER (entity = 'events') AS last_login_at,
    first(interface ORDER BY uses DESC, interface) AS main_interface
FROM listings LEFT JOIN weighted USING (user_id) GROUP BY user_id, listed_on"""

DAILY_CURRENCY_FLOWS = f"""
WITH {SOURCE_RECORDS}
SELECT currency, event_date,
    sum(if(entity = 'deposits', amount, 0)) AS deposited,
    sum(if(entity = 'withdrawals', amount, 0)) AS withdrawn,
    sum({_SIGNED_AMOUNT}) AS net_inflow,
    sum(sum({_SIGNED_AMOUNT})) OVER (PARTITION BY currency ORDER BY event_date) AS cumulative_net
FROM transactions
WHERE tx_status = 'complete'
    AND event_date IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
GROUP BY currency, event_date"""

USER_NET_FUNDING = f"""
WITH {SOURCE_RECORDS},
once AS (
    SELECT DISTINCT entity, {RECORD_COLUMNS} FROM transactions
    WHERE tx_status = 'complete' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
        AND currency IS NOT NULL AND amount IS NOT NULL)
SELECT user_id, currency, event_timestamp, sum({_SIGNED_AMOUNT}) AS net_change,
    sum(sum({_SIGNED_AMOUNT})) OVER (PARTITION BY user_id, currency ORDER BY event_timestamp) AS net_funded
FROM once GROUP BY user_id, currency, event_timestamp"""

TRANSACTION_CUBE = f"""
WITH {SOURCE_RECORDS}
SELECT entity, grouping(event_month, currency, tx_status, interface)::INT AS rolled_up,
    event_month, currency, tx_status, interface,
    count(*) AS transactions, count(DISTINCT user_id) AS user_count,
    if(grouping(currency) = 0, coalesce(sum(amount), 0), NULL) AS total_amount
FROM (SELECT *, {_MONTH} AS event_month FROM transactions)
GROUP BY entity, CUBE (event_month, currency, tx_status, interface)"""

TOP_DEPOSITORS = f"""
WITH {SOURCE_RECORDS},
totals AS (
    SELECT currency, {_MONTH} AS event_month, user_id,
        sum(amount) AS total_amount, count(*) AS deposit_count
    FROM qualifying WHERE entity = 'deposits' AND currency IS NOT NULL GROUP BY ALL)
SELECT currency, event_month,
    row_number() OVER (market ORDER BY total_amount DESC, user_id)::INT AS depositor_rank,
    user_id, total_amount, deposit_count,
    total_amount::VARCHAR::DOUBLE / (sum(total_amount) OVER market)::VARCHAR::DOUBLE AS volume_share
FROM totals WINDOW market AS (PARTITION BY currency, event_month)
QUALIFY depositor_rank <= 10"""

ROLLING_ACTIVE_USERS = f"""
WITH {SOURCE_RECORDS},
user_days AS (
    SELECT DISTINCT user_id, event_date AS active_on,
        min(event_date) OVER (PARTITION BY user_id) AS first_on
    FROM qualifying)
SELECT event_date,
    count(*) FILTER (active_on = event_date) AS active_1d,
    count(DISTINCT user_id) FILTER (active_on > event_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_30d,
    count(*) FILTER (first_on = event_date) AS new_users
FROM (SELECT DISTINCT event_date FROM qualifying)
JOIN user_days ON active_on BETWEEN event_date - 29 AND event_date
GROUP BY event_date"""

COHORT_RETENTION = f"""
WITH {SOURCE_RECORDS},
cohorts AS (SELECT user_id, min({_MONTH}) AS cohort_month FROM qualifying GROUP BY ALL),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users FROM cohorts)
SELECT cohort_month, date_diff('month', cohort_month, event_date)::INT AS months_later,
    cohort_users, count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM sized JOIN qualifying USING (user_id) GROUP BY cohort_month, months_later, cohort_users"""

USER_SESSIONS = f"""
WITH {SOURCE_RECORDS},
paced AS (
    SELECT user_id, event_timestamp, event_name, event_timestamp - INTERVAL 30 MINUTES
        > lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS after_pause
    FROM delivered WHERE entity = 'events' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL),
visits AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit
    FROM paced)
SELECT user_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    count(*) AS event_count, count(*) FILTER (event_name IN ('login', 'login_api')) AS login_count
FROM visits GROUP BY user_id, visit"""

CONVERSION_FUNNEL = f"""
WITH {SOURCE_RECORDS}, {_LISTINGS},
first_logins AS (SELECT user_id, min(event_timestamp) AS login_at FROM logins GROUP BY ALL),
first_deposits AS (
    SELECT user_id, min(event_timestamp) AS deposit_at
    FROM qualifying JOIN first_logins USING (user_id)
    WHERE entity = 'deposits' AND event_timestamp BETWEEN login_at AND login_at + INTERVAL 720 HOURS
    GROUP BY ALL),
first_withdrawals AS (
    SELECT user_id, min(event_timestamp) AS withdrawal_at
    FROM qualifying JOIN first_deposits USING (user_id)
    WHERE entity = 'withdrawals'
        AND event_timestamp BETWEEN deposit_at AND deposit_at + INTERVAL 720 HOURS
    GROUP BY ALL)
SELECT date_trunc('month', listed_on)::DATE AS listed_month, count(*) AS listed_users,
    count(login_at) AS logged_in, count(deposit_at) AS deposited, count(withdrawal_at) AS withdrew
FROM listings LEFT JOIN first_logins USING (user_id) LEFT JOIN first_deposits USING (user_id)
LEFT JOIN first_withdrawals USING (user_id)
GROUP BY ALL"""

WITHDRAWAL_LAST_LOGIN = f"""
WITH {SOURCE_RECORDS},
sign_ins AS (
    SELECT user_id, event_timestamp AS last_login_at, min(event_name) AS login_name
    FROM logins GROUP BY ALL)
SELECT id, w.user_id, event_timestamp, interface, last_login_at, login_name
FROM (SELECT * FROM delivered WHERE entity = 'withdrawals') w
ASOF LEFT JOIN sign_ins s ON s.user_id = w.user_id AND event_timestamp >= last_login_at"""

QUICK_CASH_OUTS = f"""
WITH {SOURCE_RECORDS},
cash_outs AS (SELECT *, row_number() OVER () AS row_no FROM qualifying WHERE entity = 'withdrawals')
SELECT w.id, w.user_id, w.event_timestamp, w.currency, w.amount,
    count(*) AS recent_deposits, max(d.event_timestamp) AS last_deposit_at,
    sum(if(d.currency = w.currency, d.amount, 0)) AS same_currency_deposited
FROM cash_outs w JOIN qualifying d ON d.entity = 'deposits' AND d.user_id = w.user_id
    AND d.event_timestamp BETWEEN w.event_timestamp - INTERVAL 24 HOURS AND w.event_timestamp
GROUP BY w.row_no, w.id, w.user_id, w.event_timestamp, w.currency, w.amount"""

LINKED_USER_GROUPS = f"""
WITH RECURSIVE {SOURCE_RECORDS},
transfers AS (
    SELECT w.user_id AS sender, d.user_id AS receiver
    FROM qualifying w JOIN qualifying d USING (currency, amount)
    WHERE w.entity = 'withdrawals' AND d.entity = 'deposits' AND w.user_id <> d.user_id
        AND currency NOT IN ('mxn', 'usd')
        AND d.event_timestamp BETWEEN w.event_timestamp
            AND w.event_timestamp + INTERVAL 10 MINUTES),
links(one, other) AS MATERIALIZED (
    SELECT sender, receiver FROM transfers UNION SELECT receiver, sender FROM transfers),
reach(user_id, reached) AS (
    SELECT one, one FROM links
    UNION SELECT user_id, other FROM reach JOIN links ON one = reached)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""

APPROX_HEAVY_USERS = f"""
WITH {SOURCE_RECORDS}
SELECT {_MONTH} AS event_month, user_id,
    (sum(count(*)) OVER (PARTITION BY event_month))::BIGINT AS month_logins,
    count(*) AS estimated_logins
FROM logins GROUP BY event_month, user_id QUALIFY 100 * estimated_logins >= month_logins"""

EXACT_ACTIVE_USERS = f"""
WITH {SOURCE_RECORDS}
SELECT grain, date_trunc(grain, event_date)::DATE AS period_start,
    count(DISTINCT user_id) AS active_users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM qualifying) GROUP BY ALL"""

EXACT_CURRENCY_OVERLAP = f"""
WITH {SOURCE_RECORDS},
audiences AS (SELECT currency, list(DISTINCT user_id) AS users FROM qualifying GROUP BY ALL)
SELECT a.currency AS currency_a, b.currency AS currency_b,
    len(list_distinct(a.users || b.users)) AS users_either,
    len(a.users) + len(b.users) - users_either AS users_both
FROM audiences a JOIN audiences b ON a.currency < b.currency"""
