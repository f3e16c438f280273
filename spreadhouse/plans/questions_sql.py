"""DuckDB reference SQL for the business queries."""

from spreadhouse.plans.shared_sql import SOURCE_RECORDS, VALID_FACTS

_FACTS = f"""{VALID_FACTS},
completed AS (SELECT * FROM valid WHERE tx_status = 'complete'),
valid_logins AS (SELECT * FROM valid WHERE event_name IN ('login', 'login_api'))"""

QUALIFYING_TRANSACTIONS = f"""
WITH {_FACTS}
SELECT entity, id, event_timestamp, user_id, amount, currency, event_date = '2022-05-23' AS on_day
FROM completed WHERE amount > 0 AND event_date <= '2022-05-23'"""

ACTIVE_USERS = f"""
WITH {_FACTS}
SELECT event_date, count(DISTINCT user_id) AS active_users
FROM completed WHERE amount > 0 GROUP BY ALL"""

ACTIVE_USER_PAIRS = f"""
WITH {_FACTS}
SELECT DATE '2022-05-23' AS event_date, count(*) AS pairs
FROM completed d JOIN completed w USING (user_id)
WHERE d.entity = 'deposits' AND w.entity = 'withdrawals' AND d.amount > 0 AND w.amount > 0
    AND DATE '2022-05-23' IN (d.event_date, w.event_date)"""

USERS_WITHOUT_DEPOSITS = f"""
WITH {_FACTS}
SELECT user_id FROM listed EXCEPT SELECT user_id FROM valid WHERE entity = 'deposits'"""

FREQUENT_DEPOSITORS = f"""
WITH {_FACTS}
SELECT user_id, count(*) AS historical_deposits
FROM completed WHERE entity = 'deposits' AND amount > 0 AND event_date <= '2022-05-23'
GROUP BY ALL HAVING count(*) >= 5 ORDER BY historical_deposits, user_id"""

LAST_LOGIN = f"""
WITH {_FACTS}
SELECT user_id, max(event_date) AS last_login FROM valid_logins GROUP BY ALL"""

LOGIN_COUNT = f"""
WITH {_FACTS}
SELECT user_id, count(*) AS login_count
FROM valid_logins WHERE event_date BETWEEN '2022-04-23' AND '2022-05-23' GROUP BY ALL"""

DEPOSIT_CURRENCIES = f"""
WITH {_FACTS}
SELECT event_date, count(DISTINCT currency) AS total_unique_currencies_deposited
FROM completed WHERE entity = 'deposits' GROUP BY ALL"""

WITHDRAWAL_CURRENCIES = f"""
WITH {_FACTS}
SELECT event_date, count(DISTINCT currency) AS total_unique_currencies_withdrew
FROM completed WHERE entity = 'withdrawals' GROUP BY ALL"""

DEPOSIT_TOTAL = f"""
WITH {_FACTS}
SELECT currency, event_date, sum(amount) AS total_amount_deposited
FROM completed WHERE entity = 'deposits' GROUP BY ALL"""

DAILY_ACTIVITY_REPORT = f"""
WITH {_FACTS}
SELECT event_date, count(DISTINCT user_id) FILTER (amount > 0) AS active_users,
    count(DISTINCT currency) FILTER (entity = 'deposits') AS currencies_deposited,
    count(DISTINCT currency) FILTER (entity = 'withdrawals') AS currencies_withdrawn,
    coalesce(sum(amount) FILTER (entity = 'deposits' AND currency = 'mxn'), 0) AS mxn_deposited
FROM completed GROUP BY ALL"""

_REPORT_DAY_FILTER = "event_date = '2022-05-23'"

REPORT_DAY_DIGEST = f"""
WITH {_FACTS},
answers(question, answer) AS (
    SELECT 'active_users', coalesce(max(active_users), 0) FROM ({ACTIVE_USERS}) WHERE {_REPORT_DAY_FILTER}
    UNION ALL SELECT 'active_user_pairs', pairs FROM ({ACTIVE_USER_PAIRS})
    UNION ALL SELECT 'users_without_deposits', count(*) FROM ({USERS_WITHOUT_DEPOSITS})
    UNION ALL SELECT 'frequent_depositors', count(*) FROM ({FREQUENT_DEPOSITORS})
    UNION ALL SELECT 'users_last_seen', count(*) FROM ({LAST_LOGIN}) WHERE last_login = '2022-05-23'
    UNION ALL SELECT 'logins', count(*) FROM valid_logins WHERE {_REPORT_DAY_FILTER}
    UNION ALL SELECT 'deposit_currencies', count(DISTINCT currency)
        FROM completed WHERE entity = 'deposits' AND {_REPORT_DAY_FILTER}
    UNION ALL SELECT 'withdrawal_currencies', count(DISTINCT currency)
        FROM completed WHERE entity = 'withdrawals' AND {_REPORT_DAY_FILTER}
    UNION ALL SELECT 'mxn_deposited', sum(amount)
        FROM completed WHERE entity = 'deposits' AND currency = 'mxn' AND {_REPORT_DAY_FILTER})
SELECT question, answer::DECIMAL(38, 18) AS answer FROM answers"""

WAREHOUSE_RECONCILIATION = f"""
WITH {VALID_FACTS},
facts AS (
    SELECT *, false AS is_stored FROM valid
    UNION ALL SELECT *, true FROM valid
        WHERE load_no > 1 OR user_id IN (SELECT user_id FROM listed WHERE load_no = 1)),
settled AS (SELECT * FROM facts WHERE tx_status = 'complete'),
signed_in AS (SELECT * FROM facts WHERE event_name IN ('login', 'login_api')),
answers(is_stored, question, event_date, currency, user_id, answer) AS (
    SELECT is_stored, 'deposit_total', event_date, currency, NULL::VARCHAR, sum(amount)
        FROM settled WHERE entity = 'deposits' GROUP BY ALL
    UNION ALL SELECT is_stored, 'active_users', event_date, NULL, NULL, count(DISTINCT user_id)
        FROM settled WHERE amount > 0 GROUP BY ALL
    UNION ALL SELECT is_stored, entity[:-2] || '_currencies', event_date, NULL, NULL,
        count(DISTINCT currency) FROM settled GROUP BY ALL
    UNION ALL SELECT is_stored, 'frequent_depositors', NULL, NULL, user_id, count(*) FROM settled
        WHERE entity = 'deposits' AND amount > 0 AND event_date <= '2022-05-23'
        GROUP BY ALL HAVING count(*) >= 5
    UNION ALL SELECT is_stored, 'login_count', NULL, NULL, user_id, count(*) FROM signed_in
        WHERE event_date BETWEEN '2022-04-23' AND '2022-05-23' GROUP BY ALL
    UNION ALL SELECT is_stored, 'last_login', NULL, NULL, user_id,
        strftime(max(event_date), '%Y%m%d')::BIGINT FROM signed_in GROUP BY ALL
    UNION ALL SELECT is_stored, 'users_without_deposits', NULL, NULL, user_id, 0 FROM (
        SELECT unnest([false, true]) AS is_stored, user_id FROM listed
        EXCEPT SELECT is_stored, user_id FROM facts WHERE entity = 'deposits'))
SELECT question, event_date, currency, user_id,
    max(answer) FILTER (NOT is_stored) AS source_answer,
    max(answer) FILTER (is_stored) AS warehouse_answer,
    source_answer IS NOT DISTINCT FROM warehouse_answer AS agrees
FROM answers GROUP BY question, event_date, currency, user_id"""

USER_STATUS_HISTORY = f"""
WITH {SOURCE_RECORDS},
listings AS (SELECT user_id, batch_date FROM exchange_users WHERE user_id IS NOT NULL),
days(user_id, valid_from) AS (
    SELECT * FROM listings
    UNION SELECT user_id, unnest([event_date, event_date + 30]) FROM qualifying
        WHERE user_id IN (SELECT user_id FROM listings)),
counted AS (
    SELECT d.user_id, valid_from, count(*) FILTER (entity = 'deposits') AS deposits,
        count(*) FILTER (event_date > valid_from - 30) > 0 AS is_active
    FROM days d LEFT JOIN qualifying q ON q.user_id = d.user_id AND event_date <= valid_from
    GROUP BY d.user_id, valid_from),
changes AS (
    SELECT *, CASE WHEN deposits >= 5 THEN 'frequent' WHEN deposits > 0 THEN 'occasional'
        ELSE 'none' END AS depositor_tier
    FROM counted
    QUALIFY (depositor_tier, is_active) IS DISTINCT FROM
        lag((depositor_tier, is_active)) OVER (PARTITION BY user_id ORDER BY valid_from))
SELECT user_id, valid_from,
    lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
    depositor_tier, is_active
FROM changes"""
