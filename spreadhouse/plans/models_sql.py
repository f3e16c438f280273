"""DuckDB reference SQL for the model queries.

The ``*_WITHOUT_SCORES`` statements omit the model's prediction column.
"""

from spreadhouse.plans.shared_sql import SOURCE_RECORDS, QUOTES

CHURN_MODEL_WITHOUT_SCORES = f"""
WITH {SOURCE_RECORDS}
SELECT user_id,
    (DATE '2022-05-23' - max(event_date) FILTER (event_date <= '2022-05-23'))::INT AS idle_days,
    NOT bool_or(event_date BETWEEN '2022-05-24' AND '2022-06-22') AS churned
FROM logins GROUP BY user_id HAVING idle_days IS NOT NULL"""

USER_SEGMENTS_WITHOUT_SCORES = f"""
WITH {SOURCE_RECORDS}
SELECT user_id, count(*) FILTER (event_name IN ('login', 'login_api')) AS login_count,
    count(*) FILTER (entity = 'deposits' AND tx_status = 'complete') AS deposit_count,
    count(*) FILTER (entity = 'withdrawals' AND tx_status = 'complete') AS withdrawal_count
FROM delivered WHERE user_id IS NOT NULL GROUP BY user_id HAVING bool_or(entity = 'users')"""

WITHDRAWAL_FAILURE_MODEL_WITHOUT_SCORES = f"""
WITH {SOURCE_RECORDS}
SELECT id, event_timestamp, user_id, interface, tx_status = 'failed' AS failed
FROM delivered
WHERE entity = 'withdrawals' AND tx_status IN ('complete', 'failed')
    AND event_date >= '2022-04-23'"""

SPREAD_ALERT_FORECAST_WITHOUT_SCORES = f"""
WITH {QUOTES}
SELECT snapshot_id, book, spread,
    coalesce(max(spread) OVER (PARTITION BY book ORDER BY epoch_us(orderbook_timestamp)
        RANGE BETWEEN 1 FOLLOWING AND 60000000 FOLLOWING) > 0.5, false) AS breached
FROM quotes QUALIFY orderbook_timestamp >= '2022-05-23' AND spread <= 0.5"""

DEPOSIT_VOLUME_FORECAST = f"""
WITH {SOURCE_RECORDS},
counts AS (
    SELECT currency, event_date - DATE '2021-04-01' AS day_no, count(*) AS deposits
    FROM delivered WHERE entity = 'deposits' AND tx_status = 'complete' AND currency IS NOT NULL
    GROUP BY ALL),
calendar AS (
    SELECT currency, unnest(range(418 + 28)) AS day_no
    FROM (SELECT DISTINCT currency FROM counts WHERE day_no BETWEEN 0 AND 417)),
series AS (
    SELECT currency, day_no, day_no % 7 AS weekday, coalesce(deposits, 0) AS actual
    FROM calendar LEFT JOIN counts USING (currency, day_no)),
weekdays AS (
    SELECT currency, weekday, avg(day_no) AS mean_day, avg(actual) AS mean_count,
        sum(regr_sxy(actual, day_no)) OVER (PARTITION BY currency)
            / sum(regr_sxx(actual, day_no)) OVER (PARTITION BY currency) AS slope
    FROM series WHERE day_no < 418 GROUP BY currency, weekday)
SELECT currency, DATE '2021-04-01' + day_no::INT AS event_date,
    mean_count + slope * (day_no - mean_day) AS forecast, actual
FROM series JOIN weekdays USING (currency, weekday) WHERE day_no >= 418"""
