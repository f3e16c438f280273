"""DuckDB SQL equivalents of the spread queries."""

from spreadhouse.plans.shared_sql import (
    TIME_ORDER_DESC,
    QUOTES,
    STANDARD_THRESHOLDS,
    TIME_ORDER,
    to_utc,
)

_LATEST_QUOTE_PER_TIMESTAMP = f"""
instants AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (
        PARTITION BY book, orderbook_timestamp ORDER BY {TIME_ORDER_DESC}) = 1)"""

SPREAD_BARS = f"""
WITH {QUOTES}
SELECT book, date_trunc('minute', orderbook_timestamp) AS minute_start, count(*) AS quotes,
    first(spread ORDER BY {TIME_ORDER}) AS open_spread,
    max(spread) AS high_spread, min(spread) AS low_spread,
    first(spread ORDER BY {TIME_ORDER_DESC}) AS close_spread, avg(spread) AS mean_spread,
    first(bid ORDER BY {TIME_ORDER_DESC}) AS close_bid, first(ask ORDER BY {TIME_ORDER_DESC}) AS close_ask
FROM quotes GROUP BY ALL"""

SPREAD_HOUR_PROFILE = f"""
WITH {QUOTES}
SELECT book, hour(orderbook_timestamp)::INT AS hour_of_day, count(*) AS quotes,
    count(DISTINCT orderbook_timestamp::DATE) AS days_seen, avg(spread) AS mean_spread,
    quantile_cont(spread, 0.5) AS median_spread, quantile_cont(spread, 0.95) AS p95_spread,
    count(*) FILTER (spread > 0.1) AS above_tenth, count(*) FILTER (spread > 0.5) AS above_half,
    count(*) FILTER (spread > 1.0) AS above_one
FROM quotes GROUP BY ALL"""

TIME_WEIGHTED_SPREAD = f"""
WITH {QUOTES},
standing AS (
    SELECT book, spread, orderbook_timestamp AS since,
        least(lead(since) OVER (PARTITION BY book ORDER BY {TIME_ORDER}), since + INTERVAL 1 MINUTE)
            AS until
    FROM quotes),
hours AS (
    SELECT *, unnest([date_trunc('hour', since), date_trunc('hour', since) + INTERVAL 1 HOUR])
        AS hour_start
    FROM standing),
shares AS (
    SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR))
        - epoch_us(greatest(since, hour_start)) AS held
    FROM hours)
SELECT book, hour_start, sum(held) / 1e6 AS covered_seconds,
    sum(held * spread) / sum(held) AS weighted_spread,
    sum(if(spread > 0.5, held, 0)) / 1e6 AS seconds_above_half
FROM shares WHERE held > 0 GROUP BY ALL"""

SMOOTHED_SPREAD = f"""
WITH RECURSIVE {QUOTES},
numbered AS MATERIALIZED (
    SELECT snapshot_id, book, orderbook_timestamp, spread,
        row_number() OVER (PARTITION BY book ORDER BY {TIME_ORDER}) AS place
    FROM quotes),
walk AS (
    SELECT *, spread AS smoothed FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.*, 0.05 * n.spread + 0.95 * walk.smoothed
    FROM walk JOIN numbered n ON n.book = walk.book AND n.place = walk.place + 1)
SELECT * EXCLUDE (place) FROM walk"""

FEED_COVERAGE = f"""
WITH {QUOTES},
marked AS (
    SELECT book, date_trunc('hour', orderbook_timestamp) AS hour_start,
        epoch(date_trunc('second', orderbook_timestamp))::BIGINT AS tick,
        arrived_at > orderbook_timestamp + INTERVAL 600 SECONDS AS is_late,
        sequence_no < max(sequence_no) OVER (PARTITION BY book ORDER BY arrived_at, snapshot_id)
            AS is_behind
    FROM observations),
gaps AS (
    SELECT *, tick - lag(tick) OVER (PARTITION BY book, hour_start ORDER BY tick) - 1 AS gap
    FROM marked)
SELECT book, hour_start, count(*) AS snapshots, count(DISTINCT tick) AS seconds_seen,
    greatest(max(gap), 0) AS longest_gap_seconds, count(*) FILTER (is_late) AS late_snapshots,
    count(*) FILTER (is_behind) AS out_of_order
FROM gaps GROUP BY ALL"""

ALERT_EPISODES = f"""
WITH {QUOTES},
neighbours AS (
    SELECT *, lag(spread) OVER w AS previous_spread,
        orderbook_timestamp <= lag(orderbook_timestamp) OVER w + INTERVAL 60 SECONDS AS is_close
    FROM quotes WINDOW w AS (PARTITION BY book ORDER BY {TIME_ORDER})),
breaches AS (
    SELECT *, count(*) FILTER ((is_close AND previous_spread > threshold) IS NOT TRUE)
        OVER (PARTITION BY book, threshold ORDER BY {TIME_ORDER}) AS episode
    FROM neighbours JOIN {STANDARD_THRESHOLDS} ON spread > threshold)
SELECT book, threshold, first(snapshot_id ORDER BY {TIME_ORDER}) AS first_snapshot_id,
    min(orderbook_timestamp) AS started_at, max(orderbook_timestamp) AS ended_at,
    count(*) AS quotes, max(spread) AS peak_spread
FROM breaches GROUP BY book, threshold, episode"""

SPREAD_ANOMALIES = f"""
WITH {QUOTES},
baselines AS (
    SELECT snapshot_id, book, orderbook_timestamp, spread, count(*) OVER w AS baseline_quotes,
        avg(spread) OVER w AS baseline_mean, stddev_samp(spread) OVER w AS baseline_stddev
    FROM quotes
    WINDOW w AS (PARTITION BY book ORDER BY epoch_us(orderbook_timestamp)
        RANGE BETWEEN 600000000 PRECEDING AND 1 PRECEDING)
    QUALIFY baseline_quotes >= 30 AND min(spread) OVER w < max(spread) OVER w)
SELECT *, (spread - baseline_mean) / baseline_stddev AS z_score FROM baselines WHERE z_score > 3"""

SPREAD_CORRELATION = f"""
WITH {QUOTES},
peaks AS (
    SELECT book, date_trunc('minute', orderbook_timestamp) AS minute_start, max(spread) AS peak
    FROM quotes GROUP BY ALL)
SELECT a.book AS book_a, b.book AS book_b, count(*) AS shared_minutes,
    CASE WHEN min(a.peak) < max(a.peak) AND min(b.peak) < max(b.peak)
        THEN corr(a.peak, b.peak) END AS correlation
FROM peaks a JOIN peaks b ON a.minute_start = b.minute_start AND a.book < b.book
GROUP BY a.book, b.book HAVING count(*) >= 3"""

CROSS_RATE_GAPS = f"""
WITH {QUOTES}, {_LATEST_QUOTE_PER_TIMESTAMP},
direct AS (
    SELECT *, book[:-4] || 'usd' AS coin_book, 'usd_mxn' AS dollar_book
    FROM quotes WHERE suffix(book, '_mxn'))
SELECT q.snapshot_id, q.book, q.orderbook_timestamp, q.bid, q.ask,
    coin.bid * dollar.bid AS implied_bid, coin.ask * dollar.ask AS implied_ask,
    q.bid > implied_ask OR q.ask < implied_bid AS has_gap
FROM direct q
ASOF JOIN instants coin
    ON coin.book = q.coin_book AND q.orderbook_timestamp >= coin.orderbook_timestamp
ASOF JOIN instants dollar
    ON dollar.book = q.dollar_book AND q.orderbook_timestamp >= dollar.orderbook_timestamp
WHERE least(coin.orderbook_timestamp, dollar.orderbook_timestamp)
    >= q.orderbook_timestamp - INTERVAL 10 SECONDS"""

CONVERSION_ROUTES = f"""
WITH RECURSIVE {QUOTES},
closes AS (
    SELECT orderbook_timestamp::DATE AS quote_date, string_split(book, '_') AS pair, bid, ask
    FROM quotes WHERE regexp_full_match(book, '[^_]+_[^_]+')
    QUALIFY row_number() OVER (PARTITION BY book, quote_date ORDER BY {TIME_ORDER_DESC}) = 1
        AND bid > 0 AND ask > 0),
conversions AS MATERIALIZED (
    SELECT quote_date, pair[1] AS gives, pair[2] AS gets, bid AS rate FROM closes
    UNION ALL SELECT quote_date, pair[2], pair[1], 1 / ask FROM closes),
routes AS (
    SELECT quote_date, [gives, gets] AS visited, rate FROM conversions WHERE gives <> gets
    UNION ALL
    SELECT r.quote_date, list_append(visited, gets), r.rate * c.rate
    FROM routes r JOIN conversions c ON c.quote_date = r.quote_date AND gives = visited[-1]
    WHERE len(visited) <= 4 AND NOT list_contains(visited, gets))
SELECT quote_date, visited[1] AS currency, max(rate) AS best_rate,
    min(len(visited) - 1)::INT AS fewest_steps
FROM routes WHERE visited[-1] = 'mxn' GROUP BY ALL"""

DEPOSIT_VALUATION = f"""
WITH {QUOTES}, {_LATEST_QUOTE_PER_TIMESTAMP},
paid AS (
    SELECT id, {to_utc("event_timestamp")} AS event_timestamp, user_id, currency, amount
    FROM deposits
    WHERE tx_status = 'complete'
        AND event_timestamp IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL)
SELECT paid.*, if(currency = 'mxn', 1, bid) AS rate,
    if(currency = 'mxn', NULL, orderbook_timestamp) AS quoted_at,
    amount::VARCHAR::DOUBLE * rate AS value_mxn
FROM paid
ASOF LEFT JOIN instants ON book = currency || '_mxn' AND event_timestamp >= orderbook_timestamp"""
