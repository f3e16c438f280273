"""DuckDB reference SQL for the order-book queries."""

from spreadhouse.plans.shared_sql import (
    QUOTES,
    RESPONSES,
    SPREAD,
    TIME_ORDER,
    parse_padded_number,
)

_LEVELS = f"""{QUOTES},
sent_levels AS (
    SELECT snapshot_id, book, orderbook_timestamp, side,
        generate_subscripts(side_levels, 1)::INT AS level_no, unnest(side_levels) AS sent
    FROM (SELECT *, 'bid' AS side, bids AS side_levels FROM snapshots
        UNION ALL SELECT *, 'ask', asks FROM snapshots)),
levels AS (
    SELECT * EXCLUDE (sent),
        {parse_padded_number("sent.price")} AS price, {parse_padded_number("sent.amount")} AS amount
    FROM sent_levels)"""

SNAPSHOT_SCAN = rf"""
WITH {RESPONSES},
decoded AS (
    SELECT response_id, orderbook_timestamp,
        CASE WHEN regexp_full_match(body ->> '$.payload.sequence', '[+-]?\d+')
            THEN TRY_CAST(body ->> '$.payload.sequence' AS BIGINT) END AS sequence_no,
        CASE WHEN json_type(body, '$.payload.bids') = 'ARRAY'
            THEN json_array_length(body, '$.payload.bids')::INT END AS bid_levels,
        CASE WHEN json_type(body, '$.payload.asks') = 'ARRAY'
            THEN json_array_length(body, '$.payload.asks')::INT END AS ask_levels
    FROM responses WHERE outcome = 'ok')
SELECT response_id, book, outcome, decoded.* EXCLUDE (response_id)
FROM responses LEFT JOIN decoded USING (response_id)"""

SNAPSHOT_SPREADS = f"""
WITH {QUOTES}
SELECT snapshot_id, orderbook_timestamp, book, bid, ask, spread FROM snapshots"""

BOOK_LEVELS = f"""
WITH {_LEVELS}
SELECT snapshot_id, book, orderbook_timestamp, side, level_no,
    if(side = 'bid', price, NULL) AS bid_price, if(side = 'bid', amount, NULL) AS bid_amount,
    if(side = 'ask', price, NULL) AS ask_price, if(side = 'ask', amount, NULL) AS ask_amount
FROM levels"""

SORTED_LEVELS = f"""
WITH {_LEVELS}
SELECT snapshot_id, side,
    row_number() OVER (PARTITION BY snapshot_id, side ORDER BY price DESC, level_no)::INT
        AS price_rank,
    level_no, price, amount
FROM levels WHERE price IS NOT NULL"""

BOOK_LEVEL_CHANGES = f"""
WITH {_LEVELS},
volumes AS (
    SELECT snapshot_id, side, {parse_padded_number("sent.price")} AS price,
        sum(TRY_CAST(sent.amount AS DECIMAL(36, 18))) AS volume
    FROM sent_levels WHERE price > 0 AND {parse_padded_number("sent.amount")} > 0 GROUP BY ALL),
steps AS (
    SELECT snapshot_id, book, orderbook_timestamp,
        lag(snapshot_id) OVER (PARTITION BY book ORDER BY {TIME_ORDER}) AS previous_id
    FROM observations),
sides AS (
    SELECT *, false AS is_new, previous_id AS shown_id FROM steps
    UNION ALL SELECT *, true, snapshot_id FROM steps)
SELECT s.snapshot_id, book, orderbook_timestamp, side, price,
    coalesce(sum(volume) FILTER (NOT is_new), 0) AS old_volume,
    coalesce(sum(volume) FILTER (is_new), 0) AS new_volume,
    CASE WHEN old_volume = 0 THEN 'added' WHEN new_volume = 0 THEN 'removed' ELSE 'resized' END
        AS change_kind
FROM sides s JOIN volumes v ON v.snapshot_id = shown_id
GROUP BY s.snapshot_id, book, orderbook_timestamp, side, price HAVING old_volume <> new_volume"""

BOOK_DEPTH = f"""
WITH {_LEVELS},
bands AS (
    SELECT snapshot_id, (bid + ask) / 2 AS mid, unnest([0.1, 0.5, 1.0]::DOUBLE[]) AS band
    FROM quotes),
volumes AS (
    SELECT *, if(abs(price - mid) * 100 <= band * mid AND amount > 0, amount, 0) AS volume
    FROM bands JOIN levels USING (snapshot_id))
SELECT snapshot_id, book, band,
    sum(volume) FILTER (side = 'bid') AS bid_depth, sum(volume) FILTER (side = 'ask') AS ask_depth,
    bid_depth / nullif(bid_depth + ask_depth, 0) AS bid_share
FROM volumes GROUP BY snapshot_id, book, band"""

ORDER_FILL_COST = f"""
WITH {_LEVELS},
offers AS (
    SELECT *, coalesce(sum(price * amount) OVER (
        PARTITION BY snapshot_id ORDER BY price, level_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cheaper_cost
    FROM levels WHERE side = 'ask' AND suffix(book, '_mxn') AND price > 0 AND amount > 0),
payments AS (
    SELECT *, greatest(least(price * amount, budget - cheaper_cost), 0) AS paid
    FROM (SELECT *, unnest([10000, 100000]) AS budget FROM offers))
SELECT snapshot_id, book, budget, sum(paid) AS spent, sum(paid / price) AS bought,
    spent / bought AS average_price, average_price / min(price) AS cost_ratio
FROM payments GROUP BY snapshot_id, book, budget"""

OBSERVATION_BATCHES = f"""
WITH {QUOTES},
numbered AS (
    SELECT snapshot_id, book,
        row_number() OVER (PARTITION BY book ORDER BY {TIME_ORDER}) AS observation_no,
        (observation_no - 1) // 600 AS batch_no,
        date_trunc('hour', orderbook_timestamp) AS hour_start
    FROM observations)
SELECT *, (batch_no - min(batch_no) OVER (PARTITION BY book, hour_start))::INT AS file_no
FROM numbered"""

POOLED_SPREAD = f"""
WITH {QUOTES},
batched AS (
    SELECT *, (row_number() OVER (PARTITION BY book ORDER BY {TIME_ORDER}) - 1) // 600 AS pool_no
    FROM observations),
pools AS (
    SELECT book, pool_no, min(orderbook_timestamp) AS orderbook_timestamp, count(*) AS snapshots,
        max(bid) AS bid, min(ask) AS ask
    FROM batched GROUP BY ALL)
SELECT *, {SPREAD} AS spread FROM pools WHERE spread IS NOT NULL"""
