"""Common table expressions, in DuckDB SQL, that the ``*_sql`` modules build on.

Each table in the data directory must be registered as a view of the same name. Time-zone-aware
values are converted to naive UTC timestamps up front, so no query depends on the connection's
time zone.
"""

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIME_PATTERN = r"([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",]*)'


def to_utc(expr: str) -> str:
    """Return SQL that converts a time-zone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def parse_padded_number(expr: str) -> str:
    """Return SQL that trims surrounding whitespace, then parses like :func:`number`."""
    return number(f"trim({expr}, e' \\t\\r\\n')")


def parse_timestamp(expr: str, separator: str = "T") -> str:
    """Return SQL that parses an ISO-8601 string with an offset to UTC, yielding null if invalid."""
    pattern = rf"\d{{4}}-\d\d-\d\d{separator}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}"
    parsed = to_utc(f"TRY_CAST({expr} AS TIMESTAMPTZ)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


def parse_csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted fields.

    Empty fields become null. The whole result is null if the quoting is malformed.
    """
    return f"""CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
        nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1)] END"""


TIME_ORDER = "orderbook_timestamp, sequence_no NULLS FIRST, snapshot_id"
TIME_ORDER_DESC = (
    "orderbook_timestamp DESC, sequence_no DESC NULLS LAST, snapshot_id DESC"
)
SPREAD = "(ask - bid) * 100 / nullif(ask, 0)"
LAKE_PARTITION_COLUMNS = """strftime(orderbook_timestamp, '%Y%m%d') AS lake_day,
    strftime(orderbook_timestamp, '%H') AS lake_hour"""
STANDARD_THRESHOLDS = "(SELECT unnest([0.1, 0.5, 1.0]::DOUBLE[]) AS threshold)"
ALERT_THRESHOLDS = "(SELECT unnest([0.1, 0.25, 0.5, 1.0]::DOUBLE[]) AS threshold)"

QUOTES = f"""
best_prices AS (
    SELECT snapshot_id, book, sequence_no, bids, asks,
        {to_utc("received_at")} AS arrived_at, {to_utc("updated_at")} AS orderbook_timestamp,
        list_max([{parse_padded_number("l.price")} FOR l IN bids]) AS bid,
        list_min([{parse_padded_number("l.price")} FOR l IN asks]) AS ask
    FROM book_snapshots),
snapshots AS (SELECT *, {SPREAD} AS spread FROM best_prices),
observations AS (SELECT * FROM snapshots WHERE orderbook_timestamp IS NOT NULL),
quotes AS (SELECT * FROM observations WHERE spread IS NOT NULL)"""

RESPONSES = f"""
documents AS (
    SELECT *, CASE WHEN json_valid(response_body) THEN response_body::JSON END AS body
    FROM book_responses),
timed AS (
    SELECT *, {parse_timestamp("(body ->> '$.payload.updated_at')")} AS orderbook_timestamp FROM documents),
responses AS (
    SELECT *, CASE
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(body, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
        WHEN orderbook_timestamp IS NULL THEN 'bad_time'
        ELSE 'ok' END AS outcome
    FROM timed),
response_prices AS (
    SELECT response_id, orderbook_timestamp, book,
        list_max([{parse_padded_number("p")} FOR p IN (body ->> '$.payload.bids[*].price')]) AS bid,
        list_min([{parse_padded_number("p")} FOR p IN (body ->> '$.payload.asks[*].price')]) AS ask
    FROM responses WHERE outcome = 'ok'),
response_quotes AS (
    SELECT *, {SPREAD} AS spread FROM response_prices WHERE spread IS NOT NULL)"""

_LAKE_PATH_PATTERN = r"([^/]+)/bid_ask_spread/(\d{8})/(\d\d)/[^/]+\.csv$"

LAKE_ROWS = rf"""
lake_text AS (
    SELECT file_path, line_no, regexp_replace(line_text, '\r$', '') AS line,
        regexp_extract(file_path, '{_LAKE_PATH_PATTERN}', ['book', 'day', 'hour']) AS folder
    FROM lake_csv_lines WHERE regexp_matches(file_path, '{_LAKE_PATH_PATTERN}')),
lake_fields AS (SELECT *, {parse_csv_fields("line")} AS fields FROM lake_text),
lake_values AS (
    SELECT *, {parse_timestamp("fields[1]", "[T ]")} AS orderbook_timestamp, fields[2] AS book,
        {number("fields[3]")} AS bid, {number("fields[4]")} AS ask, {number("fields[5]")} AS spread
    FROM lake_fields),
lake_lines AS (
    SELECT *, orderbook_timestamp IS NOT NULL AND book IS NOT NULL AND bid IS NOT NULL
        AND ask IS NOT NULL AND spread IS NOT NULL AND len(fields) = 5 AS is_row
    FROM lake_values),
lake_rows AS (SELECT * FROM lake_lines WHERE is_row)"""

RECORD_COLUMNS = (
    "id, event_timestamp, user_id, amount, interface, currency, tx_status, event_name"
)

CSV_RECORDS = rf"""
layouts(entity, needed) AS (VALUES
    ('users', ['user_id']),
    ('deposits', ['id', 'event_timestamp', 'user_id', 'amount', 'currency', 'tx_status']),
    ('withdrawals',
        ['id', 'event_timestamp', 'user_id', 'amount', 'interface', 'currency', 'tx_status']),
    ('events', ['id', 'event_timestamp', 'user_id', 'event_name'])),
export_text AS (SELECT *, rtrim(line_text, chr(13)) AS line FROM raw_csv_lines),
export_lines AS (SELECT *, {parse_csv_fields("line")} AS fields FROM export_text),
named AS (
    SELECT r.file_path, r.line_no, r.entity,
        list_has_all(h.fields, needed) AS has_columns, len(r.fields) = len(h.fields) AS is_whole,
        map(needed, [r.fields[list_position(h.fields, n)] FOR n IN needed]) AS field
    FROM export_lines r JOIN layouts USING (entity)
    LEFT JOIN export_lines h ON h.file_path = r.file_path AND h.line_no = 1
    WHERE r.line_no <> 1 AND r.line <> ''),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(field['id'], '[+-]?\d+')
            THEN TRY_CAST(field['id'] AS BIGINT) END AS id,
        coalesce({parse_timestamp("field['event_timestamp']", "[T ]")},
            {parse_timestamp("field['event_timestamp'] || 'Z'", "[T ]")}) AS event_timestamp,
        field['user_id'] AS user_id,
        CASE WHEN regexp_full_match(field['amount'], '{_NUMBER_PATTERN}')
            THEN TRY_CAST(field['amount'] AS DECIMAL(36, 18)) END AS amount,
        field['interface'] AS interface, field['currency'] AS currency,
        field['tx_status'] AS tx_status, field['event_name'] AS event_name
    FROM named),
csv_records AS (
    SELECT file_path, line_no, entity, CASE
        WHEN has_columns IS NOT TRUE THEN 'missing_column'
        WHEN is_whole IS NOT TRUE THEN 'field_count'
        WHEN field['id'] IS NOT NULL AND id IS NULL THEN 'bad_id'
        WHEN field['event_timestamp'] IS NOT NULL AND event_timestamp IS NULL THEN 'bad_timestamp'
        WHEN field['amount'] IS NOT NULL AND amount IS NULL THEN 'bad_amount'
        ELSE 'ok' END AS outcome, {RECORD_COLUMNS}
    FROM typed)"""

# Union of all four sources, with each row tagged by its load number.
SOURCE_RECORDS = f"""
sources AS (
    SELECT 'deposits' AS entity, * FROM deposits
    UNION ALL BY NAME SELECT 'withdrawals' AS entity, * FROM withdrawals
    UNION ALL BY NAME SELECT 'events' AS entity, * FROM user_events
    UNION ALL BY NAME SELECT 'users' AS entity, * FROM exchange_users),
delivered AS (
    SELECT * REPLACE ({to_utc("event_timestamp")} AS event_timestamp),
        {to_utc("event_timestamp")}::DATE AS event_date,
        CASE WHEN batch_date < '2022-05-23' THEN 1 WHEN batch_date = '2022-05-23' THEN 2 ELSE 3 END
            AS load_no
    FROM sources),
transactions AS (SELECT * FROM delivered WHERE entity IN ('deposits', 'withdrawals')),
qualifying AS (
    SELECT * FROM transactions
    WHERE tx_status = 'complete' AND amount > 0 AND user_id IS NOT NULL AND event_date IS NOT NULL),
logins AS (
    SELECT * FROM delivered
    WHERE event_name IN ('login', 'login_api')
        AND user_id IS NOT NULL AND event_date IS NOT NULL)"""

# Filters a relation named ``delivered`` to the rows that satisfy the warehouse constraints.
VALIDATION = """
listed AS (SELECT * FROM delivered WHERE entity = 'users' AND length(user_id) <= 50),
well_formed AS (
    SELECT * REPLACE (if(entity = 'deposits', coalesce(amount, 0), amount) AS amount)
    FROM delivered
    WHERE id IS NOT NULL AND event_timestamp IS NOT NULL AND CASE entity
        WHEN 'events' THEN length(user_id) <= 40 AND length(event_name) <= 50
        WHEN 'deposits' THEN
            length(user_id) <= 50 AND length(currency) <= 5 AND length(tx_status) <= 16
        WHEN 'withdrawals' THEN
            length(user_id) <= 50 AND length(currency) <= 8 AND length(tx_status) <= 16
            AND length(interface) <= 16 AND amount IS NOT NULL END),
valid AS (SELECT * FROM well_formed WHERE user_id IN (SELECT user_id FROM listed))"""

VALID_FACTS = f"{SOURCE_RECORDS}, {VALIDATION}"

# Candidate dimension members: every non-null dimension value in the source rows.
DIMENSION_MEMBERS = """
offered AS (
    SELECT load_no, batch_date, entity, member.*
    FROM delivered, unnest([
        {table_name: 'dim_users', member_name: if(entity = 'users', user_id, NULL), room: 50},
        {table_name: 'dim_events', member_name: event_name, room: 50},
        {table_name: 'dim_interfaces', member_name: interface, room: 16},
        {table_name: 'dim_statuses', member_name: tx_status, room: 16},
        {table_name: 'dim_currencies', member_name: currency, room: 16}]) AS m(member)
    WHERE member.member_name IS NOT NULL)"""
