"""Small synthetic test tables covering nulls, ties, boundary values and malformed text."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spreadhouse.schemas import ENTITY_COLUMNS
from spreadhouse.sources.raw_exports import EXPORT_NAMES
from spreadhouse.sources.tables import TABLE_SCHEMAS
from tests.support import at

USERS = [f"user{n}" for n in range(25)]
EDGE_CASE_USERS = [None, "", " ", "USER1", "user1 ", "é" * 41, "🪙" * 50, "x" * 51]
EDGE_CASE_USERS += ['a,"b"\\', "two\r\nlines"]
BATCH_DATES = [
    date(2021, 4, 1),
    date(2022, 5, 22),
    date(2022, 5, 23),
    date(2022, 5, 24),
]
BASE_TIMESTAMPS = [
    "2021-04-01",
    "2021-12-31T23:30",
    "2022-03-13T05:30",
    "2022-04-23",
    "2022-05-23",
]
# The session, transfer, login and funnel window boundaries, and one microsecond either side.
OFFSETS = [
    timedelta(minutes=minutes, microseconds=microseconds)
    for minutes in (0, 5, 10, 30, 60, 24 * 60, 720 * 60)
    for microseconds in (-1, 0, 0, 1)
]
TYPICAL_VALUES = {
    "amount": [Decimal(text) for text in ("1", "1", "2.5", "100", "0.1", "7")],
    "currency": ["mxn", "mxn", "btc", "btc", "usd", "eth"],
    "tx_status": ["complete"] * 5 + ["failed", "pending"],
    "interface": ["app", "web", "api"],
    "event_name": ["login", "login", "login_api", "logout", "login_failed"],
}
EDGE_CASE_VALUES = {
    "id": [None, -1, 2**63 - 1],
    "event_timestamp": [None],
    "user_id": [*EDGE_CASE_USERS, "never listed"],
    "amount": [
        None,
        Decimal(0),
        Decimal(-3),
        Decimal("1e-18"),
        Decimal(f"{'1' * 18}.{'7' * 18}"),
    ],
    "currency": [
        None,
        "",
        "MXN",
        "mxn ",
        "ｍｘｎ",
        "🪙🪙🪙🪙🪙",
        "sixsix",
        "ninenine9",
        "c" * 17,
    ],
    "tx_status": [None, "", "Complete", "s" * 16, "s" * 17],
    "interface": [None, "", "m\u00f3vil", "mo\u0301vil", "i" * 17],
    "event_name": [None, "", "Login", "e" * 50, "e" * 51],
}
BOOKS = (
    ["btc_mxn"] * 5
    + ["usd_mxn"] * 3
    + ["btc_usd"] * 2
    + ["eth_btc", "zun_eth", "eth_mxn"]
)
EDGE_CASE_BOOKS = ["BTC_MXN", "", "usd_usd", "mxn_mxn", "a_b_c", ' we/ird,"=%[1]*']
EDGE_CASE_BOOKS += ["kivo_zun", "far_kivo"]
EDGE_CASE_NUMBERS = [None, "", "n/a", "NaN", "Infinity", "1,5", "1d", "0x10", "1e999"]
EDGE_CASE_NUMBERS += ["0", "-2", " 99.5 ", "1e2"]


def _sample_value(rng, typical_values, edge_cases, edge_case_rate=0.06):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _generate_facts(rng, entity, count):
    rows = []
    for _ in range(count):
        typical_values = {
            **TYPICAL_VALUES,
            "id": range(count // 2),
            "event_timestamp": [at(rng.choice(BASE_TIMESTAMPS)) + rng.choice(OFFSETS)],
            "user_id": ["robot"] * 12 + USERS,
        }
        row = {
            name: _sample_value(rng, typical_values[name], EDGE_CASE_VALUES[name])
            for name in ENTITY_COLUMNS[entity]
        }
        small_batch_date = date(2022, 6, 1) + timedelta(days=rng.randrange(30))
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            rows.append(
                {
                    **row,
                    "batch_date": _sample_value(rng, BATCH_DATES, [small_batch_date]),
                }
            )
    return rows


def _generate_users(rng):
    user_ids = ["robot", *USERS, *USERS[:8], *EDGE_CASE_USERS, "idle", "late"]
    return [
        {"user_id": user, "batch_date": rng.choice(BATCH_DATES)} for user in user_ids
    ]


def _generate_transfer_chain():
    """Return deposits and withdrawals that chain transfers through 20 otherwise inactive accounts."""
    accounts = [f"mule{n * 7 % 20:02d}" for n in range(20)]
    base_row = {
        "id": 10**6,
        "currency": "xrp",
        "tx_status": "complete",
        "batch_date": BATCH_DATES[0],
    }
    base_row["event_timestamp"] = at("2021-06-01")
    transfers = [{**base_row, "amount": Decimal(n)} for n in range(1, 20)]
    withdrawals = [
        {**row, "user_id": user, "interface": "api"}
        for row, user in zip(transfers, accounts)
    ]
    return [
        {**row, "user_id": user} for row, user in zip(transfers, accounts[1:])
    ], withdrawals


def _generate_book_side(rng, best_price, direction):
    def generate_level():
        price = repr(best_price + direction * rng.choice([0, 0, 0.05, 0.3, 2]))
        amount = rng.choice(["1", "50", "100", "2000.5"])
        typical_values = {"price": price, "amount": amount}
        return {
            name: _sample_value(rng, [text], EDGE_CASE_NUMBERS)
            for name, text in typical_values.items()
        }

    levels = [
        _sample_value(rng, [generate_level()], [None]) for _ in range(rng.randint(1, 5))
    ]
    return _sample_value(rng, [levels], [None, []], 0.03)


def _generate_snapshots(rng, count):
    rows, event_time = [], at("2022-05-22T23:40")
    for snapshot_id in rng.sample(range(count), count):
        event_time += timedelta(
            seconds=_sample_value(
                rng, [0, 0, 0.5, 1, 1], [10, 60, 60.000001, 600], 0.01
            )
        )
        delay = _sample_value(rng, [0, 0, 1], [600, 600.000001, 7200])
        rows.append(
            {
                "snapshot_id": snapshot_id,
                "book": _sample_value(rng, BOOKS, EDGE_CASE_BOOKS),
                "received_at": event_time + timedelta(seconds=delay),
                "updated_at": _sample_value(rng, [event_time], [None], 0.03),
                "sequence_no": _sample_value(
                    rng, [len(rows) + rng.randint(-3, 3)], [None], 0.1
                ),
                "bids": _generate_book_side(
                    rng, rng.choice([99.99] * 6 + [99.5, 99, 100, 100.2]), -1
                ),
                "asks": _generate_book_side(rng, 100, 1),
            }
        )
    return rows


def _generate_responses(rng, snapshots):
    edge_case_timestamps = [
        "2022-02-30T10:00:00Z",
        "2022-05-23T00:00:00",
        "2022-05-22T18:30:00.25-06:00",
        7,
    ]
    rows = []
    for snapshot in snapshots:
        updated_at = snapshot["updated_at"] and snapshot["updated_at"].isoformat()
        payload = {
            "asks": _sample_value(
                rng, [snapshot["asks"]], ["[]", {}, [{"price": 101.25}, 3, [], {}]]
            ),
            "sequence": _sample_value(
                rng, ["17", 18], [None, "1.5", 2**63, "x", [1]], 0.2
            ),
            "updated_at": _sample_value(rng, [updated_at], edge_case_timestamps),
            "bids": snapshot["bids"],
        }
        body = json.dumps(
            {"payload": payload, "extra": [1]}, indent=rng.choice([None, 1])
        )
        malformed_bodies = [
            None,
            "",
            "null",
            "{}",
            "<html>",
            body[:-1],
            f"{body} x",
            f"{body}]",
        ]
        malformed_bodies += [f"[{body}]", f"{body},{body}", '{"payload":[]}']
        malformed_bodies += [json.dumps({"payload": json.dumps(payload)})]
        rows.append(
            {
                "response_id": snapshot["snapshot_id"],
                "book": snapshot["book"],
                "received_at": snapshot["received_at"],
                "http_status": _sample_value(rng, [200], [203, 429]),
                "response_body": _sample_value(rng, [body], malformed_bodies, 0.15),
            }
        )
    return rows


def _make_line_rows(path, lines, first_line=1, **extra_columns):
    return [
        {"file_path": path, "line_no": line_no, "line_text": line, **extra_columns}
        for line_no, line in enumerate(lines, start=first_line)
    ]


def _generate_export_lines(rng):
    typical_values = {
        "id": ["1", "2", '"3"', "+4", "007"],
        "event_timestamp": ["2022-05-23 07:05:00", "2022-05-22T23:59:59.999999-06:00"],
        "user_id": ["user1", "user2", '"user3"'],
        "amount": ["1", "2.5E+3", "-.5", "0", "1e-08", "0.0000000000000000005"],
        "currency": ["mxn", "btc"],
        "tx_status": ["complete"],
        "interface": ["app"],
        "event_name": ["login"],
        "note": ['"said ""no"", twice"', "C:\\dir\\", f'"{"long, " * 3000}"'],
    }
    edge_cases = [
        "",
        '""',
        " ",
        "user_id",
        "#x",
        "1.5",
        " 1",
        "9" * 19,
        "1e18",
        'a"b',
        '"open',
        '"a"b',
    ]
    edge_cases += [
        "a,b",
        '"a,""b"""',
        "2022-02-30 10:00:00",
        "2022-03-13 02:30:00",
        "x" * 51,
        "c\rr",
    ]
    rows = _make_line_rows("temp/other.csv", ["user_id", "user9"], entity="audit")
    for entity, columns in ENTITY_COLUMNS.items():
        layouts = [list(columns), rng.sample([*columns, "note"], len(columns) + 1)]
        layouts += [[*columns[:-1], "note"], list(columns)]
        for file_index, layout in enumerate(layouts):
            records = [
                ",".join(
                    _sample_value(rng, typical_values[name], edge_cases, 0.1)
                    for name in layout
                )
                for _ in range(50)
            ]
            if layout == ["user_id"]:
                records += edge_cases
            header = ",".join(
                f'"{name}"' if file_index == 1 else name for name in layout
            )
            lines = [
                line + "\r" * (file_index == 1)
                for line in [header, *records, "", header]
            ]
            path = f"temp/export {file_index}/{EXPORT_NAMES[entity]}"
            rows += _make_line_rows(
                path, lines, first_line=2 if file_index == 3 else 1, entity=entity
            )
    return rows


def _generate_lake_lines(rng):
    header = "timestamp,book,bid,ask,spread"
    typical_values = [
        [
            '"2021-12-24 00:00:01+00:00"',
            "2021-12-23T18:00:01-06:00",
            '"2021-12-24 23:59:59.5Z"',
        ],
        ['"usd_mxn"', "usd_mxn", '"XRP_USD"', '"a,""b"""'],
        ["99.0", '"99"', "9.95e1"],
        ["100.0", "100", "0"],
        ["1.0", "0.5", "0.25", "0.251", "-0.0", "0"],
    ]
    edge_cases = ["", '""', "nan", "inf", "1,2", " 1", '"x', "2021-12-24 00:00:01"]
    paths = [
        "data_lake/markets/usd_mxn/bid_ask_spread/20211224/00/a-part-0.csv",
        "data_lake/markets/usd_mxn/bid_ask_spread/20211224/00/_part-1.csv",
        "copy/usd_mxn/bid_ask_spread/20211224/00/a-part-0.csv",
        "XRP_USD/bid_ask_spread/20211224/00/a-part-0.csv",
        "markets/Xrp_usd/bid_ask_spread/20211225/23/a-part-7.csv",
        "markets/btc mxn+é/bid_ask_spread/20211224/23/a.csv",
        "markets/usd_mxn/bid_ask_spread/20211224/00/notes.txt",
        "markets/usd_mxn/trades/20211224/00/a.csv",
    ]
    rows = _make_line_rows(
        "markets/eth_mxn/bid_ask_spread/20211224/05/header-only.csv", [header]
    )
    for file_index, path in enumerate(paths):
        lines = [
            ",".join(
                _sample_value(rng, values, edge_cases, 0.04)
                for values in typical_values
            )
            for _ in range(60)
        ]
        lines = [header] * (file_index % 2) + [*lines, "", header, " ", "a,b"]
        rows += _make_line_rows(path, [line + rng.choice(["", "\r"]) for line in lines])
    return rows


def _write(output_dir, rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir, seed=0):
    """Write all tables, skewed so one user and one book account for about a third of the rows."""
    rng = random.Random(seed)
    snapshots = _generate_snapshots(rng, 2_400)
    chain_deposits, chain_withdrawals = _generate_transfer_chain()
    return _write(
        output_dir,
        {
            "exchange_users": _generate_users(rng),
            "deposits": _generate_facts(rng, "deposits", 300) + chain_deposits,
            "withdrawals": _generate_facts(rng, "withdrawals", 300) + chain_withdrawals,
            "user_events": _generate_facts(rng, "events", 400),
            "raw_csv_lines": _generate_export_lines(rng),
            "book_snapshots": snapshots,
            "book_responses": _generate_responses(rng, snapshots[::4]),
            "lake_csv_lines": _generate_lake_lines(rng),
        },
    )


def write_empty_tables(output_dir):
    """Write an empty Parquet file for each table."""
    return _write(output_dir, {})
