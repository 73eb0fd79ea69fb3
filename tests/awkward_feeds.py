"""Synthetic test feeds in which nearly every row is an edge case.

Each column is sampled from a few values to produce duplicate and conflicting IDs, tied timestamps,
overlapping intervals, and times on and around every boundary that the jobs use.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from starwright.bank import feeds
from starwright.orders.sales import ORDER_STAR_CONFIG_PATH
from starwright.plans.config import read_star_config
from starwright.sources.tables import TableSpec
from tests.building import at, write_feeds

_TICK = timedelta(microseconds=1)
_DAYS = [
    "2023-12-29",
    "2024-01-01",
    "2024-01-31",
    "2024-02-01",
    "2024-02-29",
    "2024-03-01",
]
_TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 5, 10, 30, 60, 15 * 60, 30 * 60)
]
_TIMES = [
    at(day) + offset + n * _TICK
    for day in _DAYS
    for offset in _TIME_OFFSETS
    for n in (-1, 0, 0, 0, 1)
]

_CUSTOMERS = ["C1"] * 5 + ["C2", "C3", "C4", "C5", "c1", "C1 ", "", "\U00020bb7", "ｱ"]
_ACCOUNTS = ["A1"] * 5 + [
    "A2",
    "A3",
    "A4",
    "A5",
    "a1",
    "\N{IDEOGRAPHIC SPACE}A1",
    "",
    "A",
]
_TEXTS = ["x", "X", "", " ", 'a,"b"\\', "two\nlines", "が", "が", "\U00020bb7", "ｱ"]
_AMOUNTS = ["1000"] * 6 + [
    "0",
    "-1",
    "-2.5",
    "0.005",
    "0.000000001",
    "9223372036854775807.5",
]

_VALUES_BY_COLUMN = {
    "customer_id": _CUSTOMERS,
    "account_id": _ACCOUNTS,
    "debit_account_id": _ACCOUNTS,
    "dest_account_id": [*_ACCOUNTS, "1234567890123"],
    "counterparty_account": ["007", "12 ", "１２", "+1", "1\n", "", "9" * 18, "9" * 19],
    "txn_type_code": [
        *["DEPOSIT", "WITHDRAWAL", "TRANSFER_OUT"] * 3,
        *["TRANSFER_IN", "INTEREST", "FEE", "VOID", "deposit"],
    ],
    "atm_txn_type_code": [*["CASH_DEPOSIT", "CASH_WITHDRAWAL"] * 3, "DEPOSIT"],
    "event_name": ["BALANCE_VIEW", "BALANCE_VIEW", "SIGN_IN"],
    "channel_code": ["ATM", "ATM", "ATM", "APP", "app", "WEB", "MAIL", ""],
    "account_type_code": ["ORD", "SAV"],
    "currency_code": ["JPY", "JPY", "JPY", "USD"],
    "prefecture_code": ["01", "02"],
    "city_name": ["North", "South"],
    "atm_location_id": ["S1", "S2", "S3", "s1", ""],
    "dest_bank_code": ["0700", "0700", "700"],
    "dest_branch_code": ["001", "002"],
    "code_set": [
        "ACCOUNT_TYPE",
        "CURRENCY",
        "ACCOUNT_STATUS",
        "PREFECTURE",
        "BANK",
        "BRANCH",
    ],
    "code_value": ["ORD", "JPY", "ACTIVE", "01", "0700", "0700-001"],
    "entity_type": ["CUSTOMER", "CUSTOMER", "CUSTOMER", "ACCOUNT", "customer"],
    "entity_id": _CUSTOMERS,
    "status_code": ["ACTIVE", "ACTIVE", "FROZEN", "PASSED"],
}

_VALUES_BY_TYPE = {
    "string": _TEXTS,
    "timestamp": _TIMES,
    "timestamp_ntz": [time.replace(tzinfo=None) for time in _TIMES],
    "date": [date(1950, 1, 1), date(2000, 2, 29)],
    "decimal(38,9)": [Decimal(amount) for amount in _AMOUNTS],
    "double": [1.25, 100.5, float("nan"), float("inf"), float("-inf")],
    "boolean": [True, True, False],
    "bigint": list(range(12)),
    "int": list(range(5)),
}

_ORDER_STATUSES = ["PENDING", "SENT", "SETTLED", "SETTLED", "SETTLED", "FAILED"]

_ROW_COUNTS = {
    feeds.LEDGER: 900,
    feeds.APP_EVENTS: 500,
    feeds.ATM_TRANSACTIONS: 400,
    feeds.TRANSFERS: 400,
    feeds.ADDRESSES: 90,
    feeds.ACCOUNT_STATUSES: 90,
    feeds.CODES: 90,
    feeds.CHANNELS: 7,
    feeds.ATM_SITES: 7,
}


def write_edge_case_feeds(folder: Path, seed: int) -> str:
    """Write the bank's feeds and the order extracts."""
    rng = random.Random(seed)
    rows_by_feed = {spec: _feed_rows(spec, rng) for spec in feeds.ALL_FEEDS}
    star = read_star_config(ORDER_STAR_CONFIG_PATH)
    (buyer_dim,), (order_fact,) = star.dimensions, star.facts
    row_counts = {
        order_fact.feed: 80,
        buyer_dim.feed: 9,
        **{join.feed: 4 for join in buyer_dim.joins},
    }
    for spec, count in row_counts.items():
        rows_by_feed[spec] = [
            _random_row(spec, rng) | {spec.key[0]: key} for key in range(count)
        ]
    rows_by_feed[feeds.DELETIONS] = [
        _random_row(feeds.DELETIONS, rng) for _ in range(20)
    ]
    rows_by_feed[feeds.CODES] += [_city_row(rng) for _ in range(12)]
    return write_feeds(folder, rows_by_feed)


def _city_row(rng: random.Random) -> dict:
    return _random_row(feeds.CODES, rng) | {
        "code_set": "CITY",
        "code_name": rng.choice(_VALUES_BY_COLUMN["city_name"]),
        "parent_code": rng.choice(["01", "01", "02"]),
    }


def _feed_rows(spec: TableSpec, rng: random.Random) -> list[dict]:
    rows: list[dict] = []
    for index in range(_ROW_COUNTS.get(spec, 30)):
        row = _random_row(spec, rng)
        if spec.key[0] not in _VALUES_BY_COLUMN:
            row[spec.key[0]] = f"E{index}"
        if rows and rng.random() < 0.45:
            # Redeliver an earlier row: unchanged, corrected, with another ingestion time, or both.
            changed_columns = rng.sample(spec.columns[1:], rng.choice([0, 1, 4]))
            changed_columns += rng.choice([[], ["_ingested_at"], ["_ingested_at"]])
            row = rng.choice(rows) | {name: row[name] for name in changed_columns}
        rows.append(row)
    return rows


def _random_row(spec: TableSpec, rng: random.Random) -> dict:
    row = {}
    for field in spec.schema:
        candidates = (
            _VALUES_BY_COLUMN.get(field.name)
            or _VALUES_BY_TYPE[field.dataType.simpleString()]
        )
        if spec is feeds.TRANSFERS and field.name == "status_code":
            candidates = _ORDER_STATUSES
        is_null = field.nullable and rng.random() < 0.1
        row[field.name] = None if is_null else rng.choice(candidates)
    if spec in feeds.EVENT_FEEDS and row[spec.day_of]:
        # Limit how far event time leads ingestion, or high-water marks would exclude other events.
        min_ingested_at = row[spec.day_of] - timedelta(hours=1)
        row["_ingested_at"] = rng.choice(
            sorted(t for t in _TIMES if t >= min_ingested_at)[:70]
        )
    return row
