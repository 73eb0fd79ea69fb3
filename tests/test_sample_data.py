"""Tests that sample data follows the specified distributions and is independent of partitioning."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd

from starwright.bank.feeds import ACCOUNTS, CUSTOMERS, EVENT_FEEDS, LEDGER
from starwright.bank.raw.generation import (
    generate_activity,
    generate_entities,
    generate_events,
    generate_history,
)
from starwright.bank.raw.sample_data import DAY, HOUR, MINUTE, SampleBank
from starwright.operators.generate import generate_child_rows
from starwright.sources.feeds import Feeds
from tests.building import at, make_df
from tests.comparing import row_multiset

START = at("2025-07-01")


def assert_proportions(values: pd.Series, expected: dict) -> None:
    actual = values.value_counts(normalize=True, dropna=False)
    assert set(actual.index) == set(expected)
    assert all(
        abs(actual[value] - expected[value]) <= 3 / len(values) ** 0.5
        for value in expected
    )


def assert_uniform(values: pd.Series, low: int, high: int) -> None:
    """Assert that values are integers in [`low`, `high`] with a near-uniform empirical CDF."""
    support = np.arange(low, high + 1)
    values = np.sort(values.to_numpy(dtype=float))
    assert np.isin(values, support).all()
    ecdf = np.searchsorted(values, support, side="right") / len(values)
    assert (
        np.abs(ecdf - (support - low + 1) / len(support)).max()
        <= 3 / len(values) ** 0.5
    )


def test_generates_customers(spark, tables):
    pdf = generate_entities(spark, tables("sf0.01")).toArrow().to_pandas()
    count = Feeds(spark, tables("sf0.01")).rows(LEDGER).count()
    assert sorted(pdf["customer_id"]) == [
        f"CUST{number:06d}" for number in range(1, count + 1)
    ]
    constants = pdf[["segment_code", "status_code", "created_at"]].drop_duplicates()
    assert constants.values.tolist() == [["PERSONAL", "ACTIVE", START + 9 * HOUR]]
    assert_proportions(pdf["gender_code"], {"M": 0.5, "F": 0.5})
    for _, group in pdf.groupby("gender_code"):
        assert_uniform((group["birth_date"] - date(1985, 1, 1)) / DAY, 0, 2000)
        assert_uniform((group["updated_at"] - group["created_at"]) / HOUR, 0, 840)


def test_generates_validity_intervals(spark, tables):
    pdf = generate_history(spark, tables("sf0.1")).toArrow().to_pandas()
    customers = Feeds(spark, tables("sf0.1")).ids(CUSTOMERS).toPandas()
    assert sorted(pdf["customer_id"]) == sorted(customers["customer_id"])
    assert (pdf["valid_from"] == START).all()
    assert pdf["is_current"].equals(pdf["valid_to"].isna())
    assert_proportions(pdf["is_current"], {True: 0.8, False: 0.2})
    assert_proportions(pdf.dropna()["prefecture_code"], {"01": 0.5, "02": 0.5})
    assert_uniform((pdf["valid_to"].dropna() - START) / DAY, 7, 17)


def test_generates_ledger_transactions(spark, tables):
    pdf = generate_events(spark, tables("sf0.01")).toArrow().to_pandas()
    accounts = Feeds(spark, tables("sf0.01")).ids(ACCOUNTS).toPandas()["account_id"]
    expected_ids = [
        (f"TXN{account}_{n:03d}", account) for account in accounts for n in range(1, 41)
    ]
    assert sorted(zip(pdf["txn_id"], pdf["account_id"])) == sorted(expected_ids)
    assert_proportions(
        pdf["txn_type_code"], {"DEPOSIT": 0.4, "WITHDRAWAL": 0.48, "TRANSFER_OUT": 0.12}
    )
    expected_by_type = {
        "DEPOSIT": (1000, 91000, 110),
        "WITHDRAWAL": (1000, 41000, 220),
        "TRANSFER_OUT": (3000, 63000, 220),
    }
    for txn_type, group in pdf.groupby("txn_type_code"):
        low, high, fee = expected_by_type[txn_type]
        assert_uniform(group["amount"], low, high)
        assert (group["fee_amount"] == fee).all()
        assert_proportions(
            group["channel_code"], dict.fromkeys(["ATM", "APP", "API"], 1 / 3)
        )
    assert_uniform((pdf["event_ts"] - START) / MINUTE, 0, 50400)
    assert_uniform((pdf["posted_ts"] - pdf["event_ts"]) / MINUTE, 1, 31)


def test_generates_atm_transfer_and_app_feeds(spark, tables, store):
    generate_activity(spark, tables("sf0.01"), store.root)
    feeds = Feeds(spark, store.root)
    _, atm_txns, transfers, app_events = (
        feeds.rows(feed).toArrow().to_pandas() for feed in EVENT_FEEDS
    )
    assert_proportions(
        atm_txns["atm_txn_type_code"], {"CASH_DEPOSIT": 0.5, "CASH_WITHDRAWAL": 0.5}
    )
    assert_proportions(atm_txns["atm_location_id"], {"SITE01": 0.5, "SITE02": 0.5})
    assert_uniform(atm_txns["amount"], 1000, 81000)
    assert_uniform(atm_txns["fee_amount"], 110, 220)
    assert_uniform(transfers["amount"], 3000, 73000)
    assert_uniform(transfers["fee_amount"], 220, 330)
    assert_uniform(
        (transfers["settled_ts"] - transfers["initiated_ts"]) / MINUTE, 1, 21
    )
    assert_proportions(
        transfers["status_code"] + " in " + transfers["channel_code"],
        {"SETTLED in APP": 1},
    )
    event_names = ["BALANCE_VIEW", "POSTINGS_VIEW", "SIGN_IN"]
    assert_proportions(app_events["event_name"], dict.fromkeys(event_names, 1 / 3))
    assert_proportions(app_events["platform_code"], {"iOS": 0.5, "Android": 0.5})
    for timestamps in (
        atm_txns["atm_txn_ts"],
        transfers["initiated_ts"],
        app_events["event_ts"],
    ):
        assert_uniform((timestamps - START) / MINUTE, 0, 50400)


def test_rows_depend_on_seed_but_not_partitioning_time_zone_or_other_rows(
    spark, strained
):
    def generate_ledger(session, seed: int, *accounts: str):
        accounts_df = make_df(
            session, "account_id string", [[account] for account in accounts]
        )
        return row_multiset(
            SampleBank(seed).ledger(accounts_df).where("account_id = ''")
        )

    assert generate_ledger(spark, 1, "") == generate_ledger(
        strained, 1, "other", "", "third"
    )
    assert generate_ledger(spark, 1, "") != generate_ledger(spark, 2, "")


def test_child_rows_allow_zero_count_and_do_not_truncate_ids(spark):
    parents_df = make_df(spark, "id string", [["P"]])
    assert generate_child_rows(parents_df, "id", 0, "child", "X").isEmpty()
    assert (
        generate_child_rows(parents_df, "id", 1001, "child", "X")
        .select("child")
        .distinct()
        .count()
        == 1001
    )
