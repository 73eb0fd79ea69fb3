"""Reconcile feeds that record the same entities or transactions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

from starwright.bank.feeds import (
    ACCOUNT_STATUSES,
    ACCOUNTS,
    ATM_SITES,
    ATM_TRANSACTIONS,
    LEDGER,
    TRANSFERS,
)
from starwright.bank.star import UNKNOWN_ID
from starwright.functions.times import utc_day
from starwright.operators.dimensions import any_column_differs, join_old_and_new
from starwright.operators.matching import join_nearest, pair_by_rank
from starwright.operators.skew import skew_safe_join
from starwright.sources.feeds import Feeds
from starwright.sources.tables import with_values

# Timestamp tolerance and join keys for matching ATM transactions to ledger postings.
CASH_MATCH_TOLERANCE = timedelta(seconds=300)
CASH_JOIN_KEYS = ("account_id", "txn_type_code", "amount")


def reconcile_account_status(spark: SparkSession, source: str) -> DataFrame:
    """Compare each account's status in the master feed with the latest status in its history."""
    feeds = Feeds(spark, source)
    master = feeds.latest(ACCOUNTS, "status_code")
    history = feeds.last_interval(ACCOUNT_STATUSES, "status_code", "valid_from")
    match_type = (
        when(col("new").isNull(), "master_only")
        .when(col("old").isNull(), "history_only")
        .when(any_column_differs(["status_code"]), "differ")
        .otherwise("agree")
    )
    return join_old_and_new(master, history, "account_id").select(
        "account_id",
        match_type.alias("match_type"),
        col("old.status_code").alias("master_status"),
        col("new.status_code").alias("history_status"),
        col("new.valid_from").alias("history_from"),
    )


def reconcile_transfers_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Match settled orders one-to-one with outgoing postings on account, amount and date.

    Unmatched rows on either side are labeled `order_only` or `ledger_only`.
    """
    feeds = Feeds(spark, source)
    event_date = utc_day("event_ts")
    orders = (
        feeds.latest(
            TRANSFERS, "debit_account_id", "amount", "initiated_ts", "status_code"
        )
        .where("status_code = 'SETTLED'")
        .withColumnsRenamed(
            {"debit_account_id": "account_id", "initiated_ts": "event_ts"}
        )
    )
    ledger = feeds.latest(LEDGER, "account_id", "txn_type_code", "amount", "event_ts")
    join_keys = ["account_id", "date_sk", "amount"]
    id_columns = ("transfer_id", "txn_id")
    pairs = pair_by_rank(
        orders.withColumn("date_sk", event_date),
        ledger.where("txn_type_code = 'TRANSFER_OUT'").withColumn(
            "date_sk", event_date
        ),
        join_keys,
        "event_ts",
        id_columns,
    )
    match_type = (
        when(col("txn_id").isNull(), "order_only")
        .when(col("transfer_id").isNull(), "ledger_only")
        .otherwise("paired")
    )
    return pairs.select(*id_columns, match_type.alias("match_type"), *join_keys)


def match_atm_location(spark: SparkSession, source: str) -> DataFrame:
    """Find the ATM transaction and site for each cash deposit and withdrawal in the ledger.

    Matches on account, transaction type and amount, choosing the nearest timestamp and breaking
    ties by smallest id. The site is `UNKNOWN` if there is no match or it is not in the site feed.
    """
    feeds = Feeds(spark, source)
    sites = feeds.latest(ATM_SITES, "prefecture_code").withColumn(
        "site", col("atm_location_id")
    )
    return skew_safe_join(
        match_nearest_atm_transactions(feeds), sites, "atm_location_id"
    ).select(
        "txn_id",
        "atm_txn_id",
        "gap_micros",
        coalesce("site", lit(UNKNOWN_ID)).alias("atm_location_id"),
        "prefecture_code",
    )


def match_nearest_atm_transactions(feeds: Feeds) -> DataFrame:
    """Return ledger cash transactions with the id and site of the ATM record nearest in time."""
    ledger = feeds.latest(LEDGER, *CASH_JOIN_KEYS, "channel_code", "event_ts")
    atm_columns = (
        "account_id",
        "atm_location_id",
        "atm_txn_type_code",
        "amount",
        "atm_txn_ts",
    )
    return join_nearest(
        select_ledger_cash_transactions(ledger),
        select_atm_cash_transactions(
            feeds.latest(ATM_TRANSACTIONS, *atm_columns), "atm_location_id"
        ),
        CASH_JOIN_KEYS,
        "event_ts",
        before=CASH_MATCH_TOLERANCE,
        after=CASH_MATCH_TOLERANCE,
    )


def select_ledger_cash_transactions(ledger: DataFrame) -> DataFrame:
    """Select the ledger deposits and withdrawals made through the ATM channel."""
    cash_txns = ledger.where(
        "channel_code = 'ATM' AND txn_type_code IN ('DEPOSIT', 'WITHDRAWAL')"
    )
    return cash_txns.select("txn_id", *CASH_JOIN_KEYS, "event_ts")


def select_atm_cash_transactions(
    atm_transactions: DataFrame, *columns: str
) -> DataFrame:
    """Select ATM deposits and withdrawals, mapping type and timestamp to the ledger schema."""
    cash_txns = with_values(
        atm_transactions.where(
            "atm_txn_type_code IN ('CASH_DEPOSIT', 'CASH_WITHDRAWAL')"
        ),
        txn_type_code=substring_index("atm_txn_type_code", "_", -1),
        event_ts=col("atm_txn_ts"),
    )
    return cash_txns.select("atm_txn_id", *CASH_JOIN_KEYS, "event_ts", *columns)
