"""Streaming reconciliation of ATM cash transactions against the ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.bank.feeds import ATM_TRANSACTIONS, LEDGER
from starwright.bank.quality.reconciliation import (
    CASH_JOIN_KEYS,
    CASH_MATCH_TOLERANCE,
    select_atm_cash_transactions,
    select_ledger_cash_transactions,
)
from starwright.bank.schedule import MONTHLY_LOADS
from starwright.operators.aggregates import union_all
from starwright.operators.changes import first_seen
from starwright.operators.matching import join_within_tolerance
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import WriterStep, Store
from starwright.sources.tables import TableSpec
from starwright.streaming.job import StreamJob
from starwright.streaming.replay import replay

# Each row has either atm_txn_id (ATM) or txn_id (ledger), never both.
CASH_MOVEMENTS = TableSpec(
    "cash_movement",
    "atm_txn_id string, txn_id string, account_id string, txn_type_code string, "
    "amount decimal(38,9), event_ts timestamp",
    day="date_sk",
    day_of="event_ts",
)

ATM_LEDGER_PAIRS = TableSpec(
    "atm_ledger_pair",
    "atm_txn_id string not null, txn_id string, gap_micros bigint, date_sk date",
    key=("atm_txn_id", "txn_id"),
    day="date_sk",
)


class CashMatching(StreamJob):
    """Matches ATM transactions to ledger transactions regardless of arrival order or delay."""

    feeds = (ATM_TRANSACTIONS, LEDGER)

    def select(self, *streams: DataFrame) -> DataFrame:
        atm_txns, ledger_txns = streams
        return union_all(
            [
                select_atm_cash_transactions(atm_txns),
                select_ledger_cash_transactions(ledger_txns),
            ]
        )

    def apply(self, batch: DataFrame, step: WriterStep) -> None:
        movements = self.store.table(CASH_MOVEMENTS)
        with first_seen(movements, batch) as change:
            candidate_ordinals = {
                day.toordinal() + n for day in change.days - {None} for n in (-1, 0, 1)
            }
            candidate_days = [
                day
                for day in movements.days()
                if day and day.toordinal() in candidate_ordinals
            ]
            incoming = change.after
            existing = movements.read(candidate_days)
            new_pairs = _match_atm_to_ledger(
                incoming, union_all([existing, incoming])
            ).union(_match_atm_to_ledger(existing, incoming))
            self.store.table(ATM_LEDGER_PAIRS).append(new_pairs, change.step)


def _match_atm_to_ledger(atm_source: DataFrame, ledger_source: DataFrame) -> DataFrame:
    atm_txns = atm_source.dropna(subset="atm_txn_id").drop("txn_id")
    ledger_txns = ledger_source.dropna(subset="txn_id").drop("atm_txn_id", "date_sk")
    pairs = join_within_tolerance(
        atm_txns, ledger_txns, CASH_JOIN_KEYS, "event_ts", CASH_MATCH_TOLERANCE
    )
    return pairs.select(
        "atm_txn_id", "date_sk", "txn_id", F.abs("gap_micros").alias("gap_micros")
    )


def read_match_results(store: Store) -> DataFrame:
    """Return matched ID pairs with their minimum time gap, plus unmatched ATM transaction IDs.

    Matches are never retracted, but any later batch may match a currently unmatched transaction.
    Unmatched IDs are therefore computed at read time, which keeps the stream append-only.
    """
    atm_ids = (
        store.table(CASH_MOVEMENTS).read().select("atm_txn_id").dropna().distinct()
    )
    pairs = store.table(ATM_LEDGER_PAIRS).read()
    unmatched = atm_ids.join(
        pairs.select("atm_txn_id").distinct(), "atm_txn_id", "left_anti"
    )
    matched = pairs.groupBy(*ATM_LEDGER_PAIRS.key).agg(
        F.min("gap_micros").alias("gap_micros")
    )
    return union_all([matched, unmatched])


def stream_atm_ledger_pairs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Reconcile the ATM and ledger streams. A null `txn_id` means there is no ledger match."""
    store = Store(spark, target)
    replay(CashMatching(store), Feeds(spark, source), loads)
    return read_match_results(store)
