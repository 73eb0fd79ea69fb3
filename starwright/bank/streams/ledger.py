"""Streaming jobs for ledger transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwright.bank.events import (
    POSTING_COLUMNS,
    with_fact_columns,
    postings,
    normalize_channel_code,
)
from starwright.bank.feeds import ACCOUNT_STATUSES, ADDRESSES, LEDGER
from starwright.bank.schedule import MONTHLY_LOADS
from starwright.bank.star import DEPOSIT
from starwright.operators.as_of import VersionLookup
from starwright.operators.changes import (
    apply_changes_to_totals,
    latest_row_state_spec,
    id_lookup_state_spec,
    superseding,
)
from starwright.operators.incremental import stored_as
from starwright.plans.facts import is_event
from starwright.plans.model import fact_table
from starwright.session import materialize
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import WriterStep, Store
from starwright.sources.tables import TableSpec
from starwright.streaming.job import StreamJob
from starwright.streaming.replay import replay

LIVE_DEPOSITS = fact_table(
    "fact_deposit_live",
    "customer_id string, address_from timestamp, account_id string, status_from timestamp, "
    "channel_code string, amount decimal(38,9), fee_amount decimal(38,9)",
)

BALANCES = TableSpec(
    "account_balance",
    "account_id string, posting_count bigint, balance decimal(38,9)",
    key=("account_id",),
    buckets=32,
)


class DepositFact(StreamJob):
    """Upserts deposits as they arrive, and deletes those corrected to another transaction type.

    Args:
        store: Table store for the fact table.
        dimensions: Feeds that provide channels, address history and account status history. The
            cached lookup for each history is rebuilt whenever its input files change.
    """

    feeds = (LEDGER,)

    def __init__(self, store: Store, dimensions: Feeds) -> None:
        super().__init__(store)
        self._dimensions = dimensions
        self._prepared: dict[str, tuple[set[str], VersionLookup]] = {}
        state_spec = latest_row_state_spec(
            LEDGER, "deposit_ledger_event", DEPOSIT.feed_columns
        )
        self._memory = id_lookup_state_spec(state_spec)

    def select(self, *streams: DataFrame) -> DataFrame:
        return super().select(*streams).select(*self._memory.columns)

    def apply(self, batch: DataFrame, step: WriterStep) -> None:
        with superseding(self.store.table(self._memory), batch) as change:
            if not change.days:
                return
            deposits = change.map(
                lambda df: with_fact_columns(df.where(is_event(DEPOSIT)), LEDGER)
            )
            with_address = self._with_version_start(
                deposits.after, ADDRESSES, "address_from"
            )
            with_status = self._with_version_start(
                with_address, ACCOUNT_STATUSES, "status_from"
            )
            fact_rows = normalize_channel_code(with_status, self._dimensions)
            with stored_as(
                self.store.table(LIVE_DEPOSITS), deposits.before
            ) as superseded:
                superseded.replace_with(fact_rows, change.step)

    def _with_version_start(
        self, events: DataFrame, history: TableSpec, output_column: str
    ) -> DataFrame:
        join_key = history.key[0]
        history_rows = self._dimensions.rows(history)
        input_files = set(history_rows.inputFiles())
        cached_files, lookup = self._prepared.get(output_column, (None, None))
        if input_files != cached_files:
            version_starts = materialize(
                history_rows.select(*history.key).distinct(), "starts"
            )
            lookup = VersionLookup(
                version_starts.withColumn(output_column, col("valid_from")), join_key
            )
            self._prepared[output_column] = input_files, lookup
        return lookup.attach(events, join_key, "event_ts")


class AccountBalances(StreamJob):
    """Maintains a running balance per account, reversing postings that are later corrected."""

    feeds = (LEDGER,)

    def apply(self, batch: DataFrame, step: WriterStep) -> None:
        state_spec = latest_row_state_spec(
            LEDGER, "balance_ledger_event", POSTING_COLUMNS
        )
        balances = self.store.table(BALANCES)
        sums = {"balance": col("net_flow")}
        with superseding(self.store.table(state_spec), batch) as change:
            apply_changes_to_totals(
                balances, change.map(postings), "posting_count", sums
            )


def stream_fact_deposit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Stream ledger deposits into the fact table, with history versions as of event time."""
    store = Store(spark, target)
    feeds = Feeds(spark, source)
    replay(DepositFact(store, feeds), feeds, loads)
    return store.table(LIVE_DEPOSITS).read()


def stream_account_balance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Maintain each account's running balance from the ledger stream."""
    store = Store(spark, target)
    replay(AccountBalances(store), Feeds(spark, source), loads)
    return store.table(BALANCES).read()
