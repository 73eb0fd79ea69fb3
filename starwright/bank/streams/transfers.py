"""Streaming job for transfer status updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwright.bank.feeds import TRANSFERS
from starwright.bank.schedule import MONTHLY_LOADS
from starwright.operators.changes import (
    apply_changes_to_totals,
    latest_row_state_spec,
    superseding,
)
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import WriterStep, Store
from starwright.sources.tables import TableSpec
from starwright.streaming.job import StreamJob
from starwright.streaming.replay import replay

STATUS_TOTALS = TableSpec(
    "summary_transfer_status",
    "date_sk date, status_code string, transfer_count bigint, amount decimal(38,9)",
    key=("date_sk", "status_code"),
)


class TransferStatusTotals(StreamJob):
    """Aggregates transfer orders by their latest status, ignoring stale updates."""

    feeds = (TRANSFERS,)

    def apply(self, batch: DataFrame, step: WriterStep) -> None:
        state_spec = latest_row_state_spec(
            TRANSFERS, "transfer_last_report", ["amount", "status_code"]
        )
        totals = self.store.table(STATUS_TOTALS)
        sums = {"amount": col("amount")}
        with superseding(self.store.table(state_spec), batch) as change:
            apply_changes_to_totals(totals, change, "transfer_count", sums)


def stream_transfer_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Maintain running transfer totals by order date and current status."""
    store = Store(spark, target)
    replay(TransferStatusTotals(store), Feeds(spark, source), loads)
    return store.table(STATUS_TOTALS).read()
