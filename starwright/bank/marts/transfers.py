"""The accumulating snapshot of transfer orders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starwright.bank.feeds import TRANSFERS
from starwright.bank.schedule import MONTHLY_LOADS
from starwright.functions.times import micros_between
from starwright.operators.aggregates import union_all
from starwright.operators.incremental import upsert
from starwright.operators.latest import get_latest_with_aggregates
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import Store
from starwright.sources.tables import INGESTED_AT, with_values

# Each milestone is the earliest ingestion time of a record with one of these statuses.
MILESTONES = {
    "pending_seen_at": ("PENDING",),
    "sent_seen_at": ("SENT",),
    "finished_seen_at": ("SETTLED", "FAILED"),
}

# Store the full latest record so that batch merges are order-independent and idempotent.
LIFECYCLES = replace(
    TRANSFERS,
    name="fact_transfer_lifecycle",
    ddl=f"{TRANSFERS.ddl}, pending_seen_at timestamp, sent_seen_at timestamp, "
    "finished_seen_at timestamp, settle_micros bigint, went_back boolean",
    day="date_sk",
    cluster_by=(),
)


def transfer_lifecycle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Maintain one row per order with its latest state and when each stage was first reported.

    `went_back` flags orders that reverted from a terminal status to an in-progress status.
    """
    feeds = Feeds(spark, source)
    table = Store(spark, target).table(LIFECYCLES)
    milestone_columns = {
        name: when(col("status_code").isin(*statuses), col(INGESTED_AT))
        for name, statuses in MILESTONES.items()
    }
    for load in loads:
        status_updates = (
            feeds.new_in(load).rows(TRANSFERS).withColumns(milestone_columns)
        )
        upsert(
            table,
            _merge_lifecycle_states(status_updates),
            combine=_merge_lifecycle_states,
        )
    return table.read().select(
        "transfer_id",
        "status_code",
        "amount",
        "initiated_ts",
        "settled_ts",
        *MILESTONES,
        "settle_micros",
        "went_back",
    )


def _merge_lifecycle_states(*states: DataFrame) -> DataFrame:
    """Merge any number of partial lifecycle states into one row per order."""
    milestone_aggs = {name: F.min(name) for name in MILESTONES}
    is_in_progress = col("status_code").isin("PENDING", "SENT").eqNullSafe(True)
    return with_values(
        get_latest_with_aggregates(
            union_all(states), TRANSFERS, TRANSFERS.columns[1:], **milestone_aggs
        ),
        settle_micros=micros_between("initiated_ts", "settled_ts"),
        went_back=col("finished_seen_at").isNotNull() & is_in_progress,
    )
