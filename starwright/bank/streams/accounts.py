"""Streaming job for the account master feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starwright.bank.feeds import ACCOUNTS
from starwright.bank.schedule import MONTHLY_LOADS
from starwright.bank.star import ACCOUNT
from starwright.functions.keys import version_key
from starwright.operators.dimensions import VALIDITY_DDL, partition_by_end_month
from starwright.operators.latest import get_latest_rows
from starwright.operators.skew import skew_safe_join
from starwright.operators.versions import splice_versions, versions_from_changes
from starwright.session import materialize
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import WriterStep, Store
from starwright.sources.tables import INGESTED_AT, TableSpec
from starwright.streaming.job import StreamJob
from starwright.streaming.replay import replay

DELIVERIES = TableSpec("account_delivery", ACCOUNTS.ddl)

LIVE_ACCOUNTS = partition_by_end_month(
    TableSpec(
        "dim_account_live",
        "account_sk bigint not null, account_id string not null, account_type_code string, "
        f"currency_code string, status_code string, {VALIDITY_DDL}",
        key=("account_sk",),
        unique=True,
    )
)


class AccountVersions(StreamJob):
    """Maintains an SCD Type 2 account dimension, using ingestion time as the effective time."""

    feeds = (ACCOUNTS,)

    def apply(self, batch: DataFrame, step: WriterStep) -> None:
        delivery_table = self.store.table(DELIVERIES)
        delivery_table.append(batch, step)
        account_ids = materialize(batch.select("account_id").distinct(), "members")
        history = skew_safe_join(
            delivery_table.read(), account_ids, "account_id", how="left_semi"
        )
        deduplicated = get_latest_rows(
            history, ACCOUNTS, ACCOUNT.tracked, ("account_id", INGESTED_AT)
        )
        changes = deduplicated.withColumnRenamed(INGESTED_AT, "valid_from")
        versions = versions_from_changes([changes], "account_id")
        keyed_versions = versions.withColumn(
            "account_sk", version_key("account_id", "valid_from")
        )
        splice_versions(self.store.table(LIVE_ACCOUNTS), account_ids, keyed_versions)


def stream_dim_account(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Replay the account feed into an SCD Type 2 dimension tracking type, currency and status."""
    store = Store(spark, target)
    replay(AccountVersions(store), Feeds(spark, source), loads)
    return store.table(LIVE_ACCOUNTS).read().drop(LIVE_ACCOUNTS.day)
