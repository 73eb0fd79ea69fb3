"""Snapshot views and load jobs for the bank's five dimensions.

When the source is the raw layer, snapshot views also include rows ingested after publication.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starwright.bank.schedule import LOAD_TIME, MONTHLY_LOADS
from starwright.bank.star import (
    ACCOUNT,
    ATM_LOCATION,
    CALENDAR,
    CHANNEL,
    CUSTOMER,
    CUSTOMER_WITH_DELETIONS,
)
from starwright.functions.times import instant
from starwright.plans.dimensions import take_snapshot
from starwright.plans.model import Dimension, StarSchema
from starwright.plans.warehouse import Warehouse
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import Store
from starwright.sources.tables import publish_view


def customer_snapshot(
    spark: SparkSession, source: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Publish a view of each customer's current attributes and latest address."""
    snapshot = take_snapshot(CUSTOMER, Feeds(spark, source, live=True))
    return publish_view(
        snapshot.withColumn("valid_from", instant(load_time)), "customer_snapshot"
    )


def account_snapshot(
    spark: SparkSession, source: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Publish a view of each account and its latest status, with codes resolved to names."""
    attributes = [name for name in ACCOUNT.attributes if name != "opened_at"]
    snapshot = take_snapshot(ACCOUNT, Feeds(spark, source, live=True)).select(
        "account_id", "opened_at", *attributes, instant(load_time).alias("valid_from")
    )
    return publish_view(snapshot, "account_snapshot")


def channel_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Publish a view of each channel's current attributes, including inactive channels."""
    snapshot = take_snapshot(CHANNEL, Feeds(spark, source, live=True))
    return publish_view(snapshot, "channel_snapshot")


def atm_location_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Publish a view of each ATM location's current attributes, excluding coordinates."""
    snapshot = take_snapshot(ATM_LOCATION, Feeds(spark, source, live=True))
    return publish_view(snapshot, "atm_location_snapshot")


def dim_date(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Rebuild the date dimension from the earliest business event to the load date plus 30 days."""
    warehouse = Warehouse(Store(spark, target), StarSchema(calendar=CALENDAR))
    warehouse.refresh(Feeds(spark, source), load_time)
    return warehouse.read(CALENDAR)


def dim_customer_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Merge into the SCD Type 2 customer dimension, creating a new version on any change."""
    return _refresh_dimension(CUSTOMER, Feeds(spark, source), target, loads)


def dim_customer_deletions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Merge customers, closing versions on source deletes and opening new ones on reinserts."""
    return _refresh_dimension(
        CUSTOMER_WITH_DELETIONS, Feeds(spark, source), target, loads
    )


def dim_account_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Merge into the SCD Type 2 account dimension. Codes are versioned; names are overwritten."""
    return _refresh_dimension(ACCOUNT, Feeds(spark, source), target, loads)


def dim_channel_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Upsert into the SCD Type 1 channel dimension."""
    return _refresh_dimension(CHANNEL, Feeds(spark, source), target, loads)


def dim_atm_location_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Upsert ATM locations (SCD Type 1). The validity timestamp records when each was last seen."""
    return _refresh_dimension(ATM_LOCATION, Feeds(spark, source), target, loads)


def _refresh_dimension(
    dimension: Dimension, feeds: Feeds, target: str | None, loads: Sequence[Load]
) -> DataFrame:
    warehouse = Warehouse(
        Store(feeds.spark, target), StarSchema(dimensions=(dimension,))
    )
    return warehouse.refresh_through(feeds, loads).read(dimension)
