"""Denormalized tables of customers and their events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from starwright.bank.events import (
    amounts_by_process,
    business_events,
    counts_by_process,
    is_process,
    with_prefecture_as_of_event,
)
from starwright.bank.feeds import ACCOUNTS, CHANNELS, CUSTOMERS, VERIFICATIONS
from starwright.bank.star import ACCOUNT_OPEN, ACTIVITY_FACTS, BANK, DEPOSIT, TRANSFER
from starwright.functions.money import coalesce_zero
from starwright.functions.times import SECONDS_PER_HOUR, micros_between
from starwright.plans.dimensions import enrich
from starwright.plans.model import Fact, AttributeJoin
from starwright.sources.feeds import Feeds
from starwright.sources.store import Store
from starwright.sources.tables import TableSpec, with_values

BUSINESS_EVENTS = TableSpec(
    "mart_business_event",
    """process_name string not null, event_id string not null, event_ts timestamp,
    customer_id string, customer_name string, account_id string, account_type_code string,
    prefecture_code string, channel_name string, amount decimal(38,9)""",
    key=("process_name", "event_id"),
    day="date_sk",
    day_of="event_ts",
)

CUSTOMER_ACTIVITY = TableSpec(
    "mart_customer_activity",
    """customer_id string not null, segment_code string, account_count bigint, deposit_count bigint,
    withdrawal_count bigint, transfer_count bigint, view_count bigint, deposit_amount decimal(38,9),
    withdrawal_amount decimal(38,9), transfer_amount decimal(38,9), last_event_ts timestamp""",
)

ONBOARDING = TableSpec(
    "fact_onboarding",
    """customer_id string not null, joined_ts timestamp, verification_count bigint,
    verified_ts timestamp, opened_ts timestamp, first_deposit_ts timestamp,
    first_transfer_ts timestamp, stages_reached int, hours_to_deposit double""",
)

MILESTONES = ("verified_ts", "opened_ts", "first_deposit_ts", "first_transfer_ts")


def business_event_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a denormalized table of all business events with their dimension attributes."""
    feeds = Feeds(spark, source)
    columns = (
        "event_id",
        "event_ts",
        "customer_id",
        "account_id",
        "channel_code",
        "amount",
    )
    # Join customers last so that the address lookup can reuse the partitioning by customer.
    enriched_events = enrich(
        business_events(feeds, BANK.facts, *columns),
        feeds,
        AttributeJoin(CHANNELS, "channel_code", {"channel_name": "channel_name"}),
        AttributeJoin(
            ACCOUNTS, "account_id", {"account_type_code": "account_type_code"}
        ),
        AttributeJoin(CUSTOMERS, "customer_id", {"customer_name": "legal_name"}),
    )
    table = Store(spark, target).table(BUSINESS_EVENTS)
    table.replace(with_prefecture_as_of_event(enriched_events, feeds))
    return table.read().drop("date_sk")


def customer_activity_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the mart that aggregates all five business processes to one row per customer."""
    feeds = Feeds(spark, source)
    is_account_opening = is_process(ACCOUNT_OPEN)
    activity = (
        business_events(feeds, BANK.facts, "customer_id", "event_ts", "amount")
        .groupBy("customer_id")
        .agg(
            count_if(is_account_opening).alias("account_count"),
            *counts_by_process(ACTIVITY_FACTS),
            *amounts_by_process(ACTIVITY_FACTS),
            F.max(when(~is_account_opening, col("event_ts"))).alias("last_event_ts"),
        )
    )
    measures = activity.drop("customer_id", "last_event_ts").columns
    mart = feeds.latest(CUSTOMERS, "segment_code").join(activity, "customer_id", "left")
    table = Store(spark, target).table(CUSTOMER_ACTIVITY)
    table.replace(mart.withColumns({name: coalesce_zero(name) for name in measures}))
    return table.read()


def onboarding_milestones(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the accumulating snapshot of customer onboarding, from signup to first transfer.

    `stages_reached` counts the milestones in `MILESTONES` order, stopping at the first missing one.
    """

    def first_event_ts(fact: Fact) -> Column:
        return F.min(when(is_process(fact), col("event_ts")))

    feeds = Feeds(spark, source)
    passed_at = when(col("status_code") == "PASSED", col("created_at"))
    verifications = (
        feeds.latest(VERIFICATIONS, "customer_id", "status_code", "created_at")
        .groupBy("customer_id")
        .agg(
            count("*").alias("verification_count"),
            F.min(passed_at).alias("verified_ts"),
        )
    )
    first_events = (
        business_events(
            feeds, [ACCOUNT_OPEN, DEPOSIT, TRANSFER], "customer_id", "event_ts"
        )
        .groupBy("customer_id")
        .agg(
            first_event_ts(ACCOUNT_OPEN).alias("opened_ts"),
            first_event_ts(DEPOSIT).alias("first_deposit_ts"),
            first_event_ts(TRANSFER).alias("first_transfer_ts"),
        )
    )
    customers = feeds.latest(CUSTOMERS, "created_at").withColumnRenamed(
        "created_at", "joined_ts"
    )
    missing_stage_indexes = [
        when(col(name).isNull(), index) for index, name in enumerate(MILESTONES)
    ]
    snapshot = with_values(
        customers.join(verifications, "customer_id", "left").join(
            first_events, "customer_id", "left"
        ),
        verification_count=coalesce_zero("verification_count"),
        stages_reached=coalesce(*missing_stage_indexes, lit(len(MILESTONES))),
        hours_to_deposit=micros_between("joined_ts", "first_deposit_ts")
        / (SECONDS_PER_HOUR * 1e6),
    )
    table = Store(spark, target).table(ONBOARDING)
    table.replace(snapshot)
    return table.read()
