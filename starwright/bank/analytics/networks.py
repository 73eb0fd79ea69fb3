"""Graph analytics on customer households and internal transfers between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starwright.bank.feeds import (
    ACCOUNT_STATUSES,
    ADDRESSES,
    APP_EVENTS,
    CUSTOMERS,
    TRANSFERS,
)
from starwright.operators.aggregates import union_all
from starwright.operators.graph import connected_components, page_rank, shortest_hops
from starwright.operators.skew import skew_safe_join
from starwright.session import materialize
from starwright.sources.feeds import Feeds

OWN_BANK_CODE = "0700"


def customer_households(
    spark: SparkSession, source: str, max_customers_per_value: int = 10
) -> DataFrame:
    """Group customers linked by a shared address or device, directly or transitively.

    Values shared by more than `max_customers_per_value` customers are treated as dormitories or
    placeholders and ignored. The household id is the smallest customer id in the household.
    """
    feeds = Feeds(spark, source)
    attribute_cols = ["kind", "value"]
    customers = feeds.ids(CUSTOMERS)
    attributes = union_all(
        feeds.rows(feed)
        .select("customer_id", lit(name), name)
        .toDF("customer_id", *attribute_cols)
        for feed, name in ((ADDRESSES, "address_line"), (APP_EVENTS, "device_id"))
    )
    customer_attributes = skew_safe_join(
        attributes.where("value != ''").distinct(),
        customers,
        "customer_id",
        how="inner",
    )
    customer_attributes = materialize(customer_attributes, "traits")
    # Linking each customer to the group's minimum id gives the same components as all-pairs edges.
    shared_attributes = (
        customer_attributes.groupBy(*attribute_cols)
        .agg(F.min("customer_id").alias("target"), count("*").alias("sharers"))
        .where(col("sharers").between(2, max_customers_per_value))
    )
    edges = skew_safe_join(
        customer_attributes, shared_attributes, attribute_cols, how="inner"
    ).selectExpr("customer_id AS source", "target")

    members = connected_components(edges).toDF("customer_id", "household_id")
    household_sizes = members.groupBy("household_id").count()
    return customers.join(
        skew_safe_join(members, household_sizes, "household_id"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("household_id", "customer_id").alias("household_id"),
        coalesce("count", lit(1)).alias("household_size"),
    )


def transfer_hops_from_frozen(spark: SparkSession, source: str) -> DataFrame:
    """Find accounts reachable by transfers from ever-frozen accounts, with minimum hop counts."""
    feeds = Feeds(spark, source)
    frozen_accounts = (
        feeds.rows(ACCOUNT_STATUSES)
        .where("status_code = 'FROZEN'")
        .select("account_id")
    )
    reachable_accounts = shortest_hops(
        build_internal_transfer_edges(feeds), frozen_accounts
    )
    return reachable_accounts.toDF("account_id", "hops", "source_account_id")


def account_transfer_rank(
    spark: SparkSession, source: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank centrality in the internal transfer graph."""
    scores = page_rank(
        build_internal_transfer_edges(Feeds(spark, source)), iterations, damping
    )
    return scores.withColumnRenamed("node", "account_id")


def build_internal_transfer_edges(feeds: Feeds) -> DataFrame:
    """Return a payer-to-payee edge for each settled transfer within the bank."""
    columns = ("debit_account_id", "dest_bank_code", "dest_account_id", "status_code")
    return (
        feeds.latest(TRANSFERS, *columns)
        .where(col("dest_bank_code") == OWN_BANK_CODE)
        .where("status_code = 'SETTLED' AND dest_account_id != ''")
        .selectExpr("debit_account_id AS source", "dest_account_id AS target")
    )
