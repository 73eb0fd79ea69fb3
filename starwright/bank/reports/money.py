"""Reports on ATM cash flow, fee revenue and transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    when,
)

from starwright.bank.events import business_events, route_code
from starwright.bank.feeds import ACCOUNTS, ATM_SITES, ATM_TRANSACTIONS, TRANSFERS
from starwright.bank.star import DEPOSIT, TRANSFER, UNKNOWN_ID, WITHDRAWAL, decoded
from starwright.functions.money import total
from starwright.functions.times import utc_month
from starwright.operators.aggregates import GROUPING_MASK, aggregate_with_subtotals
from starwright.plans.dimensions import enrich
from starwright.sources.feeds import Feeds

# ATM hierarchy levels, indexed by the number of rolled-up columns.
ROLLUP_LEVELS = ["site", "city", "prefecture", "total"]


def atm_cash_geography_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up ATM deposits and withdrawals by site, city and prefecture, with a grand total."""

    def sum_amount(txn_type: str) -> Column:
        return F.sum(when(col("atm_txn_type_code") == txn_type, col("amount")))

    feeds = Feeds(spark, source)
    measures = ("txn_count", "cash_in", "cash_out")
    site_totals = (
        feeds.latest(ATM_TRANSACTIONS, "atm_location_id", "atm_txn_type_code", "amount")
        .where("atm_txn_type_code IN ('CASH_DEPOSIT', 'CASH_WITHDRAWAL')")
        .groupBy("atm_location_id")
        .agg(count("*"), sum_amount("CASH_DEPOSIT"), sum_amount("CASH_WITHDRAWAL"))
        .toDF("site", *measures)
    )
    sites = feeds.latest(ATM_SITES, "prefecture_code", "city_name")
    with_location = site_totals.join(
        sites, col("site") == col("atm_location_id"), "left"
    )
    rollup = aggregate_with_subtotals(
        with_location.fillna(UNKNOWN_ID, "atm_location_id"),
        ["prefecture_code", "city_name", "atm_location_id"],
        {name: total(name) for name in measures},
    )
    enriched = enrich(
        rollup, feeds, decoded("PREFECTURE", "prefecture_code", "prefecture_name")
    )
    return enriched.select(
        get(lit(ROLLUP_LEVELS), bit_count(GROUPING_MASK)).alias("rollup_level"),
        "prefecture_code",
        "prefecture_name",
        "city_name",
        "atm_location_id",
        *measures,
    )


def fee_revenue_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate fee revenue for every combination of month, business process and account type.

    Events are pre-aggregated by account, so the cube expands account totals instead of raw events.
    """
    feeds = Feeds(spark, source)
    events = business_events(
        feeds, [DEPOSIT, WITHDRAWAL, TRANSFER], "event_ts", "account_id", "fee_amount"
    )
    account_totals = events.groupBy(
        "account_id", utc_month("event_ts").alias("month_start"), "process_name"
    ).agg(
        count("*").alias("events"),
        F.sum("fee_amount").alias("fees"),
        (F.max("fee_amount") > 0).alias("has_paid"),
    )
    return aggregate_with_subtotals(
        account_totals.join(
            feeds.latest(ACCOUNTS, "account_type_code"), "account_id", "left"
        ),
        ["month_start", "process_name", "account_type_code"],
        {
            "event_count": total("events"),
            "paying_accounts": count_distinct(when(col("has_paid"), col("account_id"))),
            "fee_amount": total("fees"),
        },
        cube=True,
    )


def transfers_by_destination(spark: SparkSession, source: str) -> DataFrame:
    """Report transfer orders by destination bank and branch, with the names of both."""
    feeds = Feeds(spark, source)
    group_keys = ("dest_bank_code", "dest_branch_code")
    totals = (
        feeds.latest(
            TRANSFERS, *group_keys, "debit_account_id", "amount", "status_code"
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("transfer_count"),
            count_if(col("status_code") == "FAILED").alias("failed_count"),
            count_distinct("debit_account_id").alias("payer_count"),
            total("amount").alias("amount"),
        )
    )
    enriched = enrich(
        totals.withColumn("route", route_code()),
        feeds,
        decoded("BANK", "dest_bank_code", "bank_name"),
        decoded("BRANCH", "route", "branch_name"),
    )
    measures = totals.drop(*group_keys).columns
    return enriched.select(*group_keys, "bank_name", "branch_name", *measures)
