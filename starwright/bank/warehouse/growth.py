"""Add fact tables for new business processes to an existing star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from starwright.bank.feeds import ATM_TRANSACTIONS, VERIFICATIONS
from starwright.bank.schedule import MONTHLY_LOADS
from starwright.bank.star import ACCOUNT, ATM_LOCATION, BANK, CUSTOMER
from starwright.bank.warehouse.facts import (
    MEMBER_COLUMNS,
    union_fact_tables,
    with_natural_keys,
)
from starwright.plans.model import EVENT_COLUMNS, Fact, DimensionLookup, fact_table
from starwright.plans.warehouse import Warehouse
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import Store

ATM_TRANSACTION = Fact(
    fact_table(
        "fact_atm_transaction",
        "customer_sk bigint, account_sk bigint, atm_location_sk bigint, atm_txn_type_code string, "
        "amount decimal(38,9)",
    ),
    ATM_TRANSACTIONS,
    time="atm_txn_ts",
    lookups=tuple(
        DimensionLookup(dim, dim.keys.natural)
        for dim in (CUSTOMER, ACCOUNT, ATM_LOCATION)
    ),
)

VERIFICATION = Fact(
    fact_table("fact_kyc_verification", "customer_sk bigint, status_code string"),
    VERIFICATIONS,
    time="created_at",
    lookups=(DimensionLookup(CUSTOMER, "customer_id"),),
)


def warehouse_add_processes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Refresh the warehouse, then backfill the ATM transaction and KYC verification facts.

    The backfill resolves keys against the existing dimensions and does not modify existing tables.
    """
    feeds = Feeds(spark, source)
    store = Store(spark, target)
    Warehouse(store, BANK).refresh_through(feeds, loads)
    warehouse = Warehouse(store, BANK.around(ATM_TRANSACTION, VERIFICATION))
    warehouse.load_facts(feeds, loads[-1].at)
    return with_natural_keys(
        union_fact_tables(warehouse), warehouse, warehouse.star.dimensions
    ).select(
        "fact_name",
        *EVENT_COLUMNS,
        coalesce("atm_txn_type_code", "status_code").alias("event_code"),
        "amount",
        *MEMBER_COLUMNS,
        "atm_location_id",
    )
