"""Backfill the ATM site key, the only dimension key not available from the ledger."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starwright.bank.quality.reconciliation import match_nearest_atm_transactions
from starwright.bank.schedule import LOAD_TIME
from starwright.bank.star import ATM_LOCATION, BANK, DEPOSIT, WITHDRAWAL
from starwright.functions.keys import UNKNOWN_KEY
from starwright.operators.aggregates import union_all
from starwright.operators.dimensions import known_members
from starwright.operators.incremental import update_in_place
from starwright.operators.skew import skew_safe_join
from starwright.plans.model import Fact
from starwright.plans.warehouse import Warehouse
from starwright.session import cached, run_concurrently
from starwright.sources.feeds import Feeds
from starwright.sources.store import Store

CASH_FACTS = (DEPOSIT, WITHDRAWAL)


def fact_fill_atm_sites(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Backfill ATM site keys on stored cash deposits and withdrawals, and aggregate by site.

    Non-ATM and unmatched events keep the unknown site key.
    """
    feeds = Feeds(spark, source)
    warehouse = Warehouse(
        Store(spark, target), replace(BANK, facts=CASH_FACTS, calendar=None)
    )
    warehouse.refresh(feeds, load_time)
    fill_atm_site_keys(warehouse, feeds)

    def aggregate_by_site(fact: Fact) -> DataFrame:
        measures = {"event_count": lit(1), "amount": col("amount")}
        totals = warehouse.query(fact, ["atm_location_id"], measures)
        return totals.select(lit(fact.name).alias("fact_name"), "*")

    return union_all(map(aggregate_by_site, CASH_FACTS))


def fill_atm_site_keys(warehouse: Warehouse, feeds: Feeds) -> None:
    """Backfill unknown site keys from the nearest ATM transaction, for sites in the dimension."""
    keys = ATM_LOCATION.keys
    sites = known_members(warehouse.read(ATM_LOCATION), keys).select(*keys)
    matches = skew_safe_join(
        match_nearest_atm_transactions(feeds), sites, keys.natural, how="inner"
    )

    with cached(
        matches.select(col("txn_id").alias("event_id"), keys.surrogate)
    ) as event_site_keys:

        def backfill_fact(fact: Fact) -> None:
            unresolved_rows = (
                warehouse.table(fact).read().where(col(keys.surrogate) == UNKNOWN_KEY)
            )
            updates = unresolved_rows.drop(keys.surrogate).join(
                event_site_keys, "event_id"
            )
            update_in_place(warehouse.table(fact), updates)

        run_concurrently(warehouse.spark, backfill_fact, CASH_FACTS)
