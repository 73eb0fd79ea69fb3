"""Two strategies for late-arriving dimensions: inferring members and rekeying facts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from starwright.bank.schedule import MONTHLY_LOADS
from starwright.bank.star import ACCOUNT, BANK, CHANNEL, CUSTOMER, DEPOSIT
from starwright.bank.warehouse.facts import (
    MEMBER_COLUMNS,
    union_fact_tables,
    with_natural_keys,
)
from starwright.functions.money import coalesce_zero
from starwright.functions.times import instant
from starwright.operators.aggregates import union_all
from starwright.operators.dimensions import FILLED_AT, INFERRED_AT
from starwright.plans.facts import is_repaired
from starwright.plans.model import Dimension
from starwright.plans.warehouse import Warehouse
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import Store

DIMENSIONS_WITH_INFERRED_MEMBERS = tuple(
    replace(dimension, infers_members=True) for dimension in (CUSTOMER, ACCOUNT)
)
BANK_WITH_INFERRED_MEMBERS = BANK.with_dimensions(*DIMENSIONS_WITH_INFERRED_MEMBERS)


def warehouse_infer_members(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Refresh the warehouse with inferred customers and accounts, so facts need no rekeying.

    Returns each version with its fact row count and the loads that inferred and populated it.
    """
    warehouse = Warehouse(Store(spark, target), BANK_WITH_INFERRED_MEMBERS)
    warehouse.refresh_through(Feeds(spark, source), loads)
    fact_rows = union_fact_tables(warehouse)

    def get_load_number(timestamp_column: str) -> Column:
        cases = (
            when(col(timestamp_column) == instant(load.at), load.number)
            for load in loads
        )
        return coalesce(*cases, lit(None).cast("int"))

    def summarize_versions(dimension: Dimension) -> DataFrame:
        natural_key, surrogate_key = dimension.keys
        versions = warehouse.read(dimension).join(
            fact_rows.groupBy(surrogate_key).count(), surrogate_key, "left"
        )
        return versions.select(
            lit(dimension.name).alias("dim_name"),
            col(natural_key).alias("member_id"),
            "status_code",
            "valid_from",
            "valid_to",
            get_load_number(INFERRED_AT).alias("inferred_load"),
            get_load_number(FILLED_AT).alias("filled_load"),
            coalesce_zero("count").alias("fact_rows"),
        )

    return union_all(map(summarize_versions, DIMENSIONS_WITH_INFERRED_MEMBERS))


def warehouse_rekey_late_members(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Refresh the warehouse, then rekey facts from the unknown member to late-arriving members.

    Returns every fact row with its natural keys and the number of repaired surrogate keys.
    """
    warehouse = Warehouse(Store(spark, target), BANK).refresh_through(
        Feeds(spark, source), loads
    )
    warehouse.repair_unknown_keys()
    repaired_key_count = sum(
        is_repaired(lookup).cast("int")
        for lookup in DEPOSIT.lookups
        if lookup.names_member
    )
    fact_rows = union_fact_tables(warehouse).withColumn(
        "repaired_keys", repaired_key_count
    )
    event_columns = ("fact_name", "event_id", "event_ts", "amount")
    fact_rows = with_natural_keys(fact_rows, warehouse, (CUSTOMER, ACCOUNT, CHANNEL))
    return fact_rows.select(
        *event_columns, *MEMBER_COLUMNS, "channel_code", "repaired_keys"
    )
