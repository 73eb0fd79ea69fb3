"""Incremental loads of the bank's five fact tables and the dimensions they depend on.

The initial load writes every event. Later loads only include events strictly after the high-water
mark, so they skip late-arriving rows; see `starwright.bank.maintenance` for loads that handle those.
Each job returns the fact table with the natural keys of the dimension members it references.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starwright.bank.schedule import MONTHLY_LOADS
from starwright.bank.star import (
    ACCOUNT_OPEN,
    BALANCE_VIEW,
    BANK,
    DEPOSIT,
    TRANSFER,
    WITHDRAWAL,
)
from starwright.operators.aggregates import union_all
from starwright.operators.skew import skew_safe_join
from starwright.plans.model import Dimension, Fact
from starwright.plans.warehouse import Warehouse
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import Store

MEMBER_COLUMNS = ("customer_id", "customer_from", "account_id", "account_from")


def fact_account_open(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Load one row per account at its opening time, always attributed to the app channel."""
    return _load(ACCOUNT_OPEN, Feeds(spark, source), target, loads)


def fact_deposit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Load ledger deposits with the customer and account versions valid at event time."""
    return _load(DEPOSIT, Feeds(spark, source), target, loads)


def fact_withdrawal(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Load ledger withdrawals, preserving the sign of the source amounts."""
    return _load(WITHDRAWAL, Feeds(spark, source), target, loads)


def fact_transfer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Load transfer orders of any status, keyed to the source account, with their destination."""
    return _load(TRANSFER, Feeds(spark, source), target, loads)


def fact_balance_view(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Load app balance views into a factless fact table."""
    return _load(BALANCE_VIEW, Feeds(spark, source), target, loads)


def _load(
    fact: Fact, feeds: Feeds, target: str | None, loads: Sequence[Load]
) -> DataFrame:
    warehouse = Warehouse(Store(feeds.spark, target), BANK.around(fact))
    fact_rows = warehouse.refresh_through(feeds, loads).read(fact)
    return with_natural_keys(fact_rows, warehouse, warehouse.star.dimensions)


def union_fact_tables(warehouse: Warehouse) -> DataFrame:
    """Union all fact tables in the warehouse, tagging each row with its `fact_name`."""
    return union_all(
        warehouse.table(fact).read().withColumn("fact_name", lit(fact.name))
        for fact in warehouse.star.facts
    )


def with_natural_keys(
    df: DataFrame, warehouse: Warehouse, dimensions: Iterable[Dimension]
) -> DataFrame:
    """Join fact rows to dimensions to add natural keys and, for SCD Type 2, version start times."""
    for dimension in dimensions:
        valid_from = col("valid_from").alias(
            f"{dimension.name.removeprefix('dim_')}_from"
        )
        columns = [*dimension.keys, valid_from] if dimension.tracked else dimension.keys
        members = warehouse.table(dimension).read_for_lookup().select(*columns)
        df = skew_safe_join(df, members, dimension.keys.surrogate)
    return df
