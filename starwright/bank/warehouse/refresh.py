"""Warehouse initialization and refresh jobs. Each returns metrics read from the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from starwright.bank.schedule import LOAD_TIME, MONTHLY_LOADS
from starwright.bank.star import BANK, CHANNEL
from starwright.functions.keys import UNKNOWN_KEY
from starwright.functions.money import total
from starwright.functions.times import MIN_TIMESTAMP, instant
from starwright.operators.aggregates import union_all
from starwright.plans.model import Calendar, Dimension, Fact, StarSchema
from starwright.plans.warehouse import Warehouse
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import Store

_Metrics = Mapping[str, Column]


def warehouse_init(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Create the ten tables and the unknown members, and seed the channel dimension.

    Initialization runs before every refresh, so it must be idempotent. It is rerun here after
    seeding so that the report shows existing rows are preserved.
    """
    warehouse = Warehouse(Store(spark, target), BANK)
    warehouse.initialize()
    channel_warehouse = Warehouse(warehouse.store, StarSchema(dimensions=(CHANNEL,)))
    channel_warehouse.load_dimensions(Feeds(spark, source), load_time)
    warehouse.initialize()
    return _build_table_report(warehouse, _unknown_member_metrics).select(
        "table_name", "row_count", "unknown_sk", "unknown_id", "unknown_from"
    )


def warehouse_full_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Run a full warehouse load and report row counts, unresolved keys and monetary totals.

    If the target is already populated, this performs an incremental refresh.
    """
    warehouse = Warehouse(Store(spark, target), BANK)
    warehouse.refresh(Feeds(spark, source), load_time)
    return _build_table_report(warehouse, _full_build_metrics)


def warehouse_incremental_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Refresh the warehouse incrementally and report per-table metrics after each load."""
    warehouse = Warehouse(Store(spark, target), BANK)
    feeds = Feeds(spark, source)
    reports = []
    for load in loads:
        warehouse.refresh(feeds.seen_by(load), load.at)
        reports.append(
            _build_table_report(warehouse, _incremental_load_metrics).withColumn(
                "load_no", lit(load.number)
            )
        )
    return union_all(reports).select(
        "load_no",
        "table_name",
        "row_count",
        "closed_rows",
        "unknown_rows",
        "high_water_mark",
        "amount",
    )


def _build_table_report(
    warehouse: Warehouse, get_metrics: Callable[[Calendar | Dimension | Fact], _Metrics]
) -> DataFrame:
    """Return one row per table with its row count and metrics (null where not applicable)."""
    return union_all(
        warehouse.read(part).agg(
            lit(part.table.name).alias("table_name"),
            count("*").alias("row_count"),
            *(metric.alias(name) for name, metric in get_metrics(part).items()),
        )
        for part in warehouse.star.parts
    )


def _is_unknown(key: str) -> Column:
    return col(key) == UNKNOWN_KEY


def _sum_measures(fact: Fact, *measures: str) -> dict[str, Column]:
    return {name: total(name) for name in measures if name in fact.table.columns}


def _unknown_member_metrics(part: Calendar | Dimension | Fact) -> _Metrics:
    if not isinstance(part, Dimension):
        return {}
    natural_key, surrogate_key = part.keys
    metric_columns = {
        "unknown_sk": surrogate_key,
        "unknown_id": natural_key,
        "unknown_from": "valid_from",
    }
    return {
        name: F.max(when(_is_unknown(surrogate_key), col(column)))
        for name, column in metric_columns.items()
        if column in part.table.columns
    }


def _full_build_metrics(part: Calendar | Dimension | Fact) -> _Metrics:
    if not isinstance(part, Fact):
        return {}
    return {
        "unknown_customers": count_if(_is_unknown("customer_sk")),
        "unknown_accounts": count_if(_is_unknown("account_sk")),
        "unknown_channels": count_if(_is_unknown("channel_sk")),
        **_sum_measures(part, "amount", "fee_amount"),
    }


def _incremental_load_metrics(part: Calendar | Dimension | Fact) -> _Metrics:
    if isinstance(part, Dimension) and part.tracked:
        return {"closed_rows": count("valid_to")}
    if not isinstance(part, Fact):
        return {}
    has_unknown_key = array_contains(
        array("customer_sk", "account_sk", "channel_sk"), UNKNOWN_KEY
    )
    return {
        "unknown_rows": count_if(has_unknown_key),
        "high_water_mark": coalesce(F.max("event_ts"), instant(MIN_TIMESTAMP)),
        **_sum_measures(part, "amount"),
    }
