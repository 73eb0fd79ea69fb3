"""Streaming fact loads and SQL catalog registration for the warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwright.bank.feeds import ALL_FEEDS, VERIFICATIONS
from starwright.bank.schedule import MONTHLY_LOADS
from starwright.bank.star import ACCOUNT, BANK, CHANNEL, CUSTOMER
from starwright.bank.warehouse.facts import (
    MEMBER_COLUMNS,
    union_fact_tables,
    with_natural_keys,
)
from starwright.operators.aggregates import union_all
from starwright.plans.views import snapshot_sql
from starwright.plans.warehouse import Warehouse
from starwright.session import materialize, run_concurrently
from starwright.sources.catalog import define_view
from starwright.sources.feeds import Feeds, Load
from starwright.sources.landing import find_undelivered_rows
from starwright.sources.store import Store
from starwright.sources.tables import INGESTED_AT, TableSpec, with_values
from starwright.streaming.facts import build_fact_streams
from starwright.streaming.replay import replay

STAR_FEEDS = tuple(feed for feed in ALL_FEEDS if feed is not VERIFICATIONS)
SNAPSHOT_VIEWS = {
    f"vw_{dimension.name}_snapshot": dimension for dimension in BANK.dimensions
}


def stream_warehouse_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """For each load, refresh the dimensions and stream new arrivals into all five fact tables."""
    feeds = Feeds(spark, source)
    warehouse = Warehouse(Store(spark, target), BANK.around(*BANK.facts))
    warehouse.initialize()
    streams = build_fact_streams(warehouse)
    for load in loads:
        warehouse.load_dimensions(feeds.seen_by(load), load.at)
        run_concurrently(spark, partial(replay, feeds=feeds, loads=[load]), streams)
    event_columns = (
        "fact_name",
        "event_id",
        "event_ts",
        "date_sk",
        "amount",
        "fee_amount",
    )
    fact_rows = with_natural_keys(
        union_fact_tables(warehouse), warehouse, (CUSTOMER, ACCOUNT, CHANNEL)
    )
    return fact_rows.select(*event_columns, *MEMBER_COLUMNS, "channel_code")


def register_bank_tables(raw: Store, warehouse: Warehouse, name: str) -> None:
    """Register raw tables in `<name>_raw`, and warehouse and snapshot views in `<name>_star`."""
    raw.name_tables(f"{name}_raw", STAR_FEEDS)
    warehouse.publish_views(f"{name}_star")
    for view, dimension in SNAPSHOT_VIEWS.items():
        query = snapshot_sql(
            dimension, f"{name}_raw", [INGESTED_AT] if dimension is CHANNEL else []
        )
        define_view(raw.spark, f"{name}_star", view, query)


def warehouse_named_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
    name: str | None = None,
) -> DataFrame:
    """Register the raw tables, warehouse tables and snapshot views once, then run the loads.

    Reports row counts for warehouse tables and snapshots after each load, plus the number of new or
    changed rows per snapshot. `name` is the namespace prefix; a unique one is generated if omitted.
    """
    feeds = Feeds(spark, source)
    root = Store(spark, target).root
    raw = Store(spark, f"{root}/raw")
    warehouse = Warehouse(Store(spark, f"{root}/star"), BANK)
    name = name or f"bank_{uuid.uuid4().hex}"
    register_bank_tables(raw, warehouse, name)

    reports, snapshots = [], {}
    for load in loads:
        run_concurrently(
            spark,
            partial(_append_new_raw_rows, raw=raw, feeds=feeds, load=load),
            STAR_FEEDS,
        )
        warehouse.refresh(Feeds(spark, raw.root).seen_by(load), load.at)
        counts, snapshots = _profile_registered_tables(spark, f"{name}_star", snapshots)
        reports.append(with_values(counts, load_no=load.number))
    return union_all(reports).select(
        "load_no", "object_name", "row_count", "changed_rows"
    )


def _append_new_raw_rows(feed: TableSpec, raw: Store, feeds: Feeds, load: Load) -> None:
    existing = Feeds(raw.spark, raw.root).new_in(load).rows(feed)
    raw.table(feed).append(
        find_undelivered_rows(feeds.new_in(load).rows(feed), existing)
    )


def _profile_registered_tables(
    spark: SparkSession, namespace: str, previous_snapshots: dict[str, DataFrame]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return row counts per table and view, and materialized snapshots for the next comparison."""

    def materialize_view(view: str) -> DataFrame:
        return materialize(
            spark.table(f"`{namespace}`.{view}").drop("valid_from"), "reading"
        )

    snapshots = dict(
        zip(
            SNAPSHOT_VIEWS,
            run_concurrently(spark, materialize_view, SNAPSHOT_VIEWS),
            strict=True,
        )
    )
    view_counts = [
        spark.sql(
            """SELECT :view AS object_name, count(*) AS row_count,
                (SELECT count(*) FROM (TABLE {now} EXCEPT TABLE {before})) AS changed_rows
            FROM {now}""",
            {"view": view},
            now=snapshot,
            before=previous_snapshots.get(view, snapshot.limit(0)),
        )
        for view, snapshot in snapshots.items()
    ]
    table_counts_sql = " UNION ALL ".join(
        f"SELECT '{table}' AS object_name, count(*) AS row_count FROM `{namespace}`.{table}"
        for table in (part.table.name for part in BANK.parts)
    )
    return (
        union_all([materialize(spark.sql(table_counts_sql), "reading"), *view_counts]),
        snapshots,
    )
