"""Ingest the feeds into a raw layer that any other job can use as its source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from starwright.bank.feeds import ALL_FEEDS, CUSTOMERS
from starwright.bank.schedule import LOAD_TIME
from starwright.operators.aggregates import union_all
from starwright.session import run_concurrently
from starwright.sources.feeds import Feeds
from starwright.sources.landing import (
    LANDED,
    AuditMetadata,
    land_csv_files,
    quarantine_table_spec,
)
from starwright.sources.store import Store
from starwright.sources.tables import INGESTED_AT, TableSpec


def raw_layer_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reload all twelve feeds as is, including duplicates, and return statistics by table and day.

    Nothing is written until every feed has passed schema validation. Each table is overwritten
    atomically, so a feed that is rejected for a null key leaves the existing rows in place.
    Tables are partitioned by day and clustered by customer or account.
    """
    feeds = Feeds(spark, source)
    store = Store(spark, target)

    def reload_table(spec: TableSpec) -> DataFrame:
        table = store.table(spec)
        table.replace(feeds.rows(spec))
        return table.read().select(
            lit(spec.name).alias("table_name"),
            *([spec.day] if spec.day else []),
            col(spec.key[0]).alias("id"),
            INGESTED_AT,
        )

    run_concurrently(spark, feeds.check, ALL_FEEDS)
    return (
        union_all(run_concurrently(spark, reload_table, ALL_FEEDS))
        .groupBy("table_name", "partition_day")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("id_count"),
            F.max(INGESTED_AT).alias("last_ingested_at"),
        )
    )


def land_customer_files(
    spark: SparkSession,
    input_path: str,
    target: str | None = None,
    load_time: datetime = LOAD_TIME,
    **csv_options: str,
) -> DataFrame:
    """Ingest customer master CSV files and quarantine invalid records.

    Returns this batch's records from both the raw and quarantine tables, each with its `outcome`.
    `csv_options` overrides options of Spark's CSV reader, such as `sep` or `lineSep`.
    """
    store = Store(spark, target)
    audit = AuditMetadata("core", load_time)
    land_csv_files(store, input_path, CUSTOMERS, audit, **csv_options)
    landed = store.table(CUSTOMERS).read().withColumn("outcome", lit(LANDED))
    quarantined = store.table(quarantine_table_spec(CUSTOMERS)).read()
    records = union_all([landed, quarantined]).where(col("_batch_id") == audit.batch_id)
    return records.select(*CUSTOMERS.columns, "outcome")
