"""Jobs that write seeded sample data to a raw layer, from scratch or for existing entities."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from starwright.bank.feeds import ACCOUNTS, ADDRESSES, CUSTOMERS, LEDGER
from starwright.bank.raw.sample_data import SampleBank
from starwright.operators.aggregates import union_all
from starwright.session import run_concurrently
from starwright.sources.feeds import Feeds
from starwright.sources.landing import AuditMetadata, land_rows
from starwright.sources.store import Store
from starwright.sources.tables import TableSpec

DEFAULT_SAMPLE = SampleBank()


def generate_entities(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    count: int | None = None,
    sample: SampleBank = DEFAULT_SAMPLE,
) -> DataFrame:
    """Write `count` sample customers, defaulting to the source ledger's row count."""
    if count is None:
        count = Feeds(spark, source).rows(LEDGER).count()
    return _write_raw_table(
        Store(spark, target), CUSTOMERS, sample.customers(spark, count), sample
    ).select(
        "customer_id",
        "segment_code",
        "status_code",
        "created_at",
        "gender_code",
        "birth_date",
        "updated_at",
    )


def generate_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    sample: SampleBank = DEFAULT_SAMPLE,
) -> DataFrame:
    """Write one sample address interval per customer, a fifth of them already expired."""
    addresses = sample.residences(Feeds(spark, source).ids(CUSTOMERS))
    return _write_raw_table(Store(spark, target), ADDRESSES, addresses, sample).select(
        *addresses.columns
    )


def generate_events(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    sample: SampleBank = DEFAULT_SAMPLE,
) -> DataFrame:
    """Write sample ledger rows for every account; `sample` sets the row count and the seed."""
    ledger = sample.ledger(Feeds(spark, source).ids(ACCOUNTS))
    return _write_raw_table(Store(spark, target), LEDGER, ledger, sample).select(
        "txn_id",
        "account_id",
        "txn_type_code",
        "amount",
        "fee_amount",
        "channel_code",
        "event_ts",
        "posted_ts",
    )


def generate_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    sample: SampleBank = DEFAULT_SAMPLE,
) -> DataFrame:
    """Write sample ledger, ATM, transfer and app events for every account, and return counts."""
    accounts = Feeds(spark, source).latest(ACCOUNTS, "customer_id")
    return _write_raw_tables(Store(spark, target), sample.activity(accounts), sample)


def generate_bank(
    spark: SparkSession,
    target: str,
    customers: int = 500,
    sample: SampleBank = DEFAULT_SAMPLE,
) -> DataFrame:
    """Write a full sample raw layer, usable as any other job's source, and return table counts."""
    return _write_raw_tables(
        Store(spark, target), sample.all_feeds(spark, customers), sample
    )


def _write_raw_table(
    store: Store, spec: TableSpec, rows: DataFrame, sample: SampleBank
) -> DataFrame:
    table = store.table(spec)
    ingested_at = sample.start + timedelta(days=sample.days + 1)
    land_rows(
        table,
        rows,
        AuditMetadata("sample", ingested_at, batch_id=f"seed-{sample.seed}"),
    )
    return table.read()


def _write_raw_tables(
    store: Store, tables: Mapping[TableSpec, DataFrame], sample: SampleBank
) -> DataFrame:
    def write_and_count(spec: TableSpec) -> DataFrame:
        return _write_raw_table(store, spec, tables[spec], sample).agg(
            lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            count_distinct(*spec.key).alias("key_count"),
        )

    return union_all(run_concurrently(store.spark, write_and_count, tables))
