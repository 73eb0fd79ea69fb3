"""Migrations for a star schema that is already in use."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwright.bank.events import ledger_facts
from starwright.bank.feeds import ADDRESSES
from starwright.bank.star import CUSTOMER
from starwright.functions.keys import coalesce_unknown_key, version_key
from starwright.functions.money import coalesce_zero
from starwright.operators.aggregates import union_all
from starwright.operators.as_of import VersionLookup
from starwright.operators.dimensions import VALIDITY_DDL, known_members, unknown_member
from starwright.operators.repair import rekey_to_split_versions, split_versions
from starwright.operators.versions import versions_from_changes
from starwright.plans.model import fact_table
from starwright.sources.feeds import Feeds
from starwright.sources.store import Store, Table
from starwright.sources.tables import TableSpec

CUSTOMER_PREFECTURE_DIM = TableSpec(
    "dim_customer_place",
    f"customer_sk bigint not null, customer_id string, prefecture_code string, {VALIDITY_DDL}",
)
CUSTOMER_CITY_DIM = replace(
    CUSTOMER_PREFECTURE_DIM,
    ddl=f"{CUSTOMER_PREFECTURE_DIM.ddl}, city_name string, old_from timestamp",
)
LEDGER_BY_LOCATION = fact_table("fact_ledger_by_place", "customer_sk bigint not null")

_KEYS = CUSTOMER.keys


def dimension_add_attribute(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load a prefecture-level star schema, migrate it to track cities, and return its versions."""
    feeds = Feeds(spark, source)
    store = Store(spark, target)
    load_prefecture_star(feeds, store)
    migrate_to_city_tracking(feeds, store)

    event_counts = store.table(LEDGER_BY_LOCATION).read().groupBy("customer_sk").count()
    versions = known_members(store.table(CUSTOMER_CITY_DIM).read(), _KEYS)
    return versions.join(event_counts, "customer_sk", "left").select(
        "customer_sk",
        "customer_id",
        "prefecture_code",
        "city_name",
        "valid_from",
        "valid_to",
        "old_from",
        (col("valid_from") != col("old_from")).alias("is_split"),
        coalesce_zero("count").alias("event_count"),
    )


def load_prefecture_star(feeds: Feeds, store: Store) -> None:
    """Load an SCD2 customer dimension tracking prefecture, and a ledger fact that references it."""
    dimension = store.table(CUSTOMER_PREFECTURE_DIM)
    versions = versions_from_changes(
        [feeds.latest(ADDRESSES, "prefecture_code")], "customer_id"
    )
    _overwrite_dimension(
        dimension,
        versions.withColumn("customer_sk", version_key("customer_id", "valid_from")),
    )

    members = known_members(dimension.read(), _KEYS).select(
        *_KEYS, "valid_from", "valid_to"
    )
    events = VersionLookup(members, "customer_id", end="valid_to").attach(
        ledger_facts(feeds, "customer_id"), "customer_id", "event_ts"
    )
    store.table(LEDGER_BY_LOCATION).replace(
        events.withColumn("customer_sk", coalesce_unknown_key("customer_sk"))
    )


def migrate_to_city_tracking(feeds: Feeds, store: Store) -> None:
    """Split current and historical dimension versions at each city change, and rekey the fact.

    The dimension is written first and retains its existing keys, so fact rows are never orphaned.
    """
    change_log = feeds.latest(ADDRESSES, "prefecture_code", "city_name")
    dimension = store.table(CUSTOMER_CITY_DIM)
    _overwrite_dimension(dimension, split_versions(dimension.read(), change_log, _KEYS))
    rekey_to_split_versions(store.table(LEDGER_BY_LOCATION), dimension.read(), _KEYS)


def _overwrite_dimension(dimension: Table, versions: DataFrame) -> None:
    dimension.replace(
        union_all([versions, unknown_member(versions, _KEYS, CUSTOMER.unknown)])
    )
