"""Handle late-arriving dimension members by inferring placeholders or rekeying facts later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starwright.bank.events import ledger_facts
from starwright.bank.feeds import ACCOUNTS, CUSTOMERS, LEDGER
from starwright.bank.schedule import MONTHLY_LOADS
from starwright.bank.star import ACCOUNT, CUSTOMER
from starwright.functions.keys import coalesce_unknown_key
from starwright.operators.dimensions import infer_members, known_members, scd1_upsert
from starwright.operators.incremental import upsert
from starwright.operators.repair import rekey_unknown_members
from starwright.operators.skew import skew_safe_join
from starwright.plans.model import Dimension, StarSchema, fact_table
from starwright.plans.warehouse import Warehouse
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import Store
from starwright.sources.tables import TableSpec, with_values

INFERRED_ACCOUNTS = TableSpec(
    "dim_account_inferred",
    "account_sk bigint not null, account_id string not null, customer_id string, "
    "account_type_code string, added_load int, filled_load int, is_inferred boolean, "
    "was_inferred boolean",
)

CUSTOMER_IDS = Dimension(
    TableSpec(
        "dim_customer_id", "customer_sk bigint not null, customer_id string not null"
    ),
    CUSTOMER.keys,
    CUSTOMERS,
    unknown=CUSTOMER.unknown,
)

# The fact retains the ledger's natural key so that rekeying does not need to scan the raw layer.
REKEYED_LEDGER = fact_table(
    "fact_ledger_by_customer",
    "customer_sk bigint not null, customer_id string, amount decimal(38,9), stored_load int, "
    "resolved_load int",
)


def infer_late_members(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Infer accounts first seen in the ledger, and update them when their master records arrive."""
    feeds = Feeds(spark, source)
    table = Store(spark, target).table(INFERRED_ACCOUNTS)
    for load in loads:
        batch = feeds.new_in(load)
        master_records = with_values(
            batch.latest(ACCOUNTS, "customer_id", "account_type_code"),
            added_load=load.number,
            filled_load=load.number,
            is_inferred=False,
            was_inferred=False,
        )
        write_once_columns = ("added_load", "filled_load", "was_inferred")
        merged = scd1_upsert(
            table.read(), master_records, ACCOUNT.keys, write_once_columns
        )
        inferred_defaults = {
            "added_load": load.number,
            "is_inferred": True,
            "was_inferred": True,
        }
        table.replace(
            infer_members(merged, batch.rows(LEDGER), ACCOUNT.keys, inferred_defaults)
        )
    return table.read()


def rekey_unknown_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Load the ledger by ingestion time and rekey unknown-customer rows once the customer arrives.

    `stored_load` is the load that wrote a row's current values, and `resolved_load` is the load
    that resolved its customer key.
    """
    feeds = Feeds(spark, source)
    keys = CUSTOMER_IDS.keys
    warehouse = Warehouse(Store(spark, target), StarSchema(dimensions=(CUSTOMER_IDS,)))
    table = warehouse.store.table(REKEYED_LEDGER)
    for load in loads:
        batch = feeds.new_in(load)
        warehouse.refresh(batch, load.at)
        members = known_members(warehouse.read(CUSTOMER_IDS), keys)
        delta = with_values(
            skew_safe_join(
                ledger_facts(batch, "customer_id", "amount"), members, "customer_id"
            ),
            stored_load=load.number,
            resolved_load=when(col("customer_sk").isNotNull(), load.number),
            customer_sk=coalesce_unknown_key("customer_sk"),
        )
        upsert(table, delta)
        rekey_unknown_members(table, members, keys, {"resolved_load": load.number})

    joined = skew_safe_join(
        table.read().drop("customer_id"), warehouse.read(CUSTOMER_IDS), "customer_sk"
    )
    was_rekeyed = (col("resolved_load") > col("stored_load")).eqNullSafe(True)
    return joined.select(
        "event_id",
        "customer_sk",
        "customer_id",
        "amount",
        "stored_load",
        "resolved_load",
        was_rekeyed.alias("was_rekeyed"),
    )
