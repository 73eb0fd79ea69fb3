"""Recovery test: inject failures into a warehouse refresh, restart it, and audit the result."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit, nullif

from starwright.bank.schedule import MONTHLY_LOADS
from starwright.bank.star import ACCOUNT, BANK, CUSTOMER, TRANSFER, WITHDRAWAL
from starwright.functions.keys import UNKNOWN_KEY
from starwright.functions.money import coalesce_zero
from starwright.operators.aggregates import union_all
from starwright.operators.checks import find_interval_violations
from starwright.operators.dimensions import known_members
from starwright.plans.audit import flag_orphans
from starwright.plans.model import Fact
from starwright.plans.warehouse import Warehouse
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import Revision, Store, Table
from starwright.sources.tables import TableSpec

# Failure points for successive attempts at the second load: first during the customer dimension
# write, then with only three of the five fact tables committed.
FAILURE_POINTS = ({CUSTOMER.name}, {WITHDRAWAL.name, TRANSFER.name})


class SimulatedRefreshError(Exception):
    """Raised to simulate a crash during a refresh."""


class _FaultInjectingTable(Table):
    def publish(self, revision: Revision) -> None:
        raise SimulatedRefreshError(
            f"{self.spec.name} has new files, but they were never published"
        )


class FaultInjectingStore(Store):
    """Fails writes to the given tables after the data files are written but before the commit."""

    def __init__(self, store: Store, failing_tables: Collection[str]) -> None:
        super().__init__(store.spark, store.root)
        self._stop_in = failing_tables

    def table(self, spec: TableSpec) -> Table:
        """Return the table, with fault injection if configured for it. Reads are unaffected."""
        table = super().table(spec)
        return (
            _FaultInjectingTable(self.spark, self.root, spec)
            if spec.name in self._stop_in
            else table
        )


def warehouse_refresh_restart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Run the loads, failing the second one twice and rerunning the last, then audit the facts.

    Each attempt resumes from the persisted tables only. Raises `RuntimeError` unless every customer
    and account has contiguous versions, exactly one of them open. The report has one row per fact
    table and day, and matches that of an uninterrupted run.
    """
    store = Store(spark, target)
    feeds = Feeds(spark, source)
    Warehouse(store, BANK).refresh_through(feeds, loads[:1])
    for failing_tables in FAILURE_POINTS:
        with suppress(SimulatedRefreshError):
            Warehouse(FaultInjectingStore(store, failing_tables), BANK).refresh_through(
                feeds, loads[1:2]
            )
    recovered = Warehouse(store, BANK).refresh_through(feeds, [*loads[1:], loads[-1]])
    for dimension in (CUSTOMER, ACCOUNT):
        members = known_members(recovered.read(dimension), dimension.keys)
        if not find_interval_violations(members, [dimension.keys.natural]).isEmpty():
            raise RuntimeError(
                f"The restarts left {dimension.name} with broken versions"
            )
    return audit_by_day(recovered)


def audit_by_day(warehouse: Warehouse) -> DataFrame:
    """Count rows, referenced versions and orphan rows, and sum amounts, per fact table and day."""

    def select_audit_columns(fact: Fact) -> DataFrame:
        amount_columns = (
            [coalesce_zero("amount").alias("amount")]
            if "amount" in fact.table.columns
            else []
        )
        fact_name = lit(fact.name).alias("fact_name")
        return warehouse.read(fact).select(
            fact_name, "date_sk", *fact.dimension_keys, *amount_columns
        )

    fact_rows = flag_orphans(
        warehouse, union_all(map(select_audit_columns, warehouse.star.facts))
    )
    return fact_rows.groupBy("fact_name", "date_sk").agg(
        count("*").alias("row_count"),
        count_distinct(nullif("customer_sk", lit(UNKNOWN_KEY))).alias(
            "customer_versions"
        ),
        count_distinct(nullif("account_sk", lit(UNKNOWN_KEY))).alias(
            "account_versions"
        ),
        count_if("is_orphan").alias("orphan_rows"),
        F.sum("amount").alias("amount"),
    )
