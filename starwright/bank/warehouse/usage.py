"""Jobs that refresh the star schema and then query only its stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starwright.bank.events import get_process_name
from starwright.bank.schedule import LOAD_TIME
from starwright.bank.star import BANK
from starwright.functions.money import total
from starwright.operators.aggregates import drill_across, aggregate_with_subtotals
from starwright.plans.audit import audit_star
from starwright.plans.model import Fact
from starwright.plans.warehouse import Warehouse
from starwright.sources.feeds import Feeds
from starwright.sources.store import Store


def warehouse_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Count primary key, foreign key and versioning violations in the star schema."""
    warehouse = Warehouse(Store(spark, target), BANK)
    warehouse.refresh(Feeds(spark, source), load_time)
    return audit_star(warehouse)


def warehouse_monthly_overview(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Drill across the five fact tables by month, prefecture and account type, with subtotals."""
    warehouse = Warehouse(Store(spark, target), BANK)
    warehouse.refresh(Feeds(spark, source), load_time)
    group_by = ["year", "month", "dim_customer.prefecture_code", "account_type_name"]

    def aggregate_fact(fact: Fact) -> DataFrame:
        sum_exprs = {f"{get_process_name(fact)}_count": lit(1)}
        if "amount" in fact.table.columns:
            sum_exprs[f"{get_process_name(fact)}_amount"] = col("amount")
        return warehouse.query(fact, group_by, sum_exprs)

    levels = [name.rpartition(".")[2] for name in group_by]
    combined_df = drill_across(map(aggregate_fact, BANK.facts), levels)
    measures = combined_df.drop(*levels).columns
    return aggregate_with_subtotals(
        combined_df, levels, {name: total(name) for name in measures}
    )
