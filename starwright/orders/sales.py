"""Yearly sales from the configured order star schema."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from starwright.functions.keys import UNKNOWN_KEY
from starwright.functions.scalars import finite_or_null
from starwright.operators.aggregates import star_query
from starwright.plans.config import read_star_config
from starwright.plans.warehouse import Warehouse
from starwright.sources.feeds import Feeds
from starwright.sources.store import Store

ORDER_STAR_CONFIG_PATH = Path(__file__).with_name("order_star.toml")


def configured_order_star(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    config: str | Path = ORDER_STAR_CONFIG_PATH,
) -> DataFrame:
    """Load the star schema defined in `config` and aggregate orders by year, region and segment."""
    star = read_star_config(config)
    warehouse = Warehouse(Store(spark, target), star)
    warehouse.refresh(Feeds(spark, source), datetime.now(UTC))

    (customer_dim,), (order_fact,) = star.dimensions, star.facts
    key = customer_dim.keys.surrogate
    return star_query(
        warehouse.read(order_fact).withColumn(
            "order_year", year("date_sk").cast("long")
        ),
        {
            key: warehouse.read(customer_dim).withColumn(
                "unknown_customer", col(key) == UNKNOWN_KEY
            )
        },
        by=["order_year", "region_name", "segment", "unknown_customer"],
        sums={
            "order_count": lit(1),
            "total_price": finite_or_null(col("o_totalprice")),
        },
    )
