"""Sketch-based approximations of metrics that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    get,
    grouping_id,
    lit,
    percentile_approx,
    trunc,
)

from starwright.bank.events import business_events
from starwright.bank.feeds import APP_EVENTS, EVENT_FEEDS, LEDGER, TRANSFERS
from starwright.bank.star import DEPOSIT, WITHDRAWAL
from starwright.functions.times import utc_day
from starwright.operators.aggregates import union_all
from starwright.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    frequent_values,
)
from starwright.sources.feeds import Feeds
from starwright.sources.store import Store
from starwright.sources.tables import TableSpec

DAILY_CUSTOMER_SKETCHES = TableSpec(
    "summary_active_customers",
    "date_sk date not null, row_count bigint, customers binary",
)

# Period granularities, indexed by the number of rolled-up grouping columns (month and day).
PERIOD_KINDS = ["day", "month", "all"]

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate the distinct active customers per day, per month and overall.

    Stores one sketch per day. Longer periods merge the daily sketches without rescanning events.
    """
    feeds = Feeds(spark, source)
    activity = union_all(
        feeds.rows(feed).select("customer_id", utc_day(feed.day_of).alias("date_sk"))
        for feed in (LEDGER, TRANSFERS, APP_EVENTS)
    )
    sketch_table = Store(spark, target).table(DAILY_CUSTOMER_SKETCHES)
    sketch_table.replace(
        activity.dropna()
        .groupBy("date_sk")
        .agg(
            count("*").alias("row_count"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )
    return (
        sketch_table.read()
        .withColumn("month_start", trunc("date_sk", "month"))
        .rollup("month_start", "date_sk")
        .agg(
            get(lit(PERIOD_KINDS), bit_count(grouping_id())).alias("period_kind"),
            coalesce("date_sk", "month_start").alias("period_start"),
            F.sum("row_count").alias("row_count"),
            distinct_estimate("customers").alias("active_customers"),
        )
        .drop("month_start", "date_sk")
    )


def approx_amount_quantiles(
    spark: SparkSession, source: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median and upper quantiles of deposit and withdrawal amounts per channel."""
    group_cols = ("txn_type_code", "channel_code")
    events = business_events(
        Feeds(spark, source), [DEPOSIT, WITHDRAWAL], *group_cols, "amount"
    )
    quantiles = percentile_approx(
        col("amount").cast("double"), list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        events.dropna(subset="amount")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("event_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def approx_hot_keys(
    spark: SparkSession, source: str, share: float = 0.005
) -> DataFrame:
    """Find hot account and customer keys that make up a large share of an event feed's rows."""
    feeds = Feeds(spark, source)

    def unpivot_keys(feed: TableSpec) -> DataFrame:
        account_col = "debit_account_id" if feed is TRANSFERS else "account_id"
        keys_df = feeds.rows(feed).select(lit(feed.name), account_col, "customer_id")
        return keys_df.toDF("table_name", "account", "customer").unpivot(
            "table_name", None, "key_name", "key_text"
        )

    group_cols = ["table_name", "key_name"]
    hot_keys = frequent_values(
        union_all(map(unpivot_keys, EVENT_FEEDS)), group_cols, "key_text", share
    )
    return hot_keys.select(*group_cols, "key_text", "total_rows", "estimated_rows")
