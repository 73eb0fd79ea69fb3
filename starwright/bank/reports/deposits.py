"""Reports on deposits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    lag,
    struct,
    trunc,
)

from starwright.bank.events import (
    business_events,
    normalize_channel_code,
    with_prefecture_as_of_event,
)
from starwright.bank.feeds import ADDRESSES, CUSTOMERS
from starwright.bank.history.versioning import customer_changes
from starwright.bank.star import DEPOSIT
from starwright.functions.money import safe_divide, total
from starwright.functions.times import utc_day, utc_month
from starwright.operators.aggregates import sum_by, top_n_per_group, union_all
from starwright.operators.as_of import VersionLookup
from starwright.operators.calendar import get_date_bounds, expand_days
from starwright.operators.skew import skew_safe_join
from starwright.session import materialize
from starwright.sources.feeds import Feeds


def deposits_by_day_channel_prefecture(spark: SparkSession, source: str) -> DataFrame:
    """Report daily deposits by channel and by the customer's prefecture as of the event time."""
    feeds = Feeds(spark, source)
    deposits = _deposits(feeds, "customer_id", "channel_code", "fee_amount")
    return (
        normalize_channel_code(with_prefecture_as_of_event(deposits, feeds), feeds)
        .groupBy(
            utc_day("event_ts").alias("date_sk"), "channel_code", "prefecture_code"
        )
        .agg(
            count("*").alias("deposit_count"),
            count_distinct("customer_id").alias("customer_count"),
            total("amount").alias("amount"),
            total("fee_amount").alias("fee_amount"),
        )
    )


def deposits_as_was_as_is(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly deposits by the customer's segment at event time and their current segment.

    Rows where the two differ would be misclassified by a dimension without history (SCD Type 1).
    """
    feeds = Feeds(spark, source)
    history = customer_changes(feeds, "segment_code")
    current = feeds.latest(CUSTOMERS, "segment_code").withColumnRenamed(
        "segment_code", "segment_now"
    )
    customer_totals = (
        VersionLookup(
            history.withColumnRenamed("segment_code", "segment_then"), "customer_id"
        )
        .attach(_deposits(feeds, "customer_id"), "customer_id", "event_ts")
        .groupBy(
            utc_month("event_ts").alias("month_start"), "segment_then", "customer_id"
        )
        .agg(count("*").alias("deposit_count"), F.sum("amount").alias("amount"))
    )
    return (
        skew_safe_join(customer_totals, current, "customer_id")
        .groupBy("month_start", "segment_then", "segment_now")
        .agg(
            F.sum("deposit_count").alias("deposit_count"),
            count("customer_id").alias("customer_count"),
            total("amount").alias("amount"),
        )
    )


def top_customers_by_prefecture(
    spark: SparkSession, source: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` depositors per month and prefecture, with their share of its deposits.

    Customers are attributed to their current prefecture.
    """
    feeds = Feeds(spark, source)
    group_keys = ["month_start", "prefecture_code"]
    monthly_totals = (
        _deposits(feeds, "customer_id")
        .dropna(subset=["customer_id", "event_ts"])
        .groupBy("customer_id", utc_month("event_ts").alias("month_start"))
        .agg(count("*").alias("deposit_count"), total("amount").alias("amount"))
    )
    addresses = feeds.last_interval(ADDRESSES, "prefecture_code")
    customers = materialize(
        monthly_totals.join(addresses, "customer_id", "left"), "monthly-deposits"
    )
    totals = customers.groupBy(struct(*group_keys).alias("group")).agg(
        F.sum("amount").alias("total")
    )
    top_customers = top_n_per_group(
        customers, group_keys, [desc("amount"), asc("customer_id")], top_n
    )
    return top_customers.join(totals, struct(*group_keys) == col("group")).select(
        *group_keys,
        "place",
        "customer_id",
        "deposit_count",
        "amount",
        safe_divide(col("amount"), col("total")).alias("share"),
    )


def deposit_calendar_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report gap-filled daily deposits by channel, with 7-day, MTD and week-ago totals."""
    feeds = Feeds(spark, source)
    totals = (
        _deposits(feeds, "channel_code")
        .dropna(subset="event_ts")
        .groupBy("channel_code", utc_day("event_ts").alias("date_sk"))
        .agg(count("*").alias("deposit_count"), F.sum("amount").alias("amount"))
    )
    daily = materialize(normalize_channel_code(totals, feeds), "daily-deposits")
    date_spine = expand_days(
        daily.select("channel_code").distinct(), *get_date_bounds(daily, "date_sk")
    )

    channel_window = Window.partitionBy("channel_code").orderBy("date_sk")
    month_window = Window.partitionBy(
        "channel_code", trunc("date_sk", "month")
    ).orderBy("date_sk")
    return sum_by(
        union_all([daily, date_spine]), ["channel_code", "date_sk"]
    ).withColumns(
        {
            "amount_7d": F.sum("amount").over(channel_window.rowsBetween(-6, 0)),
            "amount_mtd": F.sum("amount").over(month_window),
            "amount_week_before": lag("amount", 7).over(channel_window),
        }
    )


def _deposits(feeds: Feeds, *columns: str) -> DataFrame:
    return business_events(feeds, [DEPOSIT], "event_ts", "amount", *columns).drop(
        "process_name"
    )
