"""Reports on customer activity and inactivity across business processes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff

from starwright.bank.events import (
    amounts_by_process,
    business_events,
    counts_by_process,
    normalize_channel_code,
)
from starwright.bank.feeds import ACCOUNTS
from starwright.bank.schedule import LOAD_TIME, LOCAL_ZONE
from starwright.bank.star import ACTIVITY_FACTS, BALANCE_VIEW, BANK, DEPOSIT, WITHDRAWAL
from starwright.functions import times
from starwright.functions.money import total
from starwright.operators.aggregates import sum_by
from starwright.operators.matching import join_nearest
from starwright.sources.feeds import Feeds


def drill_across_daily(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate counts and amounts by day and channel, pivoted on the five business processes."""
    feeds = Feeds(spark, source)
    daily_totals = (
        business_events(feeds, BANK.facts, "event_ts", "channel_code", "amount")
        .groupBy(times.utc_day("event_ts").alias("date_sk"), "channel_code")
        .agg(*counts_by_process(BANK.facts), *amounts_by_process(BANK.facts))
    )
    return sum_by(
        normalize_channel_code(daily_totals, feeds), ["date_sk", "channel_code"]
    )


def local_time_activity(
    spark: SparkSession, source: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Report deposits and withdrawals by local day and hour.

    `shifted_count` counts events whose local date differs from the UTC date in the star schema.
    """
    events = business_events(
        Feeds(spark, source),
        [DEPOSIT, WITHDRAWAL],
        "event_ts",
        "txn_type_code",
        "amount",
    )
    local_time_columns = {
        "local_date": times.local_day("event_ts", zone),
        "local_hour": times.local_hour("event_ts", zone),
    }
    return (
        events.dropna(subset="event_ts")
        .withColumns(local_time_columns)
        .groupBy(*local_time_columns, "txn_type_code")
        .agg(
            times.weekday("local_date").alias("weekday"),
            count("*").alias("event_count"),
            count_if(col("local_date") != times.utc_day("event_ts")).alias(
                "shifted_count"
            ),
            total("amount").alias("amount"),
        )
    )


def opening_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention by account opening month, based on deposits and withdrawals."""
    feeds = Feeds(spark, source)
    cohorts = feeds.latest(ACCOUNTS, "opened_at").select(
        "account_id", times.utc_month("opened_at").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    active_counts = (
        business_events(feeds, [DEPOSIT, WITHDRAWAL], "account_id", "event_ts")
        .select("account_id", times.utc_month("event_ts").alias("activity_month"))
        .distinct()
        .join(cohorts, "account_id")
        .where("activity_month >= cohort_month")
        .groupBy("cohort_month", "activity_month")
        .agg(count("*").alias("active_accounts"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        times.calendar_months_between("cohort_month", "activity_month").alias(
            "months_since"
        ),
        "cohort_size",
        "active_accounts",
        (col("active_accounts") / col("cohort_size")).alias("retention"),
    )


def idle_accounts(
    spark: SparkSession,
    source: str,
    load_time: datetime = LOAD_TIME,
    inactivity_period: timedelta = timedelta(days=30),
) -> DataFrame:
    """Find `ACTIVE` accounts opened before the inactivity period with no activity during it."""
    feeds = Feeds(spark, source)
    load_ts = times.instant(load_time)
    cutoff_ts = times.instant(load_time - inactivity_period)
    last_events = (
        business_events(feeds, ACTIVITY_FACTS, "account_id", "event_ts")
        .where(col("event_ts") < load_ts)
        .groupBy("account_id")
        .agg(F.max("event_ts").alias("last_event_ts"))
    )
    idle_days = datediff(times.utc_day(load_ts), times.utc_day("last_event_ts"))
    return (
        feeds.latest(ACCOUNTS, "customer_id", "opened_at", "status_code")
        .where((col("status_code") == "ACTIVE") & (col("opened_at") < cutoff_ts))
        .join(last_events, "account_id", "left")
        .where(col("last_event_ts").isNull() | (col("last_event_ts") < cutoff_ts))
        .select(
            "account_id", "customer_id", "last_event_ts", idle_days.alias("idle_days")
        )
    )


def balance_view_before_withdrawal(
    spark: SparkSession, source: str, lookback: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Report how many withdrawals follow a balance view within `lookback`, and the mean gap."""
    feeds = Feeds(spark, source)
    withdrawals = business_events(
        feeds, [WITHDRAWAL], "customer_id", "event_ts", "channel_code"
    )
    views = business_events(feeds, [BALANCE_VIEW], "customer_id", "event_ts")
    joined = join_nearest(
        withdrawals.drop("process_name").dropna(subset="event_ts"),
        views.drop("process_name"),
        ["customer_id"],
        "event_ts",
        before=lookback,
    )
    return joined.groupBy(
        times.utc_day("event_ts").alias("date_sk"), "channel_code"
    ).agg(
        count("*").alias("withdrawal_count"),
        count("gap_micros").alias("preceded_count"),
        (avg("gap_micros") / 1e6).alias("mean_gap_seconds"),
    )
