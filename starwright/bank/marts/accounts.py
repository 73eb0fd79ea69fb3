"""Periodic snapshots of accounts.

Each job first reduces its input to one row per account and day. Window partitions therefore hold
at most one row per calendar day, regardless of the account's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    dayofmonth,
    greatest,
    lag,
    last_day,
    lead,
    least,
    max_by,
    struct,
    when,
)

from starwright.bank.events import POSTING_COLUMNS, postings
from starwright.bank.feeds import ACCOUNT_STATUSES, LEDGER
from starwright.functions.money import total, weighted_sum
from starwright.functions.times import utc_day
from starwright.operators.aggregates import sum_by, union_all
from starwright.operators.calendar import get_date_bounds, expand_days, expand_months
from starwright.operators.latest import greatest_per_key, recency_order
from starwright.session import materialize
from starwright.sources.feeds import Feeds
from starwright.sources.store import Store
from starwright.sources.tables import TableSpec

DAILY_BALANCES = TableSpec(
    "fact_account_daily_balance",
    "account_id string not null, date_sk date not null, posting_count bigint, "
    "net_flow decimal(38,9), closing_balance decimal(38,9)",
    key=("account_id", "date_sk"),
    day="date_sk",
)


def account_daily_balance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the snapshot of each account's net flow and closing balance on days with postings."""
    table = Store(spark, target).table(DAILY_BALANCES)
    table.replace(_with_closing_balance(_aggregate_daily_flows(Feeds(spark, source))))
    return table.read()


def account_monthly_balance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each account's closing, lowest and average daily balance for every month.

    A balance is valid from its posting date until the next one. It is weighted by that number of
    days instead of being exploded into one row per day.
    """
    daily_flows = materialize(
        _aggregate_daily_flows(Feeds(spark, source)), "daily-flows"
    )
    _, last_posting_date = get_date_bounds(daily_flows, "date_sk")
    next_posting_date = lead("date_sk").over(_date_ordered_window("account_id"))
    balance_intervals = _with_closing_balance(daily_flows).withColumn(
        "stands_through",
        coalesce(date_sub(next_posting_date, 1), last_day(last_posting_date)),
    )

    valid_from = col("date_sk")
    valid_through = col("stands_through")
    month = col("month_start")
    balance = col("closing_balance")
    days_in_month = dayofmonth(last_day(month))
    valid_days = (
        datediff(least(valid_through, last_day(month)), greatest(valid_from, month)) + 1
    )
    # In an account's first month, the days before its first posting count with a balance of 0.
    initial_balance = when(F.sum(valid_days) < days_in_month, 0)
    average_balance = weighted_sum(balance, valid_days) / days_in_month
    return (
        expand_months(balance_intervals, valid_from, valid_through, "month_start")
        .groupBy("account_id", month)
        .agg(
            total(when(valid_from >= month, col("posting_count"))).alias(
                "posting_count"
            ),
            max_by(balance, valid_from).alias("closing_balance"),
            least(F.min(balance), initial_balance).alias("lowest_balance"),
            average_balance.alias("average_balance"),
        )
    )


def account_status_daily_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the accounts in each status at the end of every day, with entries and exits.

    Counts are a running total of status transitions, which avoids exploding each account into one
    row per day.
    """
    history = Feeds(spark, source).rows(ACCOUNT_STATUSES)
    _, last_date = get_date_bounds(history, utc_day("valid_from"))
    group_keys = ["date_sk", "status_code"]
    transitions = materialize(
        sum_by(_get_status_transitions(history), group_keys), "status-moves"
    )
    first_dates = transitions.groupBy("status_code").agg(
        F.min("date_sk").alias("date_sk")
    )
    date_spine = expand_days(first_dates, col("date_sk"), last_date)
    running_count = F.sum(col("entered_count") - col("left_count")).over(
        _date_ordered_window("status_code")
    )
    return (
        sum_by(union_all([transitions, date_spine]), group_keys)
        .select(
            *group_keys,
            running_count.alias("account_count"),
            "entered_count",
            "left_count",
        )
        .where("account_count > 0 OR left_count > 0")
    )


def _get_status_transitions(history: DataFrame) -> DataFrame:
    """Return an entry row and an exit row for each change in an account's end-of-day status."""
    order_by = ["valid_from", *recency_order(ACCOUNT_STATUSES, ["status_code"])]
    dated_history = history.withColumn("date_sk", utc_day("valid_from"))
    # The struct distinguishes a null status from having no previous status.
    status_struct = struct("status_code")
    return (
        greatest_per_key(dated_history, ["account_id", "date_sk"], order_by)
        .withColumn(
            "before", lag(status_struct).over(_date_ordered_window("account_id"))
        )
        .where(~status_struct.eqNullSafe(col("before")))
        .selectExpr(
            "date_sk",
            "stack(2, status_code, 1, 0, before.status_code, 0, int(before IS NOT NULL)) "
            "AS (status_code, entered_count, left_count)",
        )
    )


def _aggregate_daily_flows(feeds: Feeds) -> DataFrame:
    ledger = feeds.latest(LEDGER, *POSTING_COLUMNS, "event_ts").dropna(
        subset="event_ts"
    )
    return (
        postings(ledger)
        .groupBy("account_id", utc_day("event_ts").alias("date_sk"))
        .agg(count("*").alias("posting_count"), F.sum("net_flow").alias("net_flow"))
    )


def _with_closing_balance(daily_flows: DataFrame) -> DataFrame:
    return daily_flows.withColumn(
        "closing_balance", F.sum("net_flow").over(_date_ordered_window("account_id"))
    )


def _date_ordered_window(partition_key: str) -> WindowSpec:
    return Window.partitionBy(partition_key).orderBy("date_sk")
