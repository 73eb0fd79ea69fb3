"""Data quality audits to run on source feeds before a model depends on them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    lead,
    lit,
    when,
)

from starwright.bank.events import business_events
from starwright.bank.feeds import (
    ACCOUNT_STATUSES,
    ADDRESSES,
    ALL_FEEDS,
    EVENT_FEEDS,
    LEDGER,
)
from starwright.bank.schedule import LATE_ARRIVAL_THRESHOLD
from starwright.bank.star import ACCOUNT, BANK, CHANNEL, CUSTOMER, DEPOSIT
from starwright.functions.money import total
from starwright.functions.times import shift_timestamp, utc_day
from starwright.operators.aggregates import sum_by, union_all
from starwright.operators.checks import (
    daily_freshness,
    find_grain_violations,
    find_interval_violations,
    profile_columns,
)
from starwright.operators.latest import get_latest_rows
from starwright.plans.facts import is_event
from starwright.sources.feeds import Feeds
from starwright.sources.tables import INGESTED_AT, TableSpec, literal_table, with_values

CONFORMED_DIMENSIONS = (CUSTOMER, ACCOUNT, CHANNEL)


def check_grain(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate keys in all feeds, distinguishing redeliveries from conflicting records."""
    feeds = Feeds(spark, source)

    def find_violations(spec: TableSpec) -> DataFrame:
        string_keys = [name for name in spec.key if name != "valid_from"]
        key_text = (
            concat_ws(":", *string_keys)
            if len(string_keys) > 1
            else col(string_keys[0])
        )
        violations = find_grain_violations(feeds.rows(spec), spec)
        return violations.select(
            _table_name(spec), key_text.alias("key_text"), "*"
        ).drop(*string_keys)

    return union_all(map(find_violations, ALL_FEEDS)).select(
        "table_name",
        "key_text",
        "valid_from",
        "row_count",
        "delivery_count",
        "variant_count",
    )


def check_versions(spark: SparkSession, source: str) -> DataFrame:
    """List members of both history feeds with gaps, overlaps, empty intervals or invalid flags."""
    feeds = Feeds(spark, source)

    def read_intervals(spec: TableSpec) -> DataFrame:
        latest = feeds.latest(spec, "valid_to", "is_current")
        return latest.withColumnRenamed(spec.key[0], "member_id").select(
            _table_name(spec), "*"
        )

    histories = union_all(map(read_intervals, (ADDRESSES, ACCOUNT_STATUSES)))
    return find_interval_violations(histories, ["table_name", "member_id"])


def key_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Measure referential integrity for each fact and dimension in the bus matrix.

    An event counts as missing if its key is null, and as an orphan if the key matches no member.
    """
    feeds = Feeds(spark, source)
    group_keys = ["fact_name", "dim_name"]
    natural_keys = {
        dimension.name: dimension.keys.natural for dimension in CONFORMED_DIMENSIONS
    }
    members = union_all(
        feeds.ids(dimension.feed)
        .toDF("key")
        .withColumn("dim_name", lit(dimension.name))
        for dimension in CONFORMED_DIMENSIONS
    ).withColumn("members", lit(1))
    key_counts = (
        business_events(feeds, BANK.facts, *natural_keys.values())
        .toDF("process_name", *natural_keys)
        .unpivot("process_name", list(natural_keys), "dim_name", "key")
        .groupBy(
            concat(lit("fact_"), "process_name").alias("fact_name"), "dim_name", "key"
        )
        .count()
    )
    row_count = col("count")
    is_resolved = col("members").isNotNull()
    is_orphan = col("key").isNotNull() & ~is_resolved
    coverage = key_counts.join(members, ["dim_name", "key"], "left").select(
        *group_keys,
        row_count.alias("row_count"),
        when(is_resolved, row_count).alias("resolved_rows"),
        when(col("key").isNull(), row_count).alias("missing_rows"),
        when(is_orphan, row_count).alias("orphan_rows"),
        is_orphan.cast("long").alias("orphan_keys"),
        (-col("members")).alias("unused_members"),
    )
    # Each fact's unused count starts at the dimension size; each referenced member subtracts one.
    dimensions = literal_table(
        spark, [[name] for name in natural_keys], "dim_name string"
    )
    dimension_sizes = sum_by(
        union_all([members.drop("key"), dimensions]), ["dim_name"]
    ).select(
        explode(lit([fact.name for fact in BANK.facts])).alias("fact_name"),
        "dim_name",
        col("members").alias("unused_members"),
    )
    return sum_by(union_all([coverage, dimension_sizes]), group_keys)


def profile_raw_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of the four event feeds: nulls, distinct values and text anomalies."""
    feeds = Feeds(spark, source)
    return union_all(
        profile_columns(feeds.rows(spec)).select(_table_name(spec), "*")
        for spec in EVENT_FEEDS
    )


def source_freshness(
    spark: SparkSession, source: str, late_after: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Report each event feed's daily volume and ingestion lag, to help size lookback windows."""
    feeds = Feeds(spark, source)
    rows = union_all(arrivals(feeds.rows(spec), spec) for spec in EVENT_FEEDS)
    return daily_freshness(rows, "table_name", "event_ts", late_after)


def arrivals(rows: DataFrame, feed: TableSpec) -> DataFrame:
    """Select the feed name, event time and ingestion time for each row of an event feed."""
    return rows.select(
        _table_name(feed), col(feed.day_of).alias("event_ts"), INGESTED_AT
    )


def restated_daily_totals(
    spark: SparkSession, source: str, reported_at: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Compare each day's deposits as reported the next morning with the final totals.

    A row is effective from the first report after its ingestion until a newer row supersedes it.
    Each event can therefore be deduplicated to at most one row per report.
    """
    first_report_day = utc_day(shift_timestamp(INGESTED_AT, -reported_at))
    ledger = (
        Feeds(spark, source).rows(LEDGER).withColumn("report_day", first_report_day)
    )
    latest_per_report = get_latest_rows(
        ledger,
        LEDGER,
        ["txn_type_code", "amount", "event_ts"],
        key=["txn_id", "report_day"],
    )
    replaced_on = lead("report_day").over(
        Window.partitionBy("txn_id").orderBy("report_day")
    )
    is_final = col("replaced_on").isNull()
    in_first_report = expr("report_day <= date_sk") & (
        is_final | expr("date_sk < replaced_on")
    )
    return (
        with_values(
            latest_per_report, replaced_on=replaced_on, date_sk=utc_day("event_ts")
        )
        .where(
            is_event(DEPOSIT)
            & col("date_sk").isNotNull()
            & (in_first_report | is_final)
        )
        .groupBy("date_sk")
        .agg(
            count_if(in_first_report).alias("first_count"),
            total(when(in_first_report, col("amount"))).alias("first_amount"),
            count_if(is_final).alias("final_count"),
            total(when(is_final, col("amount"))).alias("final_amount"),
        )
        .withColumn(
            "is_restated",
            expr("first_count != final_count OR first_amount != final_amount"),
        )
    )


def _table_name(spec: TableSpec) -> Column:
    return lit(spec.name).alias("table_name")
