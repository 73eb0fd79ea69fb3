"""Inspect raw source history: version ordering, change detection and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starwright.bank.feeds import ACCOUNT_STATUSES, ADDRESSES, CUSTOMERS
from starwright.bank.schedule import FEBRUARY, JANUARY, MARCH
from starwright.functions.keys import member_key, version_key
from starwright.operators.checks import require_unique
from starwright.operators.dimensions import classify_changes
from starwright.operators.intervals import valid_at
from starwright.operators.latest import interval_order
from starwright.operators.ordered import OrderedGroups
from starwright.operators.skew import skew_safe_join
from starwright.sources.feeds import Feeds
from starwright.sources.tables import INGESTED_AT

TRACKED_CUSTOMER_COLUMNS = ("legal_name", "birth_date", "gender_code", "status_code")


def rank_history_versions(spark: SparkSession, source: str) -> DataFrame:
    """Rank all address records for each customer. Rank 1 is the record used in the snapshot."""
    output_cols = [
        "valid_from",
        "valid_to",
        "is_current",
        "city_name",
        "prefecture_code",
        INGESTED_AT,
    ]
    history = Feeds(spark, source).rows(ADDRESSES)
    by_customer = OrderedGroups.of(
        history, ["customer_id"], interval_order(ADDRESSES, output_cols)
    )
    ranked = by_customer.number("version_rank", backwards=True).rows()
    return ranked.select("customer_id", "version_rank", *output_cols)


def detect_customer_changes(
    spark: SparkSession, source: str, since: datetime = FEBRUARY
) -> DataFrame:
    """Identify customers added or changed since an earlier load, and the changed attributes."""
    previous_snapshot = Feeds(spark, source, until=since).latest(
        CUSTOMERS, *TRACKED_CUSTOMER_COLUMNS
    )
    current_snapshot = Feeds(spark, source).latest(CUSTOMERS, *TRACKED_CUSTOMER_COLUMNS)
    return classify_changes(
        previous_snapshot, current_snapshot, "customer_id", TRACKED_CUSTOMER_COLUMNS
    )


def addresses_valid_at(
    spark: SparkSession,
    source: str,
    timestamps: Sequence[datetime] = (JANUARY, FEBRUARY, MARCH),
) -> DataFrame:
    """Return customer addresses valid at each timestamp. `valid_count` > 1 indicates an overlap."""
    address_cols = ["valid_to", "address_line", "city_name", "prefecture_code"]
    intervals = Feeds(spark, source).latest(ADDRESSES, *address_cols)
    valid_addresses = valid_at(intervals, timestamps, "as_of_ts").select(
        "as_of_ts", *intervals.columns
    )
    counts = valid_addresses.groupBy("as_of_ts", "customer_id").agg(
        count("*").alias("valid_count")
    )
    return skew_safe_join(valid_addresses, counts, ["as_of_ts", "customer_id"])


def assign_surrogate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Generate hashed surrogate keys for each account and status version; fail on a collision."""
    feeds = Feeds(spark, source)
    version_starts = (
        feeds.rows(ACCOUNT_STATUSES).select(*ACCOUNT_STATUSES.key).distinct()
    )
    versions = version_starts.withColumn(
        "version_sk", version_key("account_id", "valid_from")
    )
    members = feeds.ids(ACCOUNT_STATUSES).withColumn(
        "member_sk", member_key("account_id")
    )
    keyed_versions = skew_safe_join(
        require_unique(versions, "version_sk"),
        require_unique(members, "member_sk"),
        "account_id",
    )
    return keyed_versions.select("account_id", "valid_from", "member_sk", "version_sk")
