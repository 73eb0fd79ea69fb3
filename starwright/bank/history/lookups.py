"""Point-in-time lookups against source histories whose validity intervals have overlaps and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwright.bank.feeds import ACCOUNT_STATUSES, ADDRESSES, APP_EVENTS, LEDGER
from starwright.functions.money import coalesce_zero
from starwright.operators.as_of import VersionLookup
from starwright.operators.intervals import flatten_intervals
from starwright.session import materialize, run_concurrently
from starwright.sources.feeds import Feeds


def lookup_version_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Join each ledger event to the address and account status valid at its event time.

    If intervals overlap, the one with the latest start is used. Events in a gap get null values.
    """
    feeds = Feeds(spark, source)
    address_lookup, status_lookup = _build_as_of_lookups(
        feeds.latest(ADDRESSES, "prefecture_code", "valid_to"),
        feeds.latest(ACCOUNT_STATUSES, "status_code", "valid_to"),
    )
    events = feeds.latest(LEDGER, "account_id", "customer_id", "event_ts")
    events_with_address = address_lookup.attach(
        events, "customer_id", "event_ts"
    ).selectExpr(
        "txn_id",
        "event_ts",
        "account_id",
        "holding_from AS address_from",
        "prefecture_code",
    )
    enriched_events = status_lookup.attach(
        events_with_address, "account_id", "event_ts"
    )
    return enriched_events.withColumnRenamed("holding_from", "status_from").drop(
        "account_id", "holding_count"
    )


def lookup_current_version(spark: SparkSession, source: str) -> DataFrame:
    """Join app events only to addresses flagged as current, and report fan-out and missed matches.

    `current_matches` > 1 means a plain join would duplicate the event. `only_in_history` flags
    events that match an address in the full history but none in the current records.
    """
    feeds = Feeds(spark, source)
    history = feeds.latest(ADDRESSES, "prefecture_code", "valid_to", "is_current")
    current_lookup, history_lookup = _build_as_of_lookups(
        history.where("is_current").drop("is_current"),
        history.select("customer_id", "valid_from", "valid_to"),
    )
    events = feeds.latest(APP_EVENTS, "customer_id", "event_ts")
    flagged_events = history_lookup.attach(events, "customer_id", "event_ts").select(
        *events.columns, col("holding_from").isNotNull().alias("has_address")
    )
    match_count = coalesce_zero("holding_count")
    return current_lookup.attach(flagged_events, "customer_id", "event_ts").select(
        "event_id",
        match_count.alias("current_matches"),
        col("holding_from").alias("address_from"),
        "prefecture_code",
        (col("has_address") & (match_count == 0)).alias("only_in_history"),
    )


def _build_as_of_lookups(*histories: DataFrame) -> list[VersionLookup]:
    """Build an as-of lookup for each history, using its first column as the join key."""

    def build_lookup(history: DataFrame) -> VersionLookup:
        key_col = history.columns[0]
        return VersionLookup(
            materialize(flatten_intervals(history, key_col), "holding"), key_col
        )

    return run_concurrently(histories[0].sparkSession, build_lookup, histories)
