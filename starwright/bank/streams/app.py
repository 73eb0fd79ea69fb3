"""Streaming jobs for app events."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from starwright.bank.feeds import APP_EVENTS
from starwright.bank.schedule import LATE_ARRIVAL_THRESHOLD, MONTHLY_LOADS
from starwright.bank.star import BALANCE_VIEW
from starwright.functions.times import floor_time, shift_timestamp
from starwright.operators.changes import (
    apply_changes_to_totals,
    dedup_state_spec,
    first_seen,
)
from starwright.operators.sessions import extend_sessions
from starwright.plans.facts import is_event
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import WriterStep, Store
from starwright.sources.tables import INGESTED_AT, TableSpec
from starwright.streaming.job import StreamJob
from starwright.streaming.replay import replay

HOUR = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)

LATE_VIEWS = replace(
    APP_EVENTS, name="late_balance_view", period="month", cluster_by=()
)

HOURLY_VIEWS = TableSpec(
    "summary_balance_view_hourly",
    "window_start timestamp, window_end timestamp, platform_code string, view_count bigint",
    key=("window_start", "window_end", "platform_code"),
)

SESSIONS = TableSpec(
    "fact_app_session",
    "customer_id string, first_ts timestamp, last_ts timestamp, event_count bigint, "
    "view_count bigint",
    key=("customer_id", "first_ts"),
    day="end_day",
    day_of="last_ts",
)


class RawLanding(StreamJob):
    """Appends app events unchanged to the raw layer, writing each delivered row exactly once."""

    feeds = (APP_EVENTS,)

    def apply(self, batch: DataFrame, step: WriterStep) -> None:
        self.store.table(APP_EVENTS).append(batch, step)


class HourlyBalanceViews(StreamJob):
    """Counts deduplicated balance views per hour and platform, and quarantines late arrivals.

    Lateness is measured per row against its ingestion timestamp. With an event-time watermark, a
    single device with a fast clock could cause all other rows to be treated as late.
    """

    feeds = (APP_EVENTS,)

    def select(self, *streams: DataFrame) -> DataFrame:
        return (
            super()
            .select(*streams)
            .where(is_event(BALANCE_VIEW))
            .dropna(subset="event_ts")
        )

    def apply(self, batch: DataFrame, step: WriterStep) -> None:
        is_late = col(INGESTED_AT) > shift_timestamp("event_ts", LATE_ARRIVAL_THRESHOLD)
        self.store.table(LATE_VIEWS).append(batch.where(is_late), step)

        state_spec = dedup_state_spec(
            APP_EVENTS, "counted_balance_view", ["platform_code"]
        )
        start = floor_time("event_ts", HOUR)
        window_columns = {
            "window_start": start,
            "window_end": shift_timestamp(start, HOUR),
        }
        with first_seen(self.store.table(state_spec), batch.where(~is_late)) as change:
            windowed = change.map(lambda df: df.withColumns(window_columns))
            apply_changes_to_totals(
                self.store.table(HOURLY_VIEWS), windowed, "view_count", sums={}
            )


class AppSessions(StreamJob):
    """Sessionizes app events by customer. Late events can extend or merge existing sessions."""

    feeds = (APP_EVENTS,)

    def select(self, *streams: DataFrame) -> DataFrame:
        return super().select(*streams).dropna(subset=["customer_id", "event_ts"])

    def apply(self, batch: DataFrame, step: WriterStep) -> None:
        state_spec = dedup_state_spec(
            APP_EVENTS, "session_event", ["customer_id", "event_name"]
        )
        count_conditions = {
            "event_count": lit(True),
            "view_count": is_event(BALANCE_VIEW),
        }
        with first_seen(self.store.table(state_spec), batch) as change:
            extend_sessions(
                self.store.table(SESSIONS), change, SESSION_GAP, count_conditions
            )


def stream_raw_landing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Stream app events into the raw layer and summarize the table by day and event name."""
    store = Store(spark, target)
    replay(RawLanding(store), Feeds(spark, source), loads)
    raw_events = store.table(APP_EVENTS).read()
    return raw_events.groupBy("partition_day", "event_name").agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("event_count"),
        F.max(INGESTED_AT).alias("last_ingested_at"),
    )


def stream_hourly_balance_views(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Count balance views per hour and platform, excluding duplicates and late arrivals."""
    store = Store(spark, target)
    replay(HourlyBalanceViews(store), Feeds(spark, source), loads)
    return store.table(HOURLY_VIEWS).read()


def stream_app_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Build the customer session fact table using a 30-minute inactivity gap."""
    store = Store(spark, target)
    replay(AppSessions(store), Feeds(spark, source), loads)
    return store.table(SESSIONS).read().drop(SESSIONS.day)
