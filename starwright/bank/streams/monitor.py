"""Streaming job that monitors feed volume and ingestion lag."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.bank.feeds import EVENT_FEEDS
from starwright.bank.quality.audits import arrivals
from starwright.bank.schedule import LATE_ARRIVAL_THRESHOLD, MONTHLY_LOADS
from starwright.functions.times import floor_time
from starwright.operators.aggregates import union_all
from starwright.operators.checks import lateness_measures
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import WriterStep, Store
from starwright.sources.tables import INGESTED_AT, TableSpec
from starwright.streaming.job import StreamJob
from starwright.streaming.replay import replay

HOURLY_ARRIVALS = TableSpec(
    "summary_arrival_hourly",
    "table_name string, window_start timestamp, row_count bigint, untimed_rows bigint, "
    "early_rows bigint, late_rows bigint, max_lag_micros bigint",
    key=("table_name", "window_start"),
)


class ArrivalMonitor(StreamJob):
    """Computes volume and lateness metrics per event feed and ingestion hour.

    A watermark would drop rows from a lagging feed, hiding the problem this job should detect.
    Instead, each micro-batch is merged into the stored metrics, which have one row per feed and
    hour.
    """

    feeds = EVENT_FEEDS

    def select(self, *streams: DataFrame) -> DataFrame:
        return union_all(map(arrivals, streams, self.feeds))

    def apply(self, batch: DataFrame, step: WriterStep) -> None:
        table = self.store.table(HOURLY_ARRIVALS)
        hour = floor_time(INGESTED_AT, timedelta(hours=1)).alias("window_start")
        batch_metrics = batch.groupBy("table_name", hour).agg(
            *lateness_measures("event_ts", LATE_ARRIVAL_THRESHOLD)
        )
        count_columns = batch_metrics.drop(
            *HOURLY_ARRIVALS.key, "max_lag_micros"
        ).columns
        grouped = union_all([table.read(), batch_metrics]).groupBy(*HOURLY_ARRIVALS.key)
        sums = [F.sum(name).alias(name) for name in count_columns]
        table.replace(
            grouped.agg(*sums, F.max("max_lag_micros").alias("max_lag_micros")), step
        )


def stream_arrival_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Maintain hourly ingestion metrics to detect stalled or lagging event feeds."""
    store = Store(spark, target)
    replay(ArrivalMonitor(store), Feeds(spark, source), loads)
    return store.table(HOURLY_ARRIVALS).read()
