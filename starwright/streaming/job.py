"""Base class for streaming jobs: file source, checkpointing and exactly-once micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starwright.sources.store import WriterStep, Store
from starwright.sources.tables import TableSpec

DEFAULT_BATCH_BYTES = 64 * 2**30


class StreamJob(ABC):
    """A streaming job that reads feed folders and writes to a table store.

    When corrections and late data can arrive after any delay, no watermark can expire state
    without changing the result. Such jobs keep their state in date-partitioned tables rather than
    on executors, and each micro-batch rewrites only the affected partitions.
    """

    feeds: tuple[TableSpec, ...]

    def __init__(self, store: Store, name: str | None = None) -> None:
        self.store = store
        self.name = name or type(self).__name__

    def select(self, *streams: DataFrame) -> DataFrame:
        """Build the input to `apply` from one stream per feed. Defaults to the only stream."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, step: WriterStep) -> None:
        """Apply a micro-batch idempotently. It may be retried after a full or partial run."""

    def start(
        self, inbox: str, batch_bytes: int = DEFAULT_BATCH_BYTES, **trigger: Any
    ) -> StreamingQuery:
        """Start streaming from `<inbox>/<feed>.parquet`, resuming from the last checkpoint.

        `trigger` is passed to Spark, e.g. `processingTime="5 minutes"`. By default, the query
        processes all available files and stops.
        """
        streams = [
            self.store.spark.readStream.schema(feed.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{inbox}/{feed.name}.parquet")
            for feed in self.feeds
        ]
        return (
            self.select(*streams)
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.store.root}/_checkpoints/{self.name}")
            .trigger(**trigger or {"availableNow": True})
            .start()
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs are only unique within a checkpoint, which the query ID identifies.
        query_id = self.store.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.apply(batch_df, WriterStep(f"stream {query_id}", batch_id))
