"""Spark session configuration, shared scratch storage, lineage truncation and concurrent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULTS = {
    # INT96 timestamps have no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so byte size understates skew. Lower the thresholds.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Cached data lasts for one load and is read only a few times, so compression does not pay off.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce cached partitions so that each scan needs fewer tasks and writes fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

LOCAL_DEFAULTS = {
    # Listing a few years of daily partitions on local disk is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
    # File creation is the bottleneck when writing many small daily files, so keep every core busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a UTC session with the Spark UI disabled. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("starwright").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # A refresh runs hundreds of distinct stages and repeats them on every load.
            "spark.sql.codegen.cache.maxEntries": "4000",
            # Streaming and caching clone the session, and an isolated clone recompiles every stage.
            "spark.sql.artifact.isolation.enabled": "false",
            # AQE renders every plan update for the Spark UI, even when the UI is disabled.
            "spark.sql.ui.explainMode": "simple",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(options or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply defaults for tuning options that are not already set. None of them affects results."""
    for option, value in (
        DEFAULTS | (LOCAL_DEFAULTS if _is_local(spark) else {})
    ).items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="starwright-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing the DataFrame to shared scratch storage and reading it back.

    The copy survives executor loss and gives later plans accurate sizes and column pruning.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor(thread_name_prefix="starwright") as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
