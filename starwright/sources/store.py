"""Parquet tables with atomic commits.

Spark's overwrite modes delete before they write, so a job that fails midway loses data, and a job
cannot overwrite its own input. Here every write goes to a new folder instead, and is committed by
a small revision file that lists the table's active folders::

    fact_deposit/_revisions/00000002.json
    fact_deposit/write=w1f0c.../date_sk=2024-01-05/part-....parquet

Partitions that a load does not modify stay in their existing folders. Files are never deleted, and
a table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from starwright.session import apply_defaults, new_scratch_path
from starwright.sources.catalog import CatalogEntry, define_view
from starwright.sources.folders import Folder
from starwright.sources.tables import (
    TableSpec,
    conform_to_schema,
    empty_table,
    quote_identifiers,
)

Day = date | None

MAX_FOLDERS_PER_DAY = 48
MAX_BROADCAST_BYTES = 2**20
MIN_TASK_ROWS, MAX_TASK_ROWS = 50_000, 2_000_000
FOLDER = "_folder"

_REVISIONS = "_revisions"
_WRITE = "write"
_BUCKET = "id_bucket"
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"


class WriterStep(NamedTuple):
    """A writer's batch number, for idempotent writes. Tables skip steps already committed."""

    writer: str
    number: int


@dataclass(frozen=True)
class Revision:
    """A committed table snapshot: active folders, each writer's last step and load metadata."""

    number: int = 0
    ddl: str = ""
    folders: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


def _revision_file(number: int) -> str:
    return f"{number:08d}.json"


def _parse_folder_partition(folder: str) -> str:
    """Return a folder's partition path (day and bucket), which several writes may share."""
    return folder.partition("/")[2]


def _parse_folder_day(folder: str) -> Day:
    value = folder.split("/")[1].partition("=")[2]
    return None if value == _NULL_DAY else date.fromisoformat(value)


class Table:
    """A versioned Parquet table. Every call sees the latest commit from any writer."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root.rstrip('/')}/{spec.name}"
        self._revisions = Folder(spark, f"{self.path}/{_REVISIONS}")
        self._last_seen: Revision | None = None

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._has_revision(0)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(Revision(ddl=self.spec.schema.toDDL()))

    def revision(self) -> Revision:
        """Return the latest committed revision. Its number is 0 until the first write."""
        # Revision numbers are contiguous, so probe for the latest: streams create too many to list.
        if (cached := self._last_seen) and not self._has_revision(cached.number + 1):
            return cached
        limit = 1
        while self._has_revision(limit):
            limit *= 2
        count = bisect_left(
            range(limit), True, key=lambda number: not self._has_revision(number)
        )
        if not count:
            return Revision()
        latest = Revision(
            **json.loads(self._revisions.read_text(_revision_file(count - 1)))
        )
        self._last_seen = latest
        return latest

    def days(self) -> set[Day]:
        """Return the dates of non-empty partitions without scanning any data."""
        return set(map(_parse_folder_day, self.folders()))

    def folders(self, days: Iterable[Day] | None = None) -> list[str]:
        """Return the active folders, optionally filtered by partition date."""
        folders = self.revision().folders
        if days is None:
            return folders
        requested_days = set(days)
        return [
            folder for folder in folders if _parse_folder_day(folder) in requested_days
        ]

    def folders_beside(self, rows: DataFrame) -> list[str]:
        """Return the active folders of the partitions (day and bucket) that `rows` map to."""
        folders = self.folders()
        if not folders or not self._levels:
            return folders
        partitions_df = self._placed(rows).agg(collect_set(_folder_name(self._levels)))
        partitions = set(partitions_df.first()[0])
        return [
            folder
            for folder in folders
            if _parse_folder_partition(folder) in partitions
        ]

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given days, unaffected by later writes."""
        return self.read_folders(self.folders(days))

    def read_for_lookup(self) -> DataFrame:
        """Read the table for a lookup join, hinting a shuffle hash join unless it is small.

        Spark estimates a projection's share of the file size from its column types. Hashed keys
        do not compress, so they look several times too small and every join would broadcast them.
        """
        size = sum(
            Folder(self.spark, f"{self.path}/{folder}").size()
            for folder in self.folders()
        )
        return (
            self.read().hint("shuffle_hash")
            if size > MAX_BROADCAST_BYTES
            else self.read()
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the rows in the given folders."""
        return self._scan(folders).selectExpr(*quote_identifiers(self._columns))

    def read_located(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders, adding each row's source folder in the `FOLDER` column."""
        folder_column = _folder_name([_WRITE, *self._levels]).alias(FOLDER)
        return self._scan(folders).select(*self._columns, folder_column)

    def live_query(self) -> str:
        """Register the table in the session catalog and return SQL that reflects later writes."""
        entry = CatalogEntry(self.spark, self.path)
        entry.create(self._schema_with_folders, [_WRITE, *self._levels])
        entry.follow(self.folders())
        return f"SELECT {', '.join(quote_identifiers(self._columns))} FROM {entry.name}"

    def replace(
        self,
        rows: DataFrame,
        step: WriterStep | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the table's rows and notes. Both may be derived from the table itself."""
        self.replace_folders(self.folders(), rows, step, notes or {})

    def append(self, rows: DataFrame, step: WriterStep | None = None) -> None:
        """Append rows, matching columns by name."""
        self.replace_folders([], rows, step)

    def replace_days(
        self, days: Iterable[Day], rows: DataFrame, step: WriterStep | None = None
    ) -> None:
        """Clear the given date partitions and append rows of any date. Empty ones are dropped."""
        self.replace_folders(self.folders(days), rows, step)

    def replace_folders(
        self,
        folders: Iterable[str],
        rows: DataFrame,
        step: WriterStep | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace `folders` with `rows`. Notes are preserved unless `notes` is given."""
        current = self.revision()
        if step and step.number <= current.steps.get(step.writer, -1):
            return
        replaced = set(folders)
        active_folders = [
            folder for folder in current.folders if folder not in replaced
        ]
        active_folders += self._write_files(rows)
        if self.spec.unique:
            self._refuse_repeated_keys(active_folders)
        steps = current.steps | ({step.writer: step.number} if step else {})
        notes = current.notes if notes is None else dict(notes)
        self.publish(
            Revision(
                current.number + 1,
                self.spec.schema.toDDL(),
                active_folders,
                steps,
                notes,
            )
        )
        self._compact(active_folders)

    def publish(self, revision: Revision) -> None:
        """Commit a revision. Raises if another writer has already committed the same number."""
        self._revisions.add_text(
            _revision_file(revision.number), json.dumps(asdict(revision))
        )
        CatalogEntry(self.spark, self.path).follow(revision.folders)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders for a retention job to expire once reads end."""
        write_dirs = [
            name for name in Folder(self.spark, self.path).names() if name != _REVISIONS
        ]
        existing = {
            folder
            for write_dir in write_dirs
            for folder in self._folders_of(write_dir) or [write_dir]
        }
        return [
            f"{self.path}/{name}" for name in sorted(existing - set(self.folders()))
        ]

    @property
    def _levels(self) -> list[str]:
        """The partition columns within a write directory."""
        return [
            name for name in (self.spec.day, self.spec.buckets > 1 and _BUCKET) if name
        ]

    @property
    def _columns(self) -> list[str]:
        return [
            name for name in dict.fromkeys([*self.spec.columns, self.spec.day]) if name
        ]

    @property
    def _schema_with_folders(self) -> StructType:
        types = {
            _WRITE: StringType(),
            self.spec.day: DateType(),
            _BUCKET: IntegerType(),
        }
        extra_columns = [
            name for name in (_WRITE, *self._levels) if name not in self.spec.columns
        ]
        return StructType(
            [
                *self.spec.schema,
                *(StructField(name, types[name]) for name in extra_columns),
            ]
        )

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self._schema_with_folders)
        reader = self.spark.read.schema(self._schema_with_folders).option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _refuse_repeated_keys(self, folders: Collection[str]) -> None:
        duplicates_df = (
            self._scan(folders).groupBy(*self.spec.key).count().where("count > 1")
        )
        if count := duplicates_df.count():
            raise ValueError(
                f"{', '.join(self.spec.key)} must be unique: {count} values repeat"
            )

    def _compact(self, folders: Collection[str]) -> None:
        """Compact partitions that small appends have fragmented across too many folders."""
        folder_counts = Counter(map(_parse_folder_partition, folders))
        fragmented = {
            partition
            for partition, count in folder_counts.items()
            if count > MAX_FOLDERS_PER_DAY
        }
        if to_compact := [
            folder
            for folder in folders
            if _parse_folder_partition(folder) in fragmented
        ]:
            self.replace_folders(to_compact, self.read_folders(to_compact))

    def _write_files(self, rows: DataFrame) -> list[str]:
        write_dir = f"{_WRITE}=w{uuid.uuid4().hex}"
        rows = self._placed(conform_to_schema(rows, self.spec))
        output_df = self._gathered(rows) if self._levels and self.spec.gather else rows
        output_df.write.parquet(f"{self.path}/{write_dir}", partitionBy=self._levels)
        return self._folders_of(write_dir)

    def _placed(self, rows: DataFrame) -> DataFrame:
        rows = self.spec.dated(rows)
        if _BUCKET not in self._levels:
            return rows
        key_hash = xxhash64(col(self.spec.key[0]).cast("string"))
        return rows.withColumn(
            _BUCKET, pmod(key_hash, lit(self.spec.buckets)).cast("int")
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition so that small partitions share a task and skewed days or keys span many."""
        partition_cols = self._levels
        cluster_cols = self.spec.cluster_by
        if not cluster_cols:
            return rows.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, *self.spec.key
            )
        if self._has_small_days(rows):
            return rows.repartition(*partition_cols).sortWithinPartitions(
                *partition_cols, *cluster_cols
            )
        return (
            rows.withColumn("_origin", spark_partition_id())
            .repartitionByRange(*partition_cols, *cluster_cols, "_origin")
            .drop("_origin")
            .sortWithinPartitions(*partition_cols, *cluster_cols)
        )

    def _has_small_days(self, rows: DataFrame) -> bool:
        """Return whether every partition fits in one task, making range partitioning unnecessary.

        Counting reads only the partition columns, whereas range sampling recomputes every column.
        """
        counts_df = rows.groupBy(*self._levels).count()
        max_rows, total_rows = counts_df.agg(F.max("count"), F.sum("count")).first()
        rows_per_task = (total_rows or 0) // self.spark.sparkContext.defaultParallelism
        return (max_rows or 0) <= min(max(rows_per_task, MIN_TASK_ROWS), MAX_TASK_ROWS)

    def _folders_of(self, write_dir: str) -> list[str]:
        folders = [write_dir]
        for partition_col in self._levels:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in Folder(self.spark, f"{self.path}/{folder}").names()
                if name.startswith(f"{partition_col}=")
            ]
        return folders

    def _has_revision(self, number: int) -> bool:
        return self._revisions.holds(_revision_file(number))


def _folder_name(partition_cols: Iterable[str]) -> Column:
    segments = (
        expr(f"'{name}=' || coalesce(string(`{name}`), '{_NULL_DAY}')")
        for name in partition_cols
    )
    return concat_ws("/", *segments)


class Store:
    """A namespace of tables under one root folder, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.root = root or new_scratch_path(spark, "store")
        Folder(spark, self.root).create()

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, creating an empty one if it does not exist."""
        table = Table(self.spark, self.root, spec)
        table.create()
        return table

    def name_tables(self, namespace: str, specs: Iterable[TableSpec]) -> None:
        """Register tables as `<namespace>.<name>` views that always show the latest revision."""
        for spec in specs:
            define_view(self.spark, namespace, spec.name, self.table(spec).live_query())
