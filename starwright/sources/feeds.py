"""Readers for append-only source feeds, filtered to a load's ingestion window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType, TimestampNTZType

from starwright.functions.times import (
    MAX_TIMESTAMP,
    ntz_to_utc,
    from_unix_micros,
    instant,
)
from starwright.operators.latest import last_interval, get_latest_rows
from starwright.session import apply_defaults
from starwright.sources.folders import Folder
from starwright.sources.store import Table
from starwright.sources.tables import INGESTED_AT, TableSpec, check_schema


@dataclass(frozen=True)
class Load:
    """One run of a recurring job.

    Attributes:
        number: The run's sequence number, starting at 1.
        at: The logical load time, used instead of the wall clock.
        since: Rows ingested before this time were processed by earlier runs.
        until: Rows ingested at or after this time are left to later runs.
    """

    number: int
    at: datetime
    since: datetime | None = None
    until: datetime | None = None


def successive_loads(*load_times: datetime) -> tuple[Load, ...]:
    """Build loads with their load times as exclusive ingestion cutoffs. The last has no cutoff."""
    bounds = [None, *load_times[:-1], None]
    return tuple(
        Load(i + 1, load_time, bounds[i], bounds[i + 1])
        for i, load_time in enumerate(load_times)
    )


@dataclass(frozen=True)
class Feeds:
    """A reader for the feeds under a root directory, limited to rows ingested in `[since, until)`.

    A feed is either `<name>.parquet` (a file or directory) or a table landed in the raw layer. It
    is always read with its declared schema. Feeds without an ingestion timestamp ignore the window.

    Attributes:
        elsewhere: Per-feed overrides of `root`, keyed by feed name.
        live: Whether to read raw tables through the catalog, so that views over them reflect
            later writes. Otherwise a DataFrame is a snapshot of the table as of its creation.
        only: An optional single-column DataFrame of IDs to filter the first key column by.
    """

    spark: SparkSession
    root: str
    since: datetime | None = None
    until: datetime | None = None
    elsewhere: Mapping[str, str] = field(default_factory=dict)
    live: bool = False
    only: DataFrame | None = None

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def seen_by(self, load: Load) -> Feeds:
        """Return a reader limited to rows ingested before the load's cutoff."""
        return replace(self, until=load.until)

    def new_in(self, load: Load) -> Feeds:
        """Return a reader limited to rows in the load's ingestion window."""
        return replace(self, since=load.since, until=load.until)

    def among(self, ids_df: DataFrame | None) -> Feeds:
        """Return a reader limited to these IDs. Spark avoids a shuffle if it can broadcast them."""
        return replace(self, only=ids_df)

    def check(self, spec: TableSpec) -> None:
        """Raise unless the source files have the declared columns and types."""
        raw_table = self._landed(spec)
        if raw_table:
            check_schema(StructType.fromDDL(raw_table.revision().ddl), spec)
        else:
            check_schema(
                self.spark.read.parquet(self._path(spec), mergeSchema=True).schema, spec
            )

    def rows(self, spec: TableSpec) -> DataFrame:
        """Read all rows, including duplicate and superseded ones. Treat NTZ timestamps as UTC."""
        raw_table = self._landed(spec)
        if raw_table:
            df = (
                self.spark.sql(raw_table.live_query())
                if self.live
                else raw_table.read()
            )
            return self._visible(df, spec)
        return self._visible(
            self.spark.read.schema(spec.schema).parquet(self._path(spec)), spec
        )

    def latest(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Return each key with the given columns from its latest row."""
        return get_latest_rows(self.rows(spec), spec, columns)

    def last_interval(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Return each member of a history feed with `columns` from its latest-ending interval."""
        return last_interval(self.rows(spec), spec, columns)

    def ids(self, spec: TableSpec) -> DataFrame:
        """Return the distinct values of the first key column."""
        return self.rows(spec).select(spec.key[0]).distinct()

    def latest_after(
        self,
        spec: TableSpec,
        time_column: str,
        cutoff: datetime | None,
        columns: Sequence[str],
    ) -> DataFrame:
        """Return the latest row per key, keeping only those strictly after `cutoff` if given."""
        if cutoff is None:
            return self.latest(spec, time_column, *columns)
        recent_df = self.since_first(spec, time_column, cutoff).latest(
            spec, time_column, *columns
        )
        return recent_df.where(col(time_column) > instant(cutoff))

    def since_first(self, spec: TableSpec, time_column: str, start: datetime) -> Feeds:
        """Return a reader covering the latest row of each key that ever had `time_column >= start`.

        Filtering on event time would return stale rows that a correction has since backdated.
        A correction is never ingested before the row it supersedes, so this runs a job to find the
        earliest ingestion time of a matching row. Older files are then skipped, not shuffled.
        """
        if INGESTED_AT not in spec.columns:
            return self
        recent_df = self._days_from(spec, time_column, start).where(
            col(time_column) >= instant(start)
        )
        earliest_micros = recent_df.agg(unix_micros(F.min(INGESTED_AT))).first()[0]
        return replace(
            self,
            since=(
                MAX_TIMESTAMP
                if earliest_micros is None
                else from_unix_micros(earliest_micros)
            ),
        )

    def _days_from(
        self, spec: TableSpec, time_column: str, start: datetime
    ) -> DataFrame:
        raw_table = self._landed(spec)
        if not raw_table or spec.day_of != time_column:
            return self.rows(spec)
        start_date = start.astimezone(UTC).date()
        partition_dates = [day for day in raw_table.days() if day and day >= start_date]
        return self._visible(raw_table.read(partition_dates), spec)

    def _visible(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        ntz_columns = [
            column.name
            for column in spec.schema
            if column.dataType == TimestampNTZType()
        ]
        if ntz_columns:
            df = df.withColumns({name: ntz_to_utc(name) for name in ntz_columns})
        if self.since and INGESTED_AT in spec.columns:
            df = df.where(col(INGESTED_AT) >= instant(self.since))
        if self.until and INGESTED_AT in spec.columns:
            df = df.where(col(INGESTED_AT) < instant(self.until))
        if self.only is not None:
            df = df.join(
                self.only.toDF("_id"), col(spec.key[0]) == col("_id"), "left_semi"
            )
        return df.drop(spec.day) if spec.day_of else df

    def _root_of(self, spec: TableSpec) -> str:
        return self.elsewhere.get(spec.name, self.root)

    def _path(self, spec: TableSpec) -> str:
        return f"{self._root_of(spec)}/{spec.name}.parquet"

    def _landed(self, spec: TableSpec) -> Table | None:
        if not Folder(self.spark, self._root_of(spec)).holds(spec.name):
            return None
        table = Table(self.spark, self._root_of(spec), spec)
        return table if table.exists() else None
