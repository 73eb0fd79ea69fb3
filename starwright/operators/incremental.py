"""Incremental loads into tables partitioned by day."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, struct, unix_micros

from starwright.functions.times import MIN_TIMESTAMP, from_unix_micros
from starwright.operators.id_ranges import prune_folders_by_id_range
from starwright.session import cached
from starwright.sources.store import FOLDER, Day, WriterStep, Table

MAX_BROADCAST_IDS = 100_000


def high_water_mark(fact: Table, time_col: str = "event_ts") -> datetime:
    """Return the latest stored event time, or 1900-01-01. Only the latest partition is read."""
    days = fact.days() - {None}
    if not days:
        return MIN_TIMESTAMP
    return from_unix_micros(
        fact.read([max(days)]).agg(unix_micros(F.max(time_col))).first()[0]
    )


def get_incremental_cutoff(
    fact: Table, lookback: timedelta = timedelta(0)
) -> datetime | None:
    """Return the next load's exclusive event-time cutoff, or None for the initial full load."""
    return high_water_mark(fact) - lookback if fact.revision().number else None


def collect_distinct_days(rows: DataFrame, day_col: str = "date_sk") -> set[Day]:
    """Collect the distinct days in `rows`. The result size is bounded by the date range."""
    return {entry[0] for entry in rows.agg(collect_set(struct(day_col))).first()[0]}


@dataclass(frozen=True)
class StoredRows:
    """A subset of a table's rows, identified by their ids and the folders that contain them.

    The id is the table's first key column. The ids are cached so Spark has accurate size statistics
    and, when they are small enough to broadcast, can rewrite the folders without a shuffle join.
    """

    table: Table
    ids: DataFrame
    folders: list[str]

    def read(self) -> DataFrame:
        """Read the matching rows from the table."""
        return self.among(self.table.read_folders(self.folders))

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in `self.ids`."""
        return rows.join(self.ids, self.ids.columns, "left_semi")

    def besides(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is not in `self.ids`."""
        return rows.join(self.ids, self.ids.columns, "left_anti")

    def replace_with(self, rows: DataFrame, step: WriterStep | None = None) -> None:
        """Replace the matching rows with `rows` in one write, rewriting only affected folders."""
        columns = self.table.spec.columns
        unchanged = self.besides(self.table.read_folders(self.folders)).select(columns)
        self.table.replace_folders(
            self.folders, unchanged.union(rows.select(columns)), step
        )


@contextmanager
def stored_as(table: Table, rows: DataFrame) -> Iterator[StoredRows]:
    """Yield the stored rows that match `rows` by id, searching only the partitions of `rows`."""
    spec = table.spec
    with cached(rows.select(spec.key[0], spec.day_of or spec.day)) as locations:
        yield StoredRows(
            table, locations.select(spec.key[0]), table.folders_beside(locations)
        )


@contextmanager
def stored_anywhere(table: Table, batch: DataFrame) -> Iterator[StoredRows]:
    """Yield the stored rows, from any partition, whose id appears in `batch`.

    The lookup scans only the id column, and only in folders whose id range contains a batch id.
    The batch's ids may be broadcast only if the batch is small. They are read multiple times.
    """
    key = table.spec.key[0]
    candidate_folders = (
        prune_folders_by_id_range(table, batch) if table.folders() else []
    )
    if not candidate_folders:
        yield StoredRows(table, table.read_folders([]).select(key), [])
        return
    batch_ids = batch.select(key).distinct()
    if batch.count() > MAX_BROADCAST_IDS:
        batch_ids = batch_ids.hint("shuffle_hash")
    matched = table.read_located(candidate_folders).join(batch_ids, key, "left_semi")
    with cached(matched.select(key, FOLDER)) as locations:
        yield StoredRows(
            table, locations.select(key), locations.agg(collect_set(FOLDER)).first()[0]
        )


def upsert(
    table: Table,
    delta: DataFrame,
    combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ids: DataFrame | None = None,
) -> None:
    """Replace the stored rows whose id is in `delta`, and insert the remaining delta rows.

    A row whose day changes is removed from its old partition. If `combine` is given, existing ids
    get the result of calling it with their stored rows and their delta rows.

    The delta is cached during the id lookup. A caller that already has exactly the delta's ids can
    pass them as `ids`, in which case the delta is evaluated only at write time.
    """
    if not table.folders():
        table.append(delta)
        return
    batch_context = cached(delta) if ids is None else nullcontext(ids)
    with batch_context as batch, stored_anywhere(table, batch) as stored:
        rows = delta
        if combine and stored.folders:
            combined = combine(stored.read(), stored.among(delta))
            rows = stored.besides(delta).unionByName(combined.select(delta.columns))
        stored.replace_with(rows)


def update_in_place(table: Table, updates: DataFrame) -> None:
    """Update stored rows without scanning other partitions. Updates must not change a row's day."""
    with cached(updates), stored_as(table, updates) as stored:
        if stored.folders:
            stored.replace_with(updates)
