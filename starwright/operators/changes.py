"""Exact change sets for derived tables, computed from batches with duplicates and corrections.

A state table (`memory`) tracks the rows seen so far. Each context manager yields a batch's changes
to that state, lets the caller update its own tables, and commits the batch last. If a run fails in
between, the same batch must be retried. The retry yields the same changes under the same writer
step, and tables that already committed that step skip it. Replaying a committed batch yields a
change set with no days under the last completed step, so it cannot consume the next batch's step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from starwright.functions.money import total
from starwright.operators.aggregates import sum_by, union_all
from starwright.operators.incremental import collect_distinct_days, stored_anywhere
from starwright.operators.latest import recency_order
from starwright.session import cached
from starwright.sources.store import Day, WriterStep, Table
from starwright.sources.tables import TableSpec


@dataclass(frozen=True)
class ChangeSet:
    """The rows a batch retracts and inserts, the affected days, and the writer step to use."""

    before: DataFrame
    after: DataFrame
    days: set[Day]
    step: WriterStep

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> ChangeSet:
        """Apply a row-wise transform to both sides to get a derived table's change set."""
        return replace(self, before=transform(self.before), after=transform(self.after))


def latest_row_state_spec(
    feed: TableSpec, name: str, columns: Sequence[str]
) -> TableSpec:
    """Define the state table for `superseding`: each id's latest rows, with only required columns.

    Columns are ordered by their precedence in determining the latest row.
    """
    return _memory(feed, name, recency_order(feed, [feed.day_of, *columns]))


def id_lookup_state_spec(memory: TableSpec) -> TableSpec:
    """Adapt a latest-row state spec for callers that do not need daily partitions.

    The table is partitioned by month and written without a shuffle.
    """
    return replace(memory, period="month", gather=False)


def dedup_state_spec(feed: TableSpec, name: str, columns: Sequence[str]) -> TableSpec:
    """Define the state table for `first_seen`, deduplicating on id, time and `columns`."""
    return _memory(feed, name, [feed.day_of, *columns])


def _memory(feed: TableSpec, name: str, columns: Sequence[str]) -> TableSpec:
    schema = StructType([feed.schema[column] for column in (*feed.key, *columns)])
    return TableSpec(name, schema.toDDL(), feed.key, day="date_sk", day_of=feed.day_of)


@contextmanager
def superseding(memory: Table, batch: DataFrame) -> Iterator[ChangeSet]:
    """Yield each changed id's latest row before and after the batch, in any batch arrival order.

    Superseded rows stay in the state table but are never selected as the latest again. This costs
    a few percent of storage and avoids rewriting every partition affected by a correction.
    """
    spec = memory.spec
    incoming = spec.dated(batch.select(*spec.columns))
    # Every scan of a streaming micro-batch reads all of its columns, so cache the ids separately.
    with (
        cached(batch.select(spec.key[0])) as ids,
        stored_anywhere(memory, ids) as existing,
        cached(_diff_latest_rows(existing.read(), incoming, spec.key)) as diff,
    ):
        before, after = (
            diff.where(condition).drop("_wins") for condition in ("NOT _wins", "_wins")
        )
        days = collect_distinct_days(diff, spec.day)
        yield ChangeSet(before, after, days, _step(memory, days))
        if days:
            memory.append(after)


def _diff_latest_rows(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return incoming rows that become their id's latest, and the existing rows they supersede."""
    values = struct(*(name for name in incoming.columns if name not in key))
    old = existing.select(*key, values.alias("old"))
    new = incoming.select(*key, values.alias("new"))
    # Within an id, comparing the structs field by field orders the rows by recency.
    return (
        union_all([old, new])
        .groupBy(*key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .where("old IS NULL OR new > old")
        .selectExpr(*key, "stack(2, false, old, true, new) AS (_wins, row)")
        .dropna(subset="row")
        .select("_wins", *key, "row.*")
    )


@contextmanager
def first_seen(memory: Table, batch: DataFrame) -> Iterator[ChangeSet]:
    """Yield the batch's rows, deduplicated within and across batches using null-safe equality.

    Duplicates always fall on the same day, so only the days present in the batch are scanned.
    """
    spec = memory.spec
    incoming = spec.dated(batch.select(*spec.columns))
    seen = memory.read(collect_distinct_days(incoming, spec.day)).selectExpr(
        "struct(*) AS row"
    )
    unseen = (
        incoming.selectExpr("struct(*) AS row")
        .distinct()
        .join(seen, "row", "left_anti")
    )
    with cached(unseen.select("row.*")) as new_rows:
        days = collect_distinct_days(new_rows, spec.day)
        yield ChangeSet(new_rows.limit(0), new_rows, days, _step(memory, days))
        if days:
            memory.append(new_rows)


def _step(memory: Table, changed_days: set[Day]) -> WriterStep:
    return WriterStep(memory.spec.name, memory.revision().number + bool(changed_days))


def apply_changes_to_totals(
    totals: Table,
    changes: ChangeSet,
    count_column: str,
    sums: Mapping[str, Column],
    audit_values: Mapping[str, Any] | None = None,
) -> None:
    """Update stored totals exactly once, subtracting retracted rows and adding inserted ones.

    Rows are grouped by the table's key. A group is deleted when its `count_column` drops to 0.
    Groups whose measures change get the columns in `audit_values`, whose values must increase with
    each step. Only the affected days and buckets are rewritten.
    """
    if not changes.days:
        return
    group_keys = totals.spec.key
    audit_values = audit_values or {}
    measures = {count_column: lit(1), **sums}
    measure_changes = changes.map(
        lambda df: df.withColumns(measures).select(*group_keys, *measures)
    )
    retractions = measure_changes.before.withColumns(
        {name: -col(name) for name in measures}
    )
    deltas = (
        sum_by(union_all([measure_changes.after, retractions]), group_keys)
        .where(reduce(or_, (col(name) != 0 for name in measures)))
        .select("*", *(lit(value).alias(name) for name, value in audit_values.items()))
    )
    partitions = totals.folders_beside(
        union_all([measure_changes.before, measure_changes.after])
    )
    updated_totals = (
        totals.read_folders(partitions)
        .select(*deltas.columns)
        .unionByName(deltas)
        .groupBy(*group_keys)
        .agg(
            *(total(name).alias(name) for name in measures),
            *(F.max(name).alias(name) for name in audit_values),
        )
        .where(col(count_column) > 0)
    )
    totals.replace_folders(partitions, updated_totals, changes.step)
