"""Deduplicate feeds that contain duplicates and corrections to one row per key.

A key's latest row has the greatest ingestion timestamp. Ties go to the greatest values, comparing
the declared columns left to right with nulls lowest, so the result never depends on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, row_number, struct

from starwright.functions.times import MAX_TIMESTAMP, instant
from starwright.sources.tables import INGESTED_AT, TableSpec


def greatest_per_key(
    rows: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the top row per key, sorting by `order_by` descending with nulls last.

    Spark reduces each input partition to one row per key before the shuffle, so even a hot key with
    billions of rows sends only one row per partition to its task.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc, order_by))
    ranked = rows.withColumn("_place", row_number().over(window))
    return ranked.where("_place = 1").drop("_place")


def recency_order(spec: TableSpec, columns: Sequence[str]) -> list[str]:
    """Return the sort columns that determine the latest values of `columns`.

    Columns declared after the last requested one only break ties between rows that are equal on all
    requested columns, so they are pruned and never read.
    """
    spec.require(columns)
    last_index = max(
        (spec.columns.index(name) for name in columns if name != INGESTED_AT),
        default=-1,
    )
    leading_cols = spec.columns[: last_index + 1]
    tiebreakers = [
        name for name in leading_cols if name != INGESTED_AT and name not in spec.key
    ]
    return (
        [INGESTED_AT, *tiebreakers]
        if INGESTED_AT in spec.columns
        else tiebreakers or list(spec.key)
    )


def get_latest_rows(
    rows: DataFrame,
    spec: TableSpec,
    columns: Sequence[str],
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Return the key and `columns` of the latest row per key. `key` defaults to `spec.key`.

    A feed without an ingestion timestamp is treated as an extract that is already unique by key.
    """
    key = key or spec.key
    if INGESTED_AT in spec.columns:
        rows = greatest_per_key(rows, key, recency_order(spec, columns))
    return rows.select(*dict.fromkeys([*key, *columns]))


def get_latest_with_aggregates(
    rows: DataFrame, spec: TableSpec, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `get_latest_rows`, but also aggregate over all rows of each key in the same shuffle."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    latest = F.max(struct(*recency_order(spec, columns))).alias("_latest")
    latest_cols = [f"_latest.{name}" for name in columns]
    return (
        rows.groupBy(*spec.key)
        .agg(latest, *agg_exprs)
        .select(*spec.key, *latest_cols, *aggregates)
    )


def interval_order(spec: TableSpec, columns: Sequence[str]) -> list[Column | str]:
    """Return the ascending sort columns for history rows: end (open last), start, then recency."""
    return [
        coalesce("valid_to", instant(MAX_TIMESTAMP)),
        "valid_from",
        *recency_order(spec, columns),
    ]


def last_interval(
    history: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Return the key and `columns` of each member's last history row, ignoring the current flag."""
    natural_key = spec.key[0]
    latest = greatest_per_key(history, [natural_key], interval_order(spec, columns))
    return latest.select(natural_key, *columns)
