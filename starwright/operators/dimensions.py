"""Merge a snapshot into a Type 1, 2 or 3 slowly changing dimension (SCD).

Each merge is a single full outer join that produces the complete updated dimension, so versions are
closed and opened in the same write. Members missing from the snapshot, closed versions and the
unknown member pass through unchanged. Duplicate or null keys in the snapshot fail the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from starwright.functions.keys import UNKNOWN_KEY, member_key, version_key
from starwright.functions.times import MIN_TIMESTAMP, instant
from starwright.operators.checks import require_unique
from starwright.operators.skew import skew_safe_join
from starwright.sources.tables import TableSpec, empty_table, literal_table

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")
VALIDITY_DDL = (
    "valid_from timestamp not null, valid_to timestamp, is_current boolean not null"
)

# Optional Type 2 metadata columns, maintained by the merge when present.
ENDED_BY_DELETION = "ended_by_deletion"
INFERRED_AT = "inferred_at"
FILLED_AT = "filled_at"
SCD2_METADATA_COLUMNS = (*VALIDITY_COLUMNS, ENDED_BY_DELETION, INFERRED_AT, FILLED_AT)


class DimensionKeys(NamedTuple):
    """Column names of a dimension's natural and surrogate keys."""

    natural: str
    surrogate: str


def partition_by_end_month(spec: TableSpec) -> TableSpec:
    """Partition versions by the month of `valid_to`. Open versions go to the null partition."""
    return replace(
        spec, day="end_month", day_of="valid_to", period="month", gather=False
    )


def open_validity_columns(start: Column) -> dict[str, Column]:
    """Return the validity columns for an open version beginning at `start`."""
    null_timestamp = lit(None).cast("timestamp")
    return {"valid_from": start, "valid_to": null_timestamp, "is_current": lit(True)}


def _new_version_columns(start: Column) -> dict[str, Column]:
    null_timestamp = lit(None).cast("timestamp")
    defaults = {
        ENDED_BY_DELETION: lit(False),
        INFERRED_AT: null_timestamp,
        FILLED_AT: null_timestamp,
    }
    return open_validity_columns(start) | defaults


def _checked_end_time(load_time: datetime, start_col: str, key: str) -> Column:
    """Return `load_time` as a version's end time, failing the job unless it is after the start."""
    load_ts = instant(load_time)
    error_message = format_string(
        f"%s changed, but {load_time} is not after its start", key
    )
    return when(col(start_col) < load_ts, load_ts).otherwise(raise_error(error_message))


def known_members(dimension: DataFrame, keys: DimensionKeys) -> DataFrame:
    """Return the dimension without its unknown member."""
    return dimension.where(col(keys.surrogate) != UNKNOWN_KEY)


def unknown_member(
    dimension: DataFrame, keys: DimensionKeys, values: Mapping[str, Any]
) -> DataFrame:
    """Build the unknown member row (key 0) that unmatched facts reference. It is always valid."""
    row_values = {
        keys.surrogate: UNKNOWN_KEY,
        **_new_version_columns(instant(MIN_TIMESTAMP)),
        **values,
    }
    row = [row_values.get(name) for name in dimension.columns]
    return literal_table(dimension.sparkSession, [row], dimension.schema.toDDL())


def join_old_and_new(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Full outer join on `key`, returning the key and `old` and `new` structs (null if absent)."""
    old_df = old_df.selectExpr(key, "struct(*) AS old")
    new_df = new_df.selectExpr(key, "struct(*) AS new")
    return old_df.join(new_df, key, "full")


def any_column_differs(columns: Sequence[str], null_safe: bool = True) -> Column:
    """Check whether matched rows differ. Changes to or from null count only if `null_safe`."""
    pairs = [(col(f"old.{name}"), col(f"new.{name}")) for name in columns]
    differences = [
        ~old.eqNullSafe(new) if null_safe else old != new for old, new in pairs
    ]
    return expr("old IS NOT NULL AND new IS NOT NULL") & reduce(
        or_, differences
    ).eqNullSafe(True)


def classify_changes(
    old_df: DataFrame, new_df: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Classify each key in `new_df` as `new`, `changed` or `same`, and list its changed columns.

    `null_change_only` flags changes that a plain `!=` comparison would miss.
    """
    is_changed = any_column_differs(tracked)
    change_type = (
        when(col("old").isNull(), "new").when(is_changed, "changed").otherwise("same")
    )
    changed_columns = concat_ws(
        ",", *(when(any_column_differs([name]), name) for name in tracked)
    )
    return (
        join_old_and_new(old_df, new_df, key)
        .where("new IS NOT NULL")
        .select(
            key,
            change_type.alias("change_type"),
            changed_columns.alias("changed_columns"),
            (is_changed & ~any_column_differs(tracked, null_safe=False)).alias(
                "null_change_only"
            ),
        )
    )


def scd1_upsert(
    dimension: DataFrame,
    snapshot: DataFrame,
    keys: DimensionKeys,
    write_once: Sequence[str] = (),
) -> DataFrame:
    """Overwrite existing members, even with nulls, and insert new ones.

    Columns in `write_once` keep their first non-null value instead.
    """
    incoming = require_unique(snapshot, keys.natural)
    incoming = incoming.withColumn(keys.surrogate, member_key(keys.natural))

    def build_merge_expr(name: str) -> str:
        if name in (keys.surrogate, *write_once):
            return f"coalesce(old.`{name}`, new.`{name}`) AS `{name}`"
        return f"if(new IS NULL, old.`{name}`, new.`{name}`) AS `{name}`"

    joined = join_old_and_new(known_members(dimension, keys), incoming, keys.natural)
    unknown = dimension.where(col(keys.surrogate) == UNKNOWN_KEY)
    return joined.selectExpr(*map(build_merge_expr, dimension.columns)).unionByName(
        unknown
    )


def scd2_merge(
    dimension: DataFrame,
    snapshot: DataFrame,
    keys: DimensionKeys,
    tracked: Sequence[str],
    load_time: datetime,
    first_from: datetime = MIN_TIMESTAMP,
    null_safe: bool = True,
    deleted: DataFrame | None = None,
) -> DataFrame:
    """Close each changed member's open version at `load_time` and insert a new version.

    A new member's first version starts at `first_from`, by default early enough to cover all its
    events. If no tracked column changed, untracked columns are updated in place on the open
    version. A member with only closed versions gets a new one starting at `load_time`. A change at
    or before the start of the version it would close fails the job.

    The open version of a `deleted` member is closed without a replacement. An inferred member's
    placeholder is populated in place, keeping its surrogate key, instead of being closed.
    """
    is_open = col("is_current") & (col(keys.surrogate) != UNKNOWN_KEY)
    rules = Scd2MergeOptions(keys, tracked, load_time, first_from, null_safe)
    closed_versions = dimension.where("NOT is_current")
    merged = merge_open_versions(
        dimension.where(is_open), closed_versions, snapshot, rules, deleted
    )
    return merged.unionByName(dimension.where(~is_open))


class Scd2MergeOptions(NamedTuple):
    """The non-DataFrame arguments of `scd2_merge`."""

    keys: DimensionKeys
    tracked: Sequence[str]
    load_time: datetime
    first_from: datetime = MIN_TIMESTAMP
    null_safe: bool = True


def merge_open_versions(
    still_open: DataFrame,
    ended: DataFrame,
    snapshot: DataFrame,
    rules: Scd2MergeOptions,
    deleted: DataFrame | None = None,
) -> DataFrame:
    """Apply the `scd2_merge` logic to open versions. Only natural keys are read from `ended`."""
    natural_key, surrogate_key = rules.keys
    load_ts = instant(rules.load_time)
    columns = still_open.columns
    attributes = [
        name for name in columns if name not in (*rules.keys, *SCD2_METADATA_COLUMNS)
    ]
    incoming = require_unique(snapshot.select(natural_key, *attributes), natural_key)
    joined = _flag_matching_keys(
        join_old_and_new(still_open, incoming, natural_key),
        ended,
        natural_key,
        "_has_past",
    )
    joined = _flag_matching_keys(joined, deleted, natural_key, "_is_deleted")

    def build_version(side: str, overrides: Mapping[str, Column]) -> Column:
        aliased = {name: value.alias(name) for name, value in overrides.items()}
        return struct(*(aliased.get(name, f"{side}.{name}") for name in columns))

    def build_new_version(start: Column) -> Column:
        return build_version(
            "new",
            {
                surrogate_key: version_key(natural_key, start),
                **_new_version_columns(start),
            },
        )

    is_deleted = col("_is_deleted")
    is_placeholder = lit(False)
    if INFERRED_AT in columns:
        is_placeholder = expr(
            f"old.{INFERRED_AT} IS NOT NULL AND old.{FILLED_AT} IS NULL"
        )
    end_time = _checked_end_time(rules.load_time, "old.valid_from", natural_key)
    close_updates = {
        "valid_to": end_time,
        "is_current": lit(False),
        ENDED_BY_DELETION: is_deleted,
    }
    closed_version = build_version("old", close_updates)
    old_metadata = {
        name: col(f"old.{name}") for name in (surrogate_key, *SCD2_METADATA_COLUMNS)
    }
    start_time = when(col("_has_past"), load_ts).otherwise(instant(rules.first_from))
    versions = (
        when(is_deleted, when(col("old").isNotNull(), array(closed_version)))
        .when(col("new").isNull(), array("old"))
        .when(col("old").isNull(), array(build_new_version(start_time)))
        .when(
            is_placeholder,
            array(build_version("new", old_metadata | {FILLED_AT: load_ts})),
        )
        .when(
            any_column_differs(rules.tracked, rules.null_safe),
            array(closed_version, build_new_version(load_ts)),
        )
        .otherwise(array(build_version("new", old_metadata)))
    )
    return joined.select(inline(versions))


def _flag_matching_keys(
    df: DataFrame, lookup_df: DataFrame | None, key: str, flag_col: str
) -> DataFrame:
    """Flag rows whose key appears in `lookup_df`. Keys in `df` are expected to be unique."""
    if lookup_df is None:
        return df.withColumn(flag_col, lit(False))
    joined = df.join(
        lookup_df.select(key).distinct().withColumn(flag_col, lit(True)), key, "left"
    )
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def scd2_close(
    dimension: DataFrame, members: DataFrame, keys: DimensionKeys, load_time: datetime
) -> DataFrame:
    """Close the open versions of `members` without inserting new ones, as for a soft delete.

    The job fails if `load_time` is at or before the start of a version being closed.
    """
    keys_to_close = members.select(keys.natural, lit(True).alias("_listed")).distinct()
    should_close = (
        col("_listed") & col("is_current") & (col(keys.surrogate) != UNKNOWN_KEY)
    )
    end_time = _checked_end_time(load_time, "valid_from", keys.natural)
    close_updates = {
        "valid_to": when(should_close, end_time).otherwise(col("valid_to")),
        "is_current": when(should_close, False).otherwise(col("is_current")),
    }
    return (
        skew_safe_join(dimension, keys_to_close, keys.natural)
        .withColumns(close_updates)
        .drop("_listed")
    )


def scd2_insert(
    dimension: DataFrame, snapshot: DataFrame, keys: DimensionKeys, load_time: datetime
) -> DataFrame:
    """Insert a version at `load_time` for each member with no open version, without closing any."""
    load_ts = instant(load_time)
    open_versions = known_members(dimension, keys).where("is_current")
    unmatched = require_unique(snapshot, keys.natural).join(
        open_versions, keys.natural, "left_anti"
    )
    inserts = unmatched.withColumns(
        {
            keys.surrogate: version_key(keys.natural, load_ts),
            **open_validity_columns(load_ts),
        }
    )
    return dimension.unionByName(inserts)


def scd3_upsert(
    dimension: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked: Sequence[str],
    load_time: datetime,
) -> DataFrame:
    """Upsert members, keeping each tracked column's prior distinct value in `previous_<column>`.

    `changed_at` and `change_count` are updated whenever a load changes a tracked column.
    """
    is_changed = any_column_differs(tracked)
    columns = []
    for name in tracked:
        old = col(f"old.{name}")
        new = col(f"new.{name}")
        previous = when(any_column_differs([name]), old).otherwise(
            col(f"old.previous_{name}")
        )
        columns.append(when(col("new").isNull(), old).otherwise(new).alias(name))
        columns.append(previous.alias(f"previous_{name}"))
    return join_old_and_new(dimension, require_unique(snapshot, key), key).select(
        key,
        *columns,
        when(is_changed, instant(load_time))
        .otherwise(col("old.changed_at"))
        .alias("changed_at"),
        (coalesce("old.change_count", lit(0)) + is_changed.cast("long")).alias(
            "change_count"
        ),
    )


def infer_members(
    dimension: DataFrame,
    events: DataFrame,
    keys: DimensionKeys,
    placeholder: Mapping[str, Any],
) -> DataFrame:
    """Add an inferred member for each event key missing from a Type 1 dimension.

    The placeholder has the final surrogate key, so facts need no update when master data arrives.
    """
    event_keys = events.select(keys.natural).dropna().distinct()
    defaults = {name: lit(value) for name, value in placeholder.items()}
    inferred = event_keys.join(dimension, keys.natural, "left_anti").withColumns(
        {keys.surrogate: member_key(keys.natural), **defaults}
    )
    return dimension.unionByName(inferred, allowMissingColumns=True)


def build_inferred_members(
    dimension: DataFrame, events: DataFrame, keys: DimensionKeys, load_time: datetime
) -> DataFrame:
    """Build an inferred member for each event key missing from a Type 2 dimension.

    Each is an open version valid from 1900, with null attributes. The first merge that includes
    the member populates that version in place, so its facts need no update.
    """
    start = instant(MIN_TIMESTAMP)
    event_keys = events.select(keys.natural).dropna().distinct()
    missing_keys = event_keys.join(
        known_members(dimension, keys), keys.natural, "left_anti"
    )
    metadata = {
        keys.surrogate: version_key(keys.natural, start),
        **_new_version_columns(start),
    }
    inferred = missing_keys.withColumns(metadata | {INFERRED_AT: instant(load_time)})
    empty_df = empty_table(dimension.sparkSession, dimension.schema)
    return empty_df.unionByName(inferred, allowMissingColumns=True)
