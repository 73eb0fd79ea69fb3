"""Operators for raw validity intervals, which may have gaps, overlaps and invalid end times."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    call_function,
    coalesce,
    col,
    explode,
    flatten,
    inline,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from starwright.functions.times import is_valid_at, instant
from starwright.operators.aggregates import union_all
from starwright.operators.ordered import OrderedGroups
from starwright.operators.skew import skew_safe_join
from starwright.session import materialize


def valid_at(
    intervals: DataFrame, timestamps: Sequence[datetime], output_col: str
) -> DataFrame:
    """Explode each interval into one row per timestamp it contains, stored in `output_col`."""
    return intervals.withColumn(
        output_col,
        explode(F.filter(array(*map(instant, timestamps)), lambda ts: is_valid_at(ts))),
    )


def flatten_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Flatten overlapping intervals into a change log for `VersionLookup`.

    The input has one row per key and `valid_from`. The output has one row per key and interval
    boundary (start or end), with the timestamp in `valid_from`. `holding_count` is the number of
    intervals active from that time, `holding_from` is the start of the most recently started one,
    and the remaining columns come from that interval; its columns are null in a gap. Empty and
    reversed intervals are never active.

    An interval takes precedence at its own start, and none applies once the last one ends. A search
    is needed only where one interval ends while others remain active.
    """
    value_cols = [
        name
        for name in intervals.columns
        if name not in (key, "valid_from", "valid_to")
    ]
    intervals = intervals.where(is_valid_at(col("valid_from")))
    boundaries = materialize(
        _build_interval_boundaries(intervals, key, value_cols), "boundaries"
    )

    change_points = boundaries.where(~col("_next_at").eqNullSafe(col("_at")))
    is_start = col("_change") > 0
    is_trivial = is_start | (col("holding_count") == 0)
    trivial_points = change_points.where(is_trivial).withColumn(
        "_interval", when(is_start, col("_interval"))
    )
    resolved_overlaps = _find_latest_covering_intervals(
        change_points.where(~is_trivial), boundaries, key
    )
    return union_all([trivial_points, resolved_overlaps]).select(
        key, col("_at").alias("valid_from"), "holding_count", "_interval.*"
    )


def _build_interval_boundaries(
    intervals: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return every start and end with its position in time order and the active interval count."""
    endpoints = array(
        struct(col("valid_from").alias("_at"), lit(1).alias("_change")),
        struct(col("valid_to").alias("_at"), lit(-1).alias("_change")),
    )
    interval = struct(col("valid_from").alias("holding_from"), *value_cols).alias(
        "_interval"
    )
    boundaries = intervals.select(key, interval, inline(endpoints)).dropna(subset="_at")
    return (
        OrderedGroups.of(boundaries, [key], ["_at", "_interval.holding_from"])
        .number("_position")
        .running_sum("holding_count", col("_change"))
        .following("_next_at", col("_at"))
        .rows()
    )


def _find_latest_covering_intervals(
    change_points: DataFrame, boundaries: DataFrame, key: str
) -> DataFrame:
    """Find the most recently started interval that covers each change point.

    A pairwise comparison would be quadratic for a member whose intervals were never closed.
    Instead, each interval is indexed by the aligned blocks of 1, 2, 4, ... positions that cover it,
    as in a segment tree, and each change point probes only the O(log n) blocks that contain it.
    """
    position = col("_position")
    is_start = col("_change") > 0
    upper_bounds = change_points.groupBy(key).agg(
        (F.max(position) + 1).alias("_horizon")
    )
    spans = (
        skew_safe_join(
            boundaries, upper_bounds, key, position < col("_horizon"), how="inner"
        )
        .groupBy(key, "_interval", "_horizon")
        .agg(
            F.min(position).alias("_first"),
            coalesce(F.max(when(~is_start, position)), "_horizon").alias("_stop"),
        )
    )
    indexed_spans = spans.withColumn(
        "_block", explode(_blocks_covering_range(col("_first"), col("_stop")))
    )
    latest_per_block = indexed_spans.groupBy(key, "_block").agg(
        F.max("_interval").alias("_winner")
    )
    probes = change_points.withColumn("_block", explode(_blocks_containing(position)))
    return (
        skew_safe_join(probes, latest_per_block, [key, "_block"], how="inner")
        .groupBy(key, "_at", "holding_count")
        .agg(F.max("_winner").alias("_interval"))
    )


def _levels(size: Column) -> Column:
    """Return the tree levels from 0 through floor(log2(size))."""
    return sequence(lit(0), length(F.bin(size)) - 1)


def _block_index(position: Column, level: Column) -> Column:
    return call_function("shiftright", position, level)


def _block(level: Column, index: Column) -> Column:
    """Encode a level and index as one block id. A 64-bit position has fewer than 64 levels."""
    return index * 64 + level


def _blocks_containing(position: Column) -> Column:
    """Return the ids of the blocks containing `position`, excluding blocks that start at 0.

    Positions are 1-based, so no interval is indexed by such a block.
    """
    return transform(
        _levels(position), lambda level: _block(level, _block_index(position, level))
    )


def _blocks_covering_range(start: Column, stop: Column) -> Column:
    """Return each level's first and last block within `[start, stop)`, which together cover it."""

    def get_outermost_blocks(level: Column) -> Column:
        low = _block_index(start - 1, level) + 1
        high = _block_index(stop, level) - 1
        return when(low <= high, array(_block(level, low), _block(level, high)))

    blocks_per_level = transform(_levels(stop - start), get_outermost_blocks)
    return array_distinct(flatten(array_compact(blocks_per_level)))
