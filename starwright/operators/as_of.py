"""As-of joins that match each event to the dimension version valid at the event time.

An equi-join with a range predicate compares every event with every version of its key, which is
quadratic for a hot key with a long history. The timeline of such a key is therefore split into
cells (time buckets) of a few versions each, and the cell becomes part of the join key. Oversized
cells are split again. All bucketing is computed on the versions; events only pass through joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    transform,
    unix_micros,
    when,
)

from starwright.functions.times import is_valid_at
from starwright.operators.ordered import OrderedGroups
from starwright.operators.skew import skew_safe_join
from starwright.session import materialize

MAX_JOINED_VERSIONS_OPTION = "spark.starwright.maxJoinedVersions"
DEFAULT_MAX_JOINED_VERSIONS = 256

# An oversized cell splits into at least 16 steps, so 16 rounds narrow any span to one microsecond.
_MIN_STEPS = 16
_MAX_STEPS = 100_000
_MAX_CUTS = 16

# A cell is identified by its start time in microseconds. Every key starts with one unbounded cell.
_CELL_COLUMNS = ["_key", "_cell"]
_ALL_TIME_CELL = -(2**63)
_GRID_COLUMNS = ["_first_cut", "_last_cut", "_step"]


class VersionLookup:
    """An as-of lookup over versioned rows. Building it runs a job; it is reusable across loads.

    Args:
        versions: One row per key and start. All other columns except `end` are attached to events.
        key: The natural key column.
        start: The column with the inclusive start of the validity interval.
        end: The column with the exclusive end, null if open-ended. Intervals must not overlap.
            If omitted, each version is valid until the key's next version starts.
        most_versions: A known upper bound on versions per key. A low enough bound skips the job.
    """

    def __init__(
        self,
        versions: DataFrame,
        key: str,
        start: str = "valid_from",
        end: str | None = None,
        most_versions: int | None = None,
    ) -> None:
        value_columns = [
            name for name in versions.columns if name not in (key, start, end)
        ]
        df = versions.dropna(subset=[key, start]).select(
            col(key).alias("_key"),
            unix_micros(start).alias("_start"),
            *([unix_micros(end).alias("_end")] if end else []),
            *value_columns,
        )
        conf = versions.sparkSession.conf
        limit = int(
            conf.get(MAX_JOINED_VERSIONS_OPTION, str(DEFAULT_MAX_JOINED_VERSIONS))
        )
        may_exceed_limit = most_versions is None or most_versions > limit
        if (
            may_exceed_limit
            and df.groupBy("_key").count().where(col("count") > limit).count()
        ):
            self._versions, self._grids = _split_into_cells(
                df if end else _with_end_times(df), limit
            )
        else:
            next_start = lead("_start").over(
                Window.partitionBy("_key").orderBy("_start")
            )
            self._versions = df if end else df.withColumn("_end", next_start)
            self._grids = []

    def attach(self, events: DataFrame, key: str, time_column: str) -> DataFrame:
        """Add the value columns to each event, or nulls if no version is valid at that time."""
        event_micros = unix_micros(time_column)
        df = events.withColumns({"_key": col(key), "_cell": lit(_ALL_TIME_CELL)})
        for grid in self._grids:
            bucketed = skew_safe_join(df, grid, _CELL_COLUMNS).withColumn(
                "_cell", _cell(_grid_step_index(event_micros))
            )
            df = bucketed.drop(*_GRID_COLUMNS)
        join_keys = _CELL_COLUMNS if self._grids else "_key"
        joined = skew_safe_join(
            df, self._versions, join_keys, is_valid_at(event_micros, "_start", "_end")
        )
        return joined.drop(*_CELL_COLUMNS, "_start", "_end")


def _with_end_times(versions: DataFrame) -> DataFrame:
    ordered = OrderedGroups.of(materialize(versions, "versions"), ["_key"], ["_start"])
    return ordered.following("_end", col("_start")).rows()


def _split_into_cells(
    versions: DataFrame, limit: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return one row per version and overlapping cell, and the grids that map times to cells."""
    start = col("_start")
    inclusive_end = col("_end") - 1
    valid_versions = versions.where(is_valid_at(start, "_start", "_end"))
    cells = materialize(
        valid_versions.withColumn("_cell", lit(_ALL_TIME_CELL)), "cells"
    )
    grids = []
    for _ in range(_MAX_CUTS):
        grid = materialize(_build_oversized_cell_grid(cells, limit), "grid")
        if grid.isEmpty():
            break
        cell_ids = transform(
            sequence(_grid_step_index(start), _grid_step_index(inclusive_end)), _cell
        )
        exploded = skew_safe_join(cells, grid, _CELL_COLUMNS).withColumn(
            "_cell", explode(cell_ids)
        )
        cells = materialize(exploded.drop(*_GRID_COLUMNS), "cells")
        grids.append(grid)
    return cells, grids


def _build_oversized_cell_grid(cells: DataFrame, limit: int) -> DataFrame:
    """Build a uniform grid per oversized cell, from its earliest `_end` to its latest `_start`."""
    num_steps_sql = f"least(ceil({_MIN_STEPS} * count(*) / {limit}), {_MAX_STEPS})"
    return (
        cells.groupBy(*_CELL_COLUMNS)
        .agg(
            count("*").alias("count"),
            F.min("_end").alias("_first_cut"),
            F.max("_start").alias("_last_cut"),
            expr(f"(max(_start) - min(_end)) DIV {num_steps_sql} + 1").alias("_step"),
        )
        .where(f"count > {limit} AND _first_cut <= _last_cut")
        .drop("count")
    )


def _grid_step_index(time_micros: Column) -> Column:
    """Return a timestamp's grid step index: -1 before `_first_cut`, and the last step for null."""
    offset = least(time_micros, "_last_cut") - col("_first_cut")
    return when(offset >= 0, call_function("div", offset, col("_step"))).otherwise(-1)


def _cell(step: Column) -> Column:
    """Return a step's cell id. Rows before `_first_cut` or without a grid keep their cell."""
    return when(step >= 0, col("_first_cut") + step * col("_step")).otherwise(
        col("_cell")
    )
