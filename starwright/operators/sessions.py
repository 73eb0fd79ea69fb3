"""Sessionization: group a key's consecutive events that are less than an inactivity gap apart."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from starwright.functions.times import floor_time, micros_between, to_micros, utc_day
from starwright.operators.changes import ChangeSet
from starwright.operators.incremental import collect_distinct_days
from starwright.session import cached
from starwright.sources.store import Table


def extend_sessions(
    sessions: Table,
    changes: ChangeSet,
    gap: timedelta,
    count_conditions: Mapping[str, Column],
) -> None:
    """Merge new events into stored sessions by `event_ts`, however late they arrive.

    The table is keyed by entity and `first_ts` and partitioned by the day of `last_ts`, so a batch
    only reads sessions that end near or after its first event. `count_conditions` maps each count
    column to the condition it counts. Only partitions with changed sessions are rewritten.
    """
    if not changes.days:
        return
    spec = sessions.spec
    entity_col = sessions.spec.key[0]
    first_day = min(changes.days)
    candidate_days = [
        day for day in sessions.days() if (first_day - day).days <= gap.days + 1
    ]
    stored_df = sessions.read(candidate_days).select(*spec.columns)
    new_df = _build_partial_sessions(changes.after, entity_col, gap, count_conditions)
    partial_df = new_df.withColumn("_is_new", lit(True)).unionByName(
        stored_df.withColumn("_is_new", lit(False))
    )
    has_new = F.max("_is_new").over(Window.partitionBy(entity_col, "_session"))
    numbered_df = _assign_session_numbers(partial_df, entity_col, gap).withColumn(
        "_has_new", has_new
    )
    with cached(
        numbered_df.where("_has_new").withColumn(spec.day, utc_day("last_ts"))
    ) as affected_df:
        affected_days = collect_distinct_days(affected_df, spec.day)
        merged_df = affected_df.groupBy(entity_col, "_session").agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
        unchanged_df = sessions.read(affected_days).join(
            affected_df, list(spec.key), "left_anti"
        )
        result_df = unchanged_df.select(*spec.columns).unionByName(
            merged_df.select(*spec.columns)
        )
        sessions.replace_days(affected_days, result_df, changes.step)


def _build_partial_sessions(
    events: DataFrame,
    entity_col: str,
    gap: timedelta,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Pre-aggregate events into one row per entity and tumbling window of length `gap`.

    Events in such a window always share a session. This bounds each entity's input to the window
    function by its time range rather than its event count.
    """
    return (
        events.groupBy(entity_col, floor_time("event_ts", gap).alias("_window"))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .drop("_window")
    )


def _assign_session_numbers(
    partial_df: DataFrame, entity_col: str, gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(entity_col).orderBy("first_ts", "_is_new")
    max_previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_boundary = micros_between(max_previous_end, "first_ts") >= to_micros(gap)
    return (
        partial_df.withColumn("_follows_pause", is_session_boundary)
        .withColumn("_session", count_if("_follows_pause").over(window))
        .drop("_follows_pause")
    )
