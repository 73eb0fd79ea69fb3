"""Join two sets of events by key and time: as-of joins, range joins and one-to-one pairing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    explode,
    expr,
    lit,
    struct,
    unix_micros,
    when,
)

from starwright.functions.times import (
    floor_time,
    micros_between,
    shift_timestamp,
    to_micros,
)
from starwright.operators.ordered import OrderedGroups
from starwright.session import materialize


def join_nearest(
    events: DataFrame,
    candidates: DataFrame,
    on: Sequence[str],
    time_col: str,
    before: timedelta,
    after: timedelta = timedelta(0),
) -> DataFrame:
    """As-of join each event to the nearest candidate with the same key, within a time tolerance.

    Both sides must have the `on` and `time_col` columns; nulls in them never match. The candidate's
    other columns are added, and ties go to their smallest values, compared left to right.
    `gap_micros` is the event time minus the candidate time. The two sides are unioned and sorted
    rather than joined pairwise, so cost does not grow with the number of rows within the tolerance.
    """
    value_cols = [name for name in candidates.columns if name not in (*on, time_col)]
    candidate_structs = candidates.dropna(subset=[*on, time_col]).select(
        *on, time_col, struct(*value_cols, time_col).alias("_candidate")
    )
    unioned = materialize(
        events.unionByName(candidate_structs, allowMissingColumns=True), "timeline"
    )
    candidate = col("_candidate")
    is_event = col("_candidate").isNull()
    timeline = OrderedGroups.of(unioned, on, [time_col, is_event])

    # Candidates sort before events with the same timestamp, so the backward search finds them.
    searches = [("_earlier", before, -1), *([("_later", after, 1)] if after else [])]
    matches = []
    for name, tolerance, direction in searches:
        position = direction * unix_micros(time_col)
        positioned_candidate = when(
            ~is_event, struct(position.alias("position"), candidate)
        )
        timeline = timeline.running_min(
            name, positioned_candidate, backwards=direction > 0
        )
        distance = col(f"{name}.position") - position
        match_struct = struct(distance.alias("distance"), f"{name}._candidate")
        matches.append(when(distance <= to_micros(tolerance), match_struct))

    nearest = array_min(array(*matches))["_candidate"]
    events_with_nearest = (
        timeline.rows().where(is_event).withColumn("_nearest", nearest)
    )
    return events_with_nearest.select(
        *events.columns,
        *(f"_nearest.{name}" for name in value_cols),
        micros_between(f"_nearest.{time_col}", time_col).alias("gap_micros"),
    )


def join_within_tolerance(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join rows with equal keys and timestamps at most `tolerance` apart, adding `gap_micros`.

    The join key includes a time bucket, so a hot key is distributed across buckets and each row is
    compared only with rows in the two buckets that its tolerance window overlaps.
    """
    width = 2 * tolerance
    buckets = array(
        *(
            floor_time(shift_timestamp(time_col, offset), width)
            for offset in (-tolerance, tolerance)
        )
    )
    bucketed_right = right.withColumn(
        "_bucket", floor_time(time_col, width)
    ).withColumnRenamed(time_col, "_other")
    return (
        left.withColumn("_bucket", explode(buckets))
        .join(bucketed_right, [*on, "_bucket"])
        .withColumn("gap_micros", micros_between("_other", time_col))
        .where(F.abs("gap_micros") <= to_micros(tolerance))
        .drop("_bucket", "_other")
    )


def pair_by_rank(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_col: str,
    id_cols: tuple[str, str],
) -> DataFrame:
    """Pair the nth left row of each key with its nth right row, ranking by time and then id.

    Returns the two id columns and the join key. Unmatched rows, including those with a null in the
    key, are returned with a null for the other side's id.
    """
    left_id, right_id = id_cols
    unioned = left.select(
        *on, time_col, left_id, lit(True).alias("_is_left")
    ).unionByName(
        right.select(*on, time_col, right_id, lit(False).alias("_is_left")),
        allowMissingColumns=True,
    )
    unioned = materialize(unioned, "sides")
    has_join_key = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in on))
    ranked = OrderedGroups.of(
        unioned.where(has_join_key), [*on, "_is_left"], [time_col, *id_cols]
    ).number("_turn")
    pairs = (
        ranked.rows()
        .groupBy(*on, "_turn")
        .agg(*(F.max(name).alias(name) for name in id_cols))
    )
    return pairs.select(*id_cols, *on).unionByName(
        unioned.where(~has_join_key).select(*id_cols, *on)
    )
