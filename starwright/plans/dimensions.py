"""Build dimension snapshots from feeds and merge them into the stored dimension tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add

from starwright.functions.keys import UNKNOWN_KEY
from starwright.functions.times import MIN_TIMESTAMP, instant, utc_day, utc_midnight
from starwright.operators.aggregates import union_all
from starwright.operators.calendar import build_date_dimension, get_date_bounds
from starwright.operators.checks import require_unique
from starwright.operators.dimensions import (
    Scd2MergeOptions,
    known_members,
    merge_open_versions,
    open_validity_columns,
    scd1_upsert,
)
from starwright.operators.skew import skew_safe_join
from starwright.plans.arrivals import FeedWatermark, members_with_news
from starwright.plans.model import Calendar, Dimension, AttributeJoin
from starwright.sources.feeds import Feeds
from starwright.sources.store import Table
from starwright.sources.tables import INGESTED_AT, has_values, publish_view


def read_join_attributes(feeds: Feeds, join: AttributeJoin) -> DataFrame:
    """Read a join's lookup table: one row per `join.on` value, with the `join.take` columns."""
    read_feed = feeds.last_interval if join.is_history else feeds.latest
    df = read_feed(join.feed, *join.take.values(), *join.where).where(
        has_values(join.where)
    )
    column_mapping = {join.on: join.feed_key, **join.take}
    renamed_df = df.select(
        *(col(source).alias(name) for name, source in column_mapping.items())
    )
    return renamed_df if INGESTED_AT in join.feed.columns else renamed_df.distinct()


def enrich(rows: DataFrame, feeds: Feeds, *joins: AttributeJoin) -> DataFrame:
    """Add each join's columns without dropping or duplicating rows. Join keys may be skewed."""
    for join in joins:
        rows = skew_safe_join(rows, read_join_attributes(feeds, join), join.on)
    return rows


def take_snapshot(
    dimension: Dimension, feeds: Feeds, ids: DataFrame | None = None
) -> DataFrame:
    """Return each member's natural key and current attributes, optionally filtered to `ids`."""
    column_mapping = dimension.master_columns
    filtered_feeds = feeds.among(ids)
    df = filtered_feeds.latest(dimension.feed, *column_mapping.values()).select(
        *(col(source).alias(name) for name, source in column_mapping.items())
    )
    for join in dimension.joins:
        if dimension.is_per_member(join):
            # Both sides are unique on the join key and already partitioned by it.
            df = df.join(read_join_attributes(filtered_feeds, join), join.on, "left")
        else:
            df = enrich(df, feeds, join)
    target_schema = dimension.table.schema
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {target_schema[name].dataType.simpleString()}) AS `{name}`"
            for name in (dimension.keys.natural, *dimension.attributes)
        )
    )


def last_load_time(table: Table) -> datetime | None:
    """Return the load time of the last `load_dimension` write, or None if there was none."""
    iso_timestamp = table.revision().notes.get("load_time")
    return iso_timestamp and datetime.fromisoformat(iso_timestamp)


def most_versions(table: Table) -> int | None:
    """Return an upper bound on versions per member, valid if only `load_dimension` added them."""
    revision = table.revision()
    has_only_unknown_member = revision.number <= 1
    return revision.notes.get("most_versions", 1 if has_only_unknown_member else None)


def load_dimension(
    dimension: Dimension, table: Table, feeds: Feeds, load_time: datetime
) -> None:
    """Merge the current feed snapshot into the table and publish the `<dimension>_snapshot` view.

    Does nothing if a later load has already been applied. A key hash collision fails the job.
    """
    if load_time < (last_load_time(table) or load_time):
        return
    metadata = {"load_time": load_time.isoformat()}
    if not dimension.tracked:
        snapshot_df = _publish_snapshot_view(dimension, feeds)
        validity_cols = (
            open_validity_columns(instant(load_time))
            if "valid_from" in table.spec.columns
            else {}
        )
        merged_df = scd1_upsert(
            table.read(), snapshot_df.withColumns(validity_cols), dimension.keys
        )
        table.replace(
            require_unique(merged_df, dimension.keys.surrogate), notes=metadata
        )
        return
    previous_watermark = FeedWatermark(*table.revision().notes.get("seen", ()))
    with members_with_news(dimension, feeds, previous_watermark) as (ids, watermark):
        # The snapshot's files are listed only now, so it includes every row the watermark covers.
        snapshot_df = _publish_snapshot_view(dimension, feeds)
        if ids is not None:
            snapshot_df = take_snapshot(dimension, feeds, ids)
        deleted_df = (
            _find_deleted_members(dimension, feeds, ids)
            if dimension.deletions
            else None
        )
        versions_df = _merge_open_versions(
            dimension, table, snapshot_df, deleted_df, ids, load_time
        )
        max_versions = most_versions(table)
        metadata |= {
            "seen": list(watermark),
            "most_versions": max_versions and max_versions + 1,
        }
        table.replace_folders(table.folders([None]), versions_df, notes=metadata)


def _publish_snapshot_view(dimension: Dimension, feeds: Feeds) -> DataFrame:
    snapshot_df = take_snapshot(dimension, feeds)
    publish_view(snapshot_df, f"{dimension.name}_snapshot")
    return snapshot_df


def _merge_open_versions(
    dimension: Dimension,
    table: Table,
    snapshot_df: DataFrame,
    deleted: DataFrame | None,
    ids: DataFrame | None,
    load_time: datetime,
) -> DataFrame:
    """Apply an SCD2 merge to the open versions. If `ids` is given, other members are unchanged."""
    keys = dimension.keys
    stored_df = table.read([None]).drop(table.spec.day)
    unchanged_dfs = [stored_df.where(col(keys.surrogate) == UNKNOWN_KEY)]
    open_df, closed_df = known_members(stored_df, keys), table.read(
        table.days() - {None}
    )
    if ids is not None:
        ids = ids.toDF(keys.natural)
        unchanged_dfs.append(open_df.join(ids, keys.natural, "left_anti"))
        open_df, closed_df = (
            df.join(ids, keys.natural, "left_semi") for df in (open_df, closed_df)
        )
    initial_valid_from = (
        MIN_TIMESTAMP if dimension.backdate_first_version else load_time
    )
    options = Scd2MergeOptions(keys, dimension.tracked, load_time, initial_valid_from)
    return union_all(
        [
            *unchanged_dfs,
            merge_open_versions(open_df, closed_df, snapshot_df, options, deleted),
        ]
    )


def _find_deleted_members(
    dimension: Dimension, feeds: Feeds, ids: DataFrame | None
) -> DataFrame:
    """Return members with a deletion marker ingested at or after their latest master record."""
    natural_key = dimension.keys.natural
    markers = dimension.deletions
    deletions_df = feeds.rows(markers.feed).where(has_values(markers.where))
    master_df = feeds.among(ids).rows(dimension.feed)
    arrivals_df = union_all(
        [
            deletions_df.select(markers.column, INGESTED_AT).toDF(
                natural_key, "marked_at"
            ),
            master_df.select(dimension.feed.key[0], INGESTED_AT).toDF(
                natural_key, "listed_at"
            ),
        ]
    )
    is_deleted = F.max("marked_at") >= F.max("listed_at")
    return (
        arrivals_df.groupBy(natural_key)
        .agg(is_deleted.alias("is_deleted"))
        .where("is_deleted")
    )


def rebuild_calendar(
    calendar: Calendar, stored_df: DataFrame, feeds: Feeds, load_time: datetime
) -> DataFrame:
    """Rebuild the date dimension for a load.

    The feeds are filtered to timestamps on or before the first stored day, so file statistics skip
    nearly all rows. A full scan only happens if none match, for example after a corrected reload.
    """
    times_df = union_all(
        feeds.rows(feed).select(time_col).toDF("time")
        for feed, time_col in calendar.times
    )
    stored_first_day, _ = get_date_bounds(stored_df, "date_sk")
    early_times_df = times_df.where(
        col("time") < utc_midnight(date_add(stored_first_day, 1))
    )
    first_day, _ = get_date_bounds(early_times_df, utc_day("time"))
    first_day_df = feeds.spark.range(1).select(utc_midnight(first_day))
    last_day = load_time.astimezone(UTC).date() + calendar.horizon
    return build_date_dimension(
        [first_day_df, times_df.where(first_day.isNull())], last_day
    )
