"""Detect dimension members that have new source rows since the last load."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starwright.functions.money import total
from starwright.operators.aggregates import union_all
from starwright.plans.model import Dimension
from starwright.session import cached
from starwright.sources.feeds import Feeds
from starwright.sources.tables import INGESTED_AT, has_values, quote_identifiers


class FeedWatermark(NamedTuple):
    """The latest ingestion timestamp and total row checksum of a dimension's feeds at load time."""

    last_arrival: int | None = None
    checksum: int | None = None


@contextmanager
def members_with_news(
    dimension: Dimension, feeds: Feeds, before: FeedWatermark
) -> Iterator[tuple[DataFrame | None, FeedWatermark]]:
    """Yield the member IDs with rows ingested after the `before` watermark, and the new watermark.

    The IDs are None when any member may have changed: on the initial load, after a lookup table
    changes, or when rows are added or modified at or before the watermark. Detecting this requires
    a full scan of the feeds, but only the IDs with new rows are shuffled.
    """
    source_dfs = [_row_checksums(feeds.rows(dimension.feed), dimension.feed.key[0])]
    for join in dimension.joins:
        key_col = join.feed_key if dimension.is_per_member(join) else None
        source_dfs.append(
            _row_checksums(feeds.rows(join.feed).where(has_values(join.where)), key_col)
        )
    if markers := dimension.deletions:
        deletions_df = feeds.rows(markers.feed).where(has_values(markers.where))
        source_dfs.append(_row_checksums(deletions_df, markers.column))

    checksums_df = union_all(source_dfs)
    if before.checksum is None:
        yield None, FeedWatermark(
            *checksums_df.agg(F.max("arrival"), total("checksum")).first()
        )
        return
    changed_id = when(col("arrival") > lit(before.last_arrival), col("member"))
    grouped_df = checksums_df.groupBy(changed_id.alias("member")).agg(
        F.max("arrival").alias("arrival"), F.sum("checksum").alias("checksum")
    )
    with cached(grouped_df):
        prior_sum_expr = total(when(col("member").isNull(), col("checksum")))
        prior_sum, *watermark = grouped_df.agg(
            prior_sum_expr, F.max("arrival"), total("checksum")
        ).first()
        checksum_matches = prior_sum == before.checksum
        yield (
            grouped_df.select("member").dropna() if checksum_matches else None
        ), FeedWatermark(*watermark)


def _row_checksums(df: DataFrame, key_col: str | None) -> DataFrame:
    quoted_cols = quote_identifiers(df.columns)
    hash_args = ", ".join(
        [*quoted_cols, *(f"{column} IS NULL" for column in quoted_cols)]
    )
    arrival_expr = (
        f"unix_micros({INGESTED_AT})"
        if key_col and INGESTED_AT in df.columns
        else "bigint(NULL)"
    )
    return df.selectExpr(
        f"`{key_col}` AS member" if key_col else "NULL AS member",
        f"{arrival_expr} AS arrival",
        f"hash({hash_args}) AS checksum",
    )
