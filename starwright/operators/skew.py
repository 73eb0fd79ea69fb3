"""Skewed key detection and skew-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from starwright.session import materialize


def split_skewed_keys(
    rows: DataFrame, key_cols: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into (non-skewed, skewed), where a skewed key has more than `limit` rows.

    The second item is None if no key is skewed. Skewed keys are stored as a table of hashes, so
    there can be any number of them. A hash collision only causes a non-skewed key to be treated as
    skewed.
    """
    hashed_df = rows.withColumn("_key_hash", xxhash64(*key_cols))
    skewed_keys_df = (
        hashed_df.groupBy("_key_hash").count().where(col("count") > limit).drop("count")
    )
    if not skewed_keys_df.count():
        return rows, None
    skewed_keys_df = materialize(skewed_keys_df, "heavy-keys")
    non_skewed_df, skewed_df = (
        skew_safe_join(hashed_df, skewed_keys_df, "_key_hash", how=how).drop(
            "_key_hash"
        )
        for how in ("anti", "semi")
    )
    return non_skewed_df, skewed_df


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    condition: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Join `rows`, which may be arbitrarily skewed, to `lookup_df`. Null join keys never match.

    Spark broadcasts the lookup side if it is small enough, and otherwise splits a skewed key across
    tasks. Skew join optimization requires both sides to come directly from a shuffle, which is not
    the case for a lookup just deduplicated on the join key. Null-safe equality partitions by a
    different expression, forcing a separate shuffle of the lookup side.
    """
    aliases = {
        name: f"_member_{name}" for name in ([on] if isinstance(on, str) else on)
    }
    lookup_df = lookup_df.dropna(subset=list(aliases)).withColumnsRenamed(aliases)
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    if condition is not None:
        conditions.append(condition)
    return rows.join(lookup_df, conditions, how).drop(*aliases.values())
