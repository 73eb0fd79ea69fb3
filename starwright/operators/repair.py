"""Rekey stored facts to different dimension rows without reloading them."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from starwright.functions.keys import UNKNOWN_KEY, version_key
from starwright.operators.as_of import VersionLookup
from starwright.operators.dimensions import DimensionKeys, known_members
from starwright.operators.incremental import update_in_place
from starwright.operators.skew import skew_safe_join
from starwright.operators.versions import versions_from_changes
from starwright.sources.store import Table


def rekey_unknown_members(
    fact: Table,
    dimension_df: DataFrame,
    keys: DimensionKeys,
    audit_values: Mapping[str, Any] | None = None,
) -> None:
    """Retry the lookup for fact rows with the unknown key (0), using their retained natural key.

    Rows that now match a member of the Type 1 dimension get its surrogate key and the columns in
    `audit_values`. Other rows are unchanged, and only the affected day partitions are rewritten.
    """
    unresolved_df = (
        fact.read().where(col(keys.surrogate) == UNKNOWN_KEY).drop(keys.surrogate)
    )
    members_df = known_members(dimension_df, keys).select(*keys)
    resolved_df = skew_safe_join(unresolved_df, members_df, keys.natural, how="inner")
    audit_cols = {name: lit(value) for name, value in (audit_values or {}).items()}
    update_in_place(fact, resolved_df.withColumns(audit_cols))


def split_versions(
    dimension_df: DataFrame, changes_df: DataFrame, keys: DimensionKeys
) -> DataFrame:
    """Split SCD2 versions using a change log with the tracked columns plus additional ones.

    `old_from` is null in a dimension that has never been split. It is set to the start of the
    original version containing each new one. A version with the same start as a stored version
    keeps its key, and the operation is idempotent. The result excludes the unknown member.
    """
    original_start = coalesce("old_from", "valid_from").alias("old_from")
    stored_df = known_members(dimension_df, keys).select(
        keys.natural, "valid_from", "valid_to", original_start
    )
    new_versions_df = versions_from_changes([changes_df], keys.natural).drop(
        "version_no"
    )
    joined_df = VersionLookup(stored_df, keys.natural, end="valid_to").attach(
        new_versions_df, keys.natural, "valid_from"
    )
    return joined_df.withColumn(keys.surrogate, version_key(keys.natural, "valid_from"))


def rekey_to_split_versions(
    fact: Table, dimension_df: DataFrame, keys: DimensionKeys
) -> None:
    """Update the surrogate key of fact rows that fall in a version created by `split_versions`."""
    splits_df = dimension_df.where(col("valid_from") != col("old_from")).select(
        version_key(keys.natural, "old_from").alias("_old_key"),
        "valid_from",
        "valid_to",
        col(keys.surrogate).alias("_new_key"),
    )
    joined_df = VersionLookup(splits_df, "_old_key", end="valid_to").attach(
        fact.read(), keys.surrogate, "event_ts"
    )
    rekeyed_df = joined_df.dropna(subset="_new_key").withColumn(
        keys.surrogate, col("_new_key")
    )
    update_in_place(fact, rekeyed_df.drop("_new_key"))
