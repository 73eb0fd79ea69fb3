"""Build fact rows with surrogate keys from the latest records of a feed."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when

from starwright.functions.keys import UNKNOWN_KEY, coalesce_unknown_key
from starwright.functions.times import instant, local_day
from starwright.operators.as_of import VersionLookup
from starwright.operators.dimensions import known_members
from starwright.operators.skew import skew_safe_join as join_members
from starwright.plans.dimensions import most_versions
from starwright.plans.model import Dimension, Fact, DimensionLookup
from starwright.session import run_concurrently
from starwright.sources.store import Table
from starwright.sources.tables import has_values

_KeyResolver = Callable[[DataFrame, str | None], DataFrame]


def is_event(fact: Fact, after: datetime | None = None) -> Column:
    """Return a predicate for the fact's latest feed rows, optionally strictly after a timestamp."""
    predicate = has_values(fact.where)
    return predicate if after is None else predicate & (col(fact.time) > instant(after))


def with_event_columns(fact: Fact, events: DataFrame) -> DataFrame:
    """Add the fact's event ID, timestamp, date key and constant columns to its feed rows."""
    return events.withColumns(
        {
            "event_id": col(fact.feed.key[0]).cast("string"),
            "event_ts": col(fact.time),
            "date_sk": local_day(fact.time, fact.time_zone),
            **{name: lit(value) for name, value in fact.constants.items()},
        }
    )


def is_repaired(lookup: DimensionLookup) -> Column:
    """Return a predicate for fact rows loaded with the unknown key (0) and since resolved."""
    has_member = col(lookup.dimension.keys.surrogate) != UNKNOWN_KEY
    return col(lookup.unmatched).isNotNull() & has_member


class FactBuilder:
    """Builds fact rows against the dimensions as stored at construction time.

    Each dimension is read and profiled once, regardless of how many facts reference it.
    """

    def __init__(
        self,
        spark: SparkSession,
        facts: Iterable[Fact],
        get_table: Callable[[Dimension], Table],
    ) -> None:
        self._table = get_table
        unique_lookups = {
            self._mode(lookup): lookup for fact in facts for lookup in fact.lookups
        }
        resolvers = run_concurrently(spark, self._prepare, unique_lookups.values())
        self._add_key = dict(zip(unique_lookups, resolvers, strict=True))

    def build(self, fact: Fact, events: DataFrame) -> DataFrame:
        """Build one fact table row for each feed row in `events`."""
        df = with_event_columns(fact, events)
        columns = {}
        for lookup in fact.lookups:
            df = self._add_key[self._mode(lookup)](df, lookup.column)
            key = lookup.dimension.keys.surrogate
            natural_key = col(lookup.column) if lookup.column else lit(lookup.member)
            columns[lookup.unmatched] = when(
                coalesce_unknown_key(key) == UNKNOWN_KEY, natural_key.cast("string")
            )
            columns[key] = coalesce_unknown_key(key)
        return df.withColumns(columns).select(*fact.stored.columns)

    def repair(self, fact: Fact, stored_df: DataFrame) -> DataFrame:
        """Return stored rows whose unknown key (0) now resolves to a member, with updated keys."""
        key_lookup_pairs = zip(fact.dimension_keys, fact.lookups, strict=True)
        lookups = {
            key: lookup for key, lookup in key_lookup_pairs if lookup.names_member
        }
        is_unresolved = {
            key: (col(key) == UNKNOWN_KEY) & col(lookup.unmatched).isNotNull()
            for key, lookup in lookups.items()
        }
        df = stored_df.where(reduce(or_, is_unresolved.values(), lit(False)))
        df = df.withColumn("_keys_before", array(*lookups))
        for key, lookup in lookups.items():
            key_field = lookup.dimension.table.schema[lookup.dimension.keys.natural]
            natural_key = when(
                is_unresolved[key], col(lookup.unmatched).try_cast(key_field.dataType)
            )
            lookup_input_df = df.withColumn("_wanted", natural_key).withColumnRenamed(
                key, "_stored"
            )
            resolved_key = when(col("_wanted").isNotNull(), col(key))
            df = self._add_key[self._mode(lookup)](lookup_input_df, "_wanted")
            df = df.withColumn(key, coalesce(resolved_key, "_stored")).drop(
                "_wanted", "_stored"
            )
        return df.where(array(*lookups) != col("_keys_before")).drop("_keys_before")

    @staticmethod
    def _mode(lookup: DimensionLookup) -> tuple:
        return (
            lookup.dimension.name,
            bool(lookup.column),
            lookup.member,
            lookup.current_only,
        )

    def _prepare(self, lookup: DimensionLookup) -> _KeyResolver:
        keys = lookup.dimension.keys
        if not lookup.column:
            key = lit(self._fixed_key(lookup)).cast("long")
            return lambda df, column: df.withColumn(keys.surrogate, key)
        table = self._table(lookup.dimension)
        members_df = known_members(table.read_for_lookup(), keys)
        if not lookup.dimension.tracked:
            return lambda df, column: join_members(
                df,
                members_df.select(col(keys.natural).alias(column), keys.surrogate),
                column,
            )
        if lookup.current_only:
            members_df = members_df.where("is_current")
        version_lookup = VersionLookup(
            members_df.select(*keys, "valid_from", "valid_to"),
            keys.natural,
            end="valid_to",
            most_versions=most_versions(table),
        )
        return lambda df, column: version_lookup.attach(df, column, "event_ts")

    def _fixed_key(self, lookup: DimensionLookup) -> int:
        """Fetch the constant surrogate key, as a join without a join key would be a nested loop."""
        if lookup.member is None:
            return UNKNOWN_KEY
        keys = lookup.dimension.keys
        member_df = (
            self._table(lookup.dimension)
            .read()
            .where(col(keys.natural) == lookup.member)
        )
        return member_df.agg(coalesce_unknown_key(F.max(keys.surrogate))).first()[0]
