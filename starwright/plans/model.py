"""Star schema definitions: dimensions, facts, their source feeds and their relationships."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import cached_property
from typing import Any

from starwright.operators.dimensions import (
    SCD2_METADATA_COLUMNS,
    ENDED_BY_DELETION,
    FILLED_AT,
    INFERRED_AT,
    VALIDITY_COLUMNS,
    DimensionKeys,
    partition_by_end_month,
)
from starwright.sources.tables import INGESTED_AT, SchemaError, TableSpec

EVENT_COLUMNS = ("event_id", "event_ts", "date_sk")


def fact_table(
    name: str, columns: str, period: str = "day", buckets: int = 1
) -> TableSpec:
    """Define a fact table with `EVENT_COLUMNS` plus `columns`, partitioned by event period."""
    ddl = f"event_id string not null, event_ts timestamp, date_sk date, {columns}"
    daily_spec = TableSpec(name, ddl, ("event_id",), day="date_sk", buckets=buckets)
    if period == "day":
        return daily_spec
    return replace(daily_spec, day="period_start", day_of="event_ts", period=period)


@dataclass(frozen=True)
class AttributeJoin:
    """A join that adds attributes from a lookup feed's latest row or a history's last interval.

    Attributes:
        feed: The feed to join. It is a history feed if `valid_from` is part of its key.
        on: The left-side join key, supplied by the master feed or an earlier join.
        take: Maps output column names to feed columns. Values are null if no row matches.
        where: Equality filters on the feed's other key columns, such as the name of a code set.
    """

    feed: TableSpec
    on: str
    take: Mapping[str, str]
    where: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_history(self) -> bool:
        """Whether the feed contains validity intervals."""
        return "valid_from" in self.feed.key

    @property
    def feed_key(self) -> str:
        """The feed-side join key, which is matched against `on`."""
        join_keys = [
            name for name in self.feed.key if name not in (*self.where, "valid_from")
        ]
        if len(join_keys) != 1:
            raise SchemaError(
                f"A join to {self.feed.name} must leave one key column free: {join_keys}"
            )
        return join_keys[0]


@dataclass(frozen=True)
class DeletionMarkers:
    """Source tombstones that delete dimension members. A later master row restores the member.

    Attributes:
        feed: The feed containing the deletion markers.
        column: The feed column that holds the member's natural key.
        where: Equality filters that select the markers for this dimension.
    """

    feed: TableSpec
    column: str
    where: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Dimension:
    """A dimension table and its master feed.

    Attributes:
        table: The target table. Its attributes are populated by name from the feed and the joins.
        keys: The natural key, populated from the feed's key, and the surrogate key.
        feed: The master feed, deduplicated to the latest row per key.
        rename: Maps attribute names to feed column names where the two differ.
        joins: Joins that supply additional attributes, applied in order.
        tracked: SCD Type 2 attributes, whose changes create a new version. If empty, members are
            overwritten in place (Type 1), and validity columns are reset on every load.
        unknown: Attribute values for the unknown member. Its other attributes are null.
        backdate_first_version: Whether a member's first version starts in 1900, so that it covers
            all earlier events, rather than at the time the member is first loaded.
        deletions: Deletion markers that close a member's open version. Adds `ended_by_deletion`.
        infers_members: Whether to insert a placeholder version when an event references a missing
            member. Adds the load timestamps `inferred_at` and `filled_at`.
    """

    table: TableSpec
    keys: DimensionKeys
    feed: TableSpec
    rename: Mapping[str, str] = field(default_factory=dict)
    joins: tuple[AttributeJoin, ...] = ()
    tracked: tuple[str, ...] = ()
    unknown: Mapping[str, Any] = field(default_factory=dict)
    backdate_first_version: bool = True
    deletions: DeletionMarkers | None = None
    infers_members: bool = False

    @property
    def name(self) -> str:
        """The name of the stored table."""
        return self.table.name

    @cached_property
    def stored(self) -> TableSpec:
        """The physical table spec, with the metadata columns and partitioning that loads need."""
        if not self.tracked:
            return self.table
        ddl_parts = [self.table.ddl]
        if self.deletions:
            ddl_parts.append(f"{ENDED_BY_DELETION} boolean")
        if self.infers_members:
            ddl_parts.append(f"{INFERRED_AT} timestamp, {FILLED_AT} timestamp")
        spec = replace(
            self.table,
            ddl=", ".join(ddl_parts),
            key=(self.keys.surrogate,),
            unique=True,
        )
        return partition_by_end_month(spec)

    @property
    def attributes(self) -> list[str]:
        """The descriptive columns, excluding keys and SCD2 metadata."""
        return [
            name
            for name in self.table.columns
            if name not in (*self.keys, *SCD2_METADATA_COLUMNS)
        ]

    @property
    def master_columns(self) -> dict[str, str]:
        """The columns supplied by the master feed, mapped to their source column names."""
        joined_columns = {name for join in self.joins for name in join.take}
        required = [*self.attributes, *(join.on for join in self.joins)]
        column_map = {
            name: self.rename.get(name, name)
            for name in required
            if name not in joined_columns
        }
        return column_map | {self.keys.natural: self.feed.key[0]}

    def is_per_member(self, join: AttributeJoin) -> bool:
        """Return whether the joined feed is keyed by member, unlike a shared lookup table."""
        return join.on == self.keys.natural and join.feed_key == join.feed.key[0]

    def validate(self) -> None:
        """Raise if the definition is inconsistent or references a missing column."""
        _require_single_key(self.feed)
        if (self.deletions or self.infers_members) and not self.tracked:
            raise SchemaError(
                f"{self.name} needs versions to follow deletions or infer members"
            )
        if self.deletions:
            self.deletions.feed.require(
                [self.deletions.column, *self.deletions.where, INGESTED_AT]
            )
        self.table.require([*self.keys, *self.tracked, *self.unknown])
        if self.tracked or set(VALIDITY_COLUMNS) & set(self.table.columns):
            self.table.require(VALIDITY_COLUMNS)
        self.feed.require([*self.master_columns.values(), *self.rename.values()])
        available_columns = set(self.master_columns)
        for join in self.joins:
            join.feed.require([join.feed_key, *join.take.values(), *join.where])
            if join.on not in available_columns:
                raise SchemaError(
                    f"{self.name} joins on {join.on} before anything supplies it"
                )
            available_columns.update(join.take)


@dataclass(frozen=True)
class DimensionLookup:
    """A fact's surrogate key lookup against one dimension. Unmatched rows get key 0.

    Attributes:
        dimension: The dimension to look up. If versioned, the version valid at event time is used.
        column: The feed column that holds the natural key.
        member: A constant natural key for all events, used instead of `column`. If neither is set,
            the surrogate key is always 0.
        current_only: Match open versions only, so events that fall in closed versions get key 0.
    """

    dimension: Dimension
    column: str | None = None
    member: Any = None
    current_only: bool = False

    @property
    def names_member(self) -> bool:
        """Whether the lookup specifies a natural key and therefore reads the dimension."""
        return bool(self.column) or self.member is not None

    @property
    def unmatched(self) -> str:
        """The name of the fact column that stores unmatched natural keys."""
        return f"_unmatched_{self.dimension.keys.surrogate}"


@dataclass(frozen=True)
class Fact:
    """A transaction fact table and its event feed.

    Attributes:
        table: The target table, see `fact_table`. Columns not otherwise populated pass through
            from the feed by name.
        feed: The event feed, deduplicated to the latest row per key. Its key becomes `event_id`.
        time: The feed column that becomes `event_ts`.
        lookups: One lookup per dimension key.
        where: Equality filters that select this fact's events, applied after deduplication.
        constants: Columns with the same value for all events, such as a count of 1.
        time_zone: The time zone used to derive `date_sk`.
        lookback: How far before the high-water mark an incremental load starts reading.
    """

    table: TableSpec
    feed: TableSpec
    time: str
    lookups: tuple[DimensionLookup, ...] = ()
    where: Mapping[str, Any] = field(default_factory=dict)
    constants: Mapping[str, Any] = field(default_factory=dict)
    time_zone: str = "UTC"
    lookback: timedelta = timedelta(0)

    @property
    def name(self) -> str:
        """The name of the stored table."""
        return self.table.name

    @cached_property
    def stored(self) -> TableSpec:
        """The physical table spec, which retains unmatched natural keys for later repair."""
        unmatched_ddl = [
            f"{lookup.unmatched} string"
            for lookup in self.lookups
            if lookup.names_member
        ]
        return replace(self.table, ddl=", ".join([self.table.ddl, *unmatched_ddl]))

    @property
    def dimension_keys(self) -> list[str]:
        """The surrogate key columns."""
        return [lookup.dimension.keys.surrogate for lookup in self.lookups]

    @property
    def dimensions_read(self) -> list[Dimension]:
        """The dimensions that must be loaded before the fact."""
        return [lookup.dimension for lookup in self.lookups if lookup.names_member]

    @property
    def feed_columns(self) -> list[str]:
        """The feed columns that the load needs in addition to the feed's key."""
        derived_columns = {*EVENT_COLUMNS, *self.dimension_keys, *self.constants}
        passthrough_columns = [
            name for name in self.table.columns if name not in derived_columns
        ]
        natural_keys = [lookup.column for lookup in self.lookups if lookup.column]
        return list(
            dict.fromkeys([self.time, *self.where, *natural_keys, *passthrough_columns])
        )

    def validate(self) -> None:
        """Raise if the definition is inconsistent or references a missing column."""
        _require_single_key(self.feed)
        self.table.require([*EVENT_COLUMNS, *self.dimension_keys, *self.constants])
        self.feed.require(self.feed_columns)
        if len(set(self.dimension_keys)) != len(self.dimension_keys):
            raise SchemaError(
                f"{self.name} fills a key column twice: {self.dimension_keys}"
            )
        for lookup in self.lookups:
            if lookup.member is not None and (
                lookup.column or lookup.dimension.tracked
            ):
                raise SchemaError(
                    f"{self.name} can fix a member of {lookup.dimension.name} only if it names no "
                    "column and the dimension keeps no versions"
                )


@dataclass(frozen=True)
class Calendar:
    """The date dimension: one row per day from the earliest feed timestamp to the horizon.

    Attributes:
        times: The (feed, timestamp column) pairs that determine the start date.
        horizon: How far the calendar extends past the load date.
    """

    times: tuple[tuple[TableSpec, str], ...]
    horizon: timedelta = timedelta(days=30)

    table = stored = TableSpec(
        "dim_date",
        "date_sk date not null, year bigint, quarter bigint, month bigint, day bigint, "
        "weekday bigint",
        key=("date_sk",),
    )

    def validate(self) -> None:
        """Raise if a feed is missing its timestamp column."""
        for feed, time_column in self.times:
            feed.require([time_column])


@dataclass(frozen=True)
class StarSchema:
    """A set of facts and their shared dimensions."""

    dimensions: tuple[Dimension, ...] = ()
    facts: tuple[Fact, ...] = ()
    calendar: Calendar | None = None

    @property
    def parts(self) -> list[Calendar | Dimension | Fact]:
        """All table models: the calendar (if any), the dimensions and the facts."""
        return [
            *([self.calendar] if self.calendar else []),
            *self.dimensions,
            *self.facts,
        ]

    def dimensions_of(self, fact: Fact) -> list[Dimension]:
        """Return the dimensions that the fact references by surrogate key."""
        return [
            dim for dim in self.dimensions if dim.keys.surrogate in fact.dimension_keys
        ]

    def around(self, *facts: Fact) -> StarSchema:
        """Return the subset of the schema needed to load the given facts."""
        required = [dimension for fact in facts for dimension in fact.dimensions_read]
        dimensions = tuple(
            dimension for dimension in self.dimensions if dimension in required
        )
        return replace(self, dimensions=dimensions, facts=facts, calendar=None)

    def with_dimensions(self, *overrides: Dimension) -> StarSchema:
        """Return a copy of the schema in which `overrides` replace dimensions of the same name."""
        dims_by_name = {dim.name: dim for dim in (*self.dimensions, *overrides)}

        def rebind_lookups(fact: Fact) -> Fact:
            lookups = (
                replace(lookup, dimension=dims_by_name[lookup.dimension.name])
                for lookup in fact.lookups
            )
            return replace(fact, lookups=tuple(lookups))

        facts = tuple(map(rebind_lookups, self.facts))
        return replace(self, dimensions=tuple(dims_by_name.values()), facts=facts)

    def validate(self) -> None:
        """Raise if the definition is inconsistent. No table is read or written."""
        table_names = [model.table.name for model in self.parts]
        if len(set(table_names)) != len(table_names):
            raise SchemaError(f"Table names must differ: {table_names}")
        for model in self.parts:
            model.validate()
        for fact in self.facts:
            missing = [
                dim.name for dim in fact.dimensions_read if dim not in self.dimensions
            ]
            if missing:
                raise SchemaError(
                    f"{fact.name} looks up {missing}, which the star does not load"
                )


def group_facts_by_feed(facts: Iterable[Fact]) -> list[list[Fact]]:
    """Group facts by feed and timestamp column so that each group can share one scan."""
    groups: dict[tuple[TableSpec, str], list[Fact]] = {}
    for fact in facts:
        groups.setdefault((fact.feed, fact.time), []).append(fact)
    return list(groups.values())


def _require_single_key(feed: TableSpec) -> None:
    if len(feed.key) != 1:
        raise SchemaError(f"{feed.name} must have a key of one column")
    feed.require(feed.key)
