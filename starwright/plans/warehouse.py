"""Jobs that create, refresh and query the tables of a star schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import partial, reduce
from operator import call, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starwright.functions.keys import UNKNOWN_KEY
from starwright.functions.times import calendar_parts
from starwright.operators.aggregates import star_query, union_all
from starwright.operators.dimensions import build_inferred_members, unknown_member
from starwright.operators.id_ranges import id_ranges
from starwright.operators.incremental import (
    get_incremental_cutoff,
    update_in_place,
    upsert,
)
from starwright.plans.dimensions import last_load_time, load_dimension, rebuild_calendar
from starwright.plans.facts import FactBuilder, is_event, with_event_columns
from starwright.plans.model import (
    Calendar,
    Dimension,
    Fact,
    StarSchema,
    group_facts_by_feed,
)
from starwright.session import cached, run_concurrently
from starwright.sources.catalog import define_view
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import Store, Table
from starwright.sources.tables import publish_view


class Warehouse:
    """A star schema backed by a table store. All state lives in the tables.

    Each table is updated in one atomic write, and loads are idempotent. To recover from an
    interrupted refresh, rerun it with the same load time.
    """

    def __init__(self, store: Store, star: StarSchema) -> None:
        star.validate()
        self.spark = store.spark
        self.store = store
        self.star = star

    def table(self, model: Calendar | Dimension | Fact) -> Table:
        """Return the stored table for a calendar, dimension or fact."""
        return self.store.table(model.stored)

    def read(self, model: Calendar | Dimension | Fact) -> DataFrame:
        """Read the stored rows of a calendar, dimension or fact."""
        return self.table(model).read().select(_view_columns(model))

    def initialize(self) -> None:
        """Create any missing tables and unknown members without modifying existing data."""
        run_concurrently(self.spark, self._initialize, self.star.parts)

    def refresh(
        self, feeds: Feeds, load_time: datetime, rebuild_facts: bool = False
    ) -> None:
        """Load the calendar and all dimensions concurrently, then load all facts.

        Finding new events does not depend on the dimensions, so it runs while they load.
        """
        self.initialize()
        with ExitStack() as caches:
            load_dims = partial(self.load_dimensions, feeds, load_time)
            find_events = partial(self._find_events, feeds, rebuild_facts, caches)
            _, events = run_concurrently(self.spark, call, [load_dims, find_events])
            self._store_events(events, load_time, rebuild_facts)

    def refresh_through(self, feeds: Feeds, loads: Iterable[Load]) -> Warehouse:
        """Run the loads in order, each on the rows ingested before its cutoff."""
        for load in loads:
            self.refresh(feeds.seen_by(load), load.at)
        return self

    def load_dimensions(self, feeds: Feeds, load_time: datetime) -> None:
        """Rebuild the calendar and merge each dimension's snapshot into its table.

        The snapshots stay available to the session as views named `<dimension>_snapshot`.
        """

        def load_table(model: Calendar | Dimension) -> None:
            table = self.table(model)
            if isinstance(model, Calendar):
                table.replace(rebuild_calendar(model, table.read(), feeds, load_time))
            else:
                load_dimension(model, table, feeds, load_time)

        models = [model for model in self.star.parts if not isinstance(model, Fact)]
        run_concurrently(self.spark, load_table, models)

    def load_facts(
        self, feeds: Feeds, load_time: datetime, rebuild: bool = False
    ) -> None:
        """Upsert the events after each fact's high-water mark, or all events on its first load.

        With `rebuild`, fully reload each fact, resolving keys against stored dimension versions.
        """
        with ExitStack() as caches:
            self._store_events(
                self._find_events(feeds, rebuild, caches), load_time, rebuild
            )

    def repair_unknown_keys(self) -> None:
        """Retry the lookup for each unknown key (0) using the event time and original natural key.

        Other values are unchanged, and only date partitions with a repaired row are rewritten.
        """
        builder = FactBuilder(self.spark, self.star.facts, self.table)

        def repair_fact(fact: Fact) -> None:
            table = self.table(fact)
            update_in_place(table, builder.repair(fact, table.read()))

        run_concurrently(self.spark, repair_fact, self.star.facts)

    def query(
        self,
        fact: Fact,
        group_by: Sequence[str],
        measures: Mapping[str, Column],
        subtotals: bool = False,
    ) -> DataFrame:
        """Sum a fact's measures, grouped by fact columns, date parts or dimension attributes.

        Qualify an ambiguous attribute with its dimension, as in `dim_customer.status_code`.
        """
        qualifiers = {
            name: qualifier
            for qualifier, _, name in (column.rpartition(".") for column in group_by)
        }
        dimension_dfs = {}
        for dimension in self.star.dimensions_of(fact):
            excluded = [
                name
                for name, qualifier in qualifiers.items()
                if qualifier not in ("", dimension.name)
            ]
            dimension_dfs[dimension.keys.surrogate] = self.read(dimension).drop(
                *excluded
            )
        fact_df = self.read(fact).select("*", *calendar_parts("date_sk"))
        return star_query(fact_df, dimension_dfs, list(qualifiers), measures, subtotals)

    def publish_views(self, namespace: str | None = None) -> None:
        """Expose each table as a Spark SQL view of the same name that reflects later writes.

        Views are stored in the given catalog namespace, or are session-scoped if there is none.
        """
        for model in self.star.parts:
            columns = ", ".join(f"`{name}`" for name in _view_columns(model))
            query = f"SELECT {columns} FROM ({self.table(model).live_query()})"
            if namespace:
                define_view(self.spark, namespace, model.table.name, query)
            else:
                publish_view(self.spark.sql(query), model.table.name)

    def _initialize(self, model: Calendar | Dimension | Fact) -> None:
        table = self.table(model)
        if isinstance(model, Dimension) and not last_load_time(table):
            existing_df = table.read()
            if existing_df.where(col(model.keys.surrogate) == UNKNOWN_KEY).isEmpty():
                table.append(unknown_member(existing_df, model.keys, model.unknown))

    def _find_events(
        self, feeds: Feeds, rebuild: bool, caches: ExitStack
    ) -> dict[str, DataFrame]:
        find_events = partial(
            self._new_events, feeds=feeds, rebuild=rebuild, caches=caches
        )
        event_groups = run_concurrently(
            self.spark, find_events, group_facts_by_feed(self.star.facts)
        )
        return {name: df for group in event_groups for name, df in group.items()}

    def _store_events(
        self, events: Mapping[str, DataFrame], load_time: datetime, rebuild: bool
    ) -> None:
        inferring_dims = [dim for dim in self.star.dimensions if dim.infers_members]
        infer_members = partial(self._infer_members, events=events, load_time=load_time)
        run_concurrently(self.spark, infer_members, inferring_dims)
        builder = FactBuilder(self.spark, self.star.facts, self.table)

        def load_fact(fact: Fact) -> None:
            table = self.table(fact)
            fact_df = builder.build(fact, events[fact.name])
            if rebuild:
                table.replace(fact_df)
            elif fact.table.key[0] in fact.dimension_keys:
                upsert(table, fact_df)
            else:
                upsert(table, fact_df, ids=with_event_columns(fact, events[fact.name]))

        run_concurrently(self.spark, load_fact, self.star.facts)

    def _new_events(
        self, facts: Sequence[Fact], feeds: Feeds, rebuild: bool, caches: ExitStack
    ) -> dict[str, DataFrame]:
        """Return the events to load for each fact, using one scan of their shared feed.

        Eagerly caches rows that will be reused and computes the ID ranges of the partitions that
        an upsert searches.
        """
        cutoffs = {
            fact.name: (
                None
                if rebuild
                else get_incremental_cutoff(self.table(fact), fact.lookback)
            )
            for fact in facts
        }
        columns = [name for fact in facts for name in fact.feed_columns]
        min_cutoff = None if None in cutoffs.values() else min(cutoffs.values())
        latest_df = feeds.latest_after(
            facts[0].feed, facts[0].time, min_cutoff, columns
        )
        predicates = {fact.name: is_event(fact, cutoffs[fact.name]) for fact in facts}
        events_df = latest_df.where(reduce(or_, predicates.values()))
        infers_members = any(dim.infers_members for dim in facts[0].dimensions_read)
        if len(facts) > 1 or infers_members or min_cutoff is not None:
            caches.enter_context(cached(events_df)).count()
        if not rebuild:
            for fact in facts:
                id_ranges(self.table(fact))
        return {
            name: events_df.where(predicate) for name, predicate in predicates.items()
        }

    def _infer_members(
        self, dimension: Dimension, events: Mapping[str, DataFrame], load_time: datetime
    ) -> None:
        key_dfs = [
            events[fact.name].select(lookup.column).toDF(dimension.keys.natural)
            for fact in self.star.facts
            for lookup in fact.lookups
            if lookup.column and lookup.dimension == dimension
        ]
        if key_dfs:
            existing_df = (
                self.table(dimension).read_for_lookup().select(_view_columns(dimension))
            )
            inferred_df = build_inferred_members(
                existing_df, union_all(key_dfs), dimension.keys, load_time
            )
            self.table(dimension).append(inferred_df)


def _view_columns(model: Calendar | Dimension | Fact) -> list[str]:
    return (model.table if isinstance(model, Fact) else model.stored).columns
