"""Streaming fact loads for any star schema, using the same definitions as the batch load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from starwright.operators.changes import (
    ChangeSet,
    latest_row_state_spec,
    id_lookup_state_spec,
    superseding,
)
from starwright.operators.incremental import stored_as
from starwright.plans.facts import FactBuilder, is_event, with_event_columns
from starwright.plans.model import Fact, group_facts_by_feed
from starwright.plans.warehouse import Warehouse
from starwright.session import run_concurrently
from starwright.sources.store import WriterStep
from starwright.sources.tables import TableSpec
from starwright.streaming.job import StreamJob


class FactStream(StreamJob):
    """Loads the fact tables that share a feed in arrival order, so late data is never dropped.

    A correction can move an event to another date partition or fact table, or delete it. Each
    micro-batch looks up keys in the current dimensions, so they can be refreshed mid-stream.
    """

    def __init__(self, warehouse: Warehouse, facts: Sequence[Fact]) -> None:
        super().__init__(warehouse.store, name=facts[0].name)
        self.feeds = (facts[0].feed,)
        self._warehouse = warehouse
        self._facts = facts

    def select(self, *streams: DataFrame) -> DataFrame:
        return super().select(*streams).select(*self._memory.columns)

    def apply(self, batch_df: DataFrame, step: WriterStep) -> None:
        with superseding(self.store.table(self._memory), batch_df) as changes:
            if changes.days:
                builder = FactBuilder(
                    self.store.spark, self._facts, self._warehouse.table
                )
                run_concurrently(
                    self.store.spark,
                    lambda fact: self._load(fact, changes, builder),
                    self._facts,
                )

    @property
    def _memory(self) -> TableSpec:
        event_time_spec = replace(self.feeds[0], day_of=self._facts[0].time)
        columns = [name for fact in self._facts for name in fact.feed_columns]
        return id_lookup_state_spec(
            latest_row_state_spec(event_time_spec, f"{self.name}_source", columns)
        )

    def _load(self, fact: Fact, changes: ChangeSet, builder: FactBuilder) -> None:
        event_changes = changes.map(lambda df: df.where(is_event(fact)))
        table = self._warehouse.table(fact)
        with stored_as(
            table, with_event_columns(fact, event_changes.before)
        ) as superseded:
            superseded.replace_with(
                builder.build(fact, event_changes.after), changes.step
            )


def build_fact_streams(warehouse: Warehouse) -> list[FactStream]:
    """Build one stream per feed, covering every fact table in the star schema."""
    return [
        FactStream(warehouse, facts)
        for facts in group_facts_by_feed(warehouse.star.facts)
    ]
