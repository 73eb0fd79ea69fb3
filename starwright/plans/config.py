"""Parse a star schema definition from a TOML file.

The `feeds`, `dimensions` and `facts` sections each contain one TOML table per name. Their entries
map to the attributes of the classes in `starwright.plans.model`. Other tables are referenced by
name, and `columns` is Spark DDL. See `starwright/orders/order_star.toml` for a complete example.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from datetime import timedelta
from pathlib import Path
from typing import Any

from starwright.operators.dimensions import DimensionKeys
from starwright.plans.model import (
    Calendar,
    DeletionMarkers,
    Dimension,
    Fact,
    AttributeJoin,
    DimensionLookup,
    StarSchema,
    fact_table,
)
from starwright.sources.tables import SchemaError, TableSpec


def read_star_config(path: str | Path) -> StarSchema:
    """Read a star schema definition from a TOML file."""
    return star_from_config(tomllib.loads(Path(path).read_text(encoding="utf-8")))


def star_from_config(config: Mapping[str, Any]) -> StarSchema:
    """Build a star schema from nested dicts. Raise `SchemaError` on unknown or missing entries."""
    try:
        return _star(**config)
    except KeyError as exc:
        raise SchemaError(f"The configuration does not declare {exc}") from exc
    except TypeError as exc:
        raise SchemaError(f"The configuration has a wrong entry: {exc}") from exc


def _star(
    feeds: dict, dimensions: dict, facts: dict, calendar: dict | None = None
) -> StarSchema:
    specs = {name: _parse_feed(name, **entry) for name, entry in feeds.items()}
    dimensions_by_name = {
        name: _parse_dimension(name, specs, **entry)
        for name, entry in dimensions.items()
    }
    return StarSchema(
        tuple(dimensions_by_name.values()),
        tuple(
            _parse_fact(name, specs, dimensions_by_name, **entry)
            for name, entry in facts.items()
        ),
        _parse_calendar(specs, **calendar) if calendar else None,
    )


def _parse_feed(name: str, columns: str, key: list[str]) -> TableSpec:
    return TableSpec(name, columns, tuple(key))


def _parse_dimension(
    name: str,
    specs: Mapping[str, TableSpec],
    columns: str,
    natural_key: str,
    surrogate_key: str,
    feed: str,
    joins: list[dict] | tuple = (),
    tracked: list[str] | tuple = (),
    deletions: dict | None = None,
    **options: Any,
) -> Dimension:
    return Dimension(
        TableSpec(name, columns, (surrogate_key,)),
        DimensionKeys(natural_key, surrogate_key),
        specs[feed],
        joins=tuple(
            AttributeJoin(**join | {"feed": specs[join["feed"]]}) for join in joins
        ),
        tracked=tuple(tracked),
        deletions=deletions
        and DeletionMarkers(**deletions | {"feed": specs[deletions["feed"]]}),
        **options,
    )


def _parse_fact(
    name: str,
    specs: Mapping[str, TableSpec],
    dimensions_by_name: Mapping[str, Dimension],
    columns: str,
    feed: str,
    lookups: list[dict] | tuple = (),
    stored_by: str = "day",
    buckets: int = 1,
    lookback_hours: float = 0,
    **options: Any,
) -> Fact:
    parsed_lookups = (
        DimensionLookup(
            **lookup | {"dimension": dimensions_by_name[lookup["dimension"]]}
        )
        for lookup in lookups
    )
    return Fact(
        fact_table(name, columns, stored_by, buckets),
        specs[feed],
        lookups=tuple(parsed_lookups),
        lookback=timedelta(hours=lookback_hours),
        **options,
    )


def _parse_calendar(
    specs: Mapping[str, TableSpec], times: dict, horizon_days: int = 30
) -> Calendar:
    sources = tuple((specs[feed], time_col) for feed, time_col in times.items())
    return Calendar(sources, timedelta(days=horizon_days))
