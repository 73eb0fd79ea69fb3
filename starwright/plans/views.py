"""SQL for dimension snapshots over registered raw tables, for use in catalog views."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from starwright.functions.times import MAX_TIMESTAMP
from starwright.operators.latest import recency_order
from starwright.plans.model import Dimension, AttributeJoin
from starwright.sources.catalog import sql_string_literal
from starwright.sources.tables import TableSpec


def snapshot_sql(
    dimension: Dimension, namespace: str, extra_columns: Iterable[str] = ()
) -> str:
    """Build the SQL equivalent of `take_snapshot` over a namespace, with extra master columns.

    For a versioned dimension, `valid_from` is the time at which the query runs.
    """
    feed = dimension.feed
    column_map = dimension.master_columns | {name: name for name in extra_columns}
    order_by = _quote_identifiers(recency_order(feed, list(column_map.values())))
    sources = [
        _greatest_per_key_sql(namespace, feed, feed.key, order_by, column_map, {})
    ]
    for join in dimension.joins:
        sources.append(f"LEFT JOIN {_joined(namespace, join)} USING (`{join.on}`)")
    columns = _quote_identifiers(
        dict.fromkeys([dimension.keys.natural, *dimension.attributes, *extra_columns])
    )
    if dimension.tracked:
        columns.append("current_timestamp() AS valid_from")
    return f"SELECT {', '.join(columns)} FROM {' '.join(sources)}"


def _joined(namespace: str, join: AttributeJoin) -> str:
    order_by = _quote_identifiers(recency_order(join.feed, list(join.take.values())))
    if join.is_history:
        order_by = [
            f"coalesce(valid_to, TIMESTAMP {sql_string_literal(MAX_TIMESTAMP)})",
            "valid_from",
            *order_by,
        ]
    column_map = {join.on: join.feed_key, **join.take}
    return _greatest_per_key_sql(
        namespace, join.feed, [join.feed_key], order_by, column_map, join.where
    )


def _greatest_per_key_sql(
    namespace: str,
    feed: TableSpec,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    column_map: Mapping[str, str],
    filters: Mapping[str, object],
) -> str:
    columns = (f"`{source}` AS `{alias}`" for alias, source in column_map.items())
    predicates = [
        "true",
        *(f"`{name}` = {sql_string_literal(value)}" for name, value in filters.items()),
    ]
    return f"""(
        SELECT {", ".join(columns)}
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY {", ".join(_quote_identifiers(key_columns))} ORDER BY {" DESC, ".join(order_by)} DESC
            ) AS _place
            FROM `{namespace}`.`{feed.name}`
            WHERE {" AND ".join(predicates)}
        )
        WHERE _place = 1
    )"""


def _quote_identifiers(names: Iterable[str]) -> list[str]:
    return [f"`{name}`" for name in names]
