"""Binary search over a sorted array literal embedded in the query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, from_json, get, lit, when


def literal_array(values: Iterable[int | str], element_type: str) -> Column:
    """Build a constant array from one JSON literal, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_below(value: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the sorted `bounds` that are less than `value`, using binary search."""
    steps = literal_array(_binary_search_step_sizes(num_bounds), "int")
    return aggregate(
        steps,
        lit(0),
        lambda index, step: _advance_search_index(value, bounds, index, step),
    )


def with_count_below(
    df: DataFrame, output_column: str, value: Column, bounds: Column, num_bounds: int
) -> DataFrame:
    """Add `count_below` as a column, with one projection per step so Spark can use codegen."""
    df = df.withColumn(output_column, lit(0))
    for step in _binary_search_step_sizes(num_bounds):
        df = df.withColumn(
            output_column,
            _advance_search_index(value, bounds, col(output_column), step),
        )
    return df


def _binary_search_step_sizes(num_bounds: int) -> list[int]:
    return [1 << power for power in reversed(range(num_bounds.bit_length()))]


def _advance_search_index(
    value: Column, bounds: Column, index: Column, step: Column | int
) -> Column:
    return when(get(bounds, index + step - 1) < value, index + step).otherwise(index)
