"""Fact table aggregation by dimension attributes and across multiple fact tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping_id

from starwright.functions.money import total
from starwright.operators.skew import skew_safe_join
from starwright.sources.tables import SchemaError, literal_table

GROUPING_MASK = "grouping_mask"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum all non-grouping columns per group, returning 0 where all values are null."""
    measures = [name for name in df.columns if name not in by]
    return df.groupBy(*by).agg(*(total(name).alias(name) for name in measures))


def aggregate_with_subtotals(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, Column], cube: bool = False
) -> DataFrame:
    """Aggregate with a rollup over `by`, or over every subset of those columns if `cube` is set.

    `grouping_mask` has a bit set for each rolled-up column, with the last column as the lowest bit.
    Spark returns no grand total for empty input, so a zero-valued one is added.
    """
    grouped = df.cube(*by) if cube else df.rollup(*by)
    subtotals = grouped.agg(
        grouping_id().cast("int").alias(GROUPING_MASK),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    zero_row = [*(None for _ in by), 2 ** len(by) - 1, *(0 for _ in measures)]
    grand_total = literal_table(df.sparkSession, [zero_row], subtotals.schema.toDDL())
    return sum_by(union_all([subtotals, grand_total]), [GROUPING_MASK, *by])


def drill_across(summaries: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Combine fact summaries on shared attributes, summing all other columns.

    Using a union instead of a join avoids fan-out and keeps null as a group. A fact with no rows
    in a group reports 0.
    """
    return sum_by(union_all(summaries), by)


def star_query(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    by: Sequence[str],
    sums: Mapping[str, Column],
    subtotals: bool = False,
) -> DataFrame:
    """Sum expressions over a fact table, grouped by fact columns or dimension attributes.

    `dimensions` maps each surrogate key to its table. Only dimensions that supply a grouping column
    are joined. The fact is pre-aggregated by key first, so hot keys do not skew the join.
    """
    attributes_by_key: dict[str, list[str]] = {}
    for name in by:
        if name in fact.columns:
            continue
        dim_keys = [
            key for key, dimension in dimensions.items() if name in dimension.columns
        ]
        if len(dim_keys) != 1:
            raise SchemaError(
                f"{name} must be in exactly one dimension, but is in {len(dim_keys)}"
            )
        attributes_by_key.setdefault(dim_keys[0], []).append(name)

    grain = dict.fromkeys(
        [*(name for name in by if name in fact.columns), *attributes_by_key]
    )
    df = fact.groupBy(*grain).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    for key, attributes in attributes_by_key.items():
        df = skew_safe_join(df, dimensions[key].select(key, *attributes), key)
    if subtotals:
        return aggregate_with_subtotals(df, by, {name: total(name) for name in sums})
    return sum_by(df.select(*by, *sums), by)


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group, ranked in `place`. The limit also applies pre-shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).where(col("place") <= n)
