"""Approximate aggregations using bounded-size sketches, which avoid shuffling the raw values."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

# 2^15 registers give a standard error of about 0.6% in at most 32 KB.
_DISTINCT_PRECISION = 15

# Pre-merge frequent-items sketches into this many groups so no task merges one per input file.
_MERGE_GROUPS = 256


def distinct_sketch(column: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of a non-null column.

    Values are hashed first because sketches ignore empty strings.
    """
    return hll_sketch_agg(xxhash64(column), _DISTINCT_PRECISION)


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the distinct count across all sketches in a group."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def frequent_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, share: float
) -> DataFrame:
    """Return the non-null values that make up at least `share` of their group.

    Less frequent values may be included, but none below `share / 2`. Adds the group's exact
    `total_rows` and each value's `estimated_rows`, whose error is at most `share / 4` of the total.
    The frequent-items sketch has an error bound of `3.5 * total_rows / max_items_tracked`.
    """
    max_error = share / 4
    max_items_tracked = ceil(3.5 / max_error)
    top_k = ceil(2 / share)
    partial_df = (
        df.dropna(subset=value_col)
        .withColumn("_merge_group", pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .groupBy(*group_cols, "_merge_group")
        .agg(
            count("*").alias("total_rows"),
            expr(f"approx_top_k_accumulate(`{value_col}`, {max_items_tracked})").alias(
                "_sketch"
            ),
        )
    )
    merged_df = partial_df.groupBy(*group_cols).agg(
        F.sum("total_rows").alias("total_rows"),
        expr(f"approx_top_k_combine(_sketch, {max_items_tracked})").alias("_sketch"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(_sketch, {top_k})"))
    return merged_df.select(
        *group_cols, "total_rows", top_items.alias(value_col, "estimated_rows")
    ).where(col("estimated_rows") >= (share - max_error) * col("total_rows"))
