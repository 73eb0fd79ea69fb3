"""Data quality metrics, and a uniqueness check that fails a load on null or duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    left,
    length,
    lit,
    posexplode,
    right,
    sequence,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructField, TimestampType

from starwright.functions.money import coalesce_zero, total
from starwright.functions.times import (
    MIN_TIMESTAMP,
    instant,
    micros_between,
    to_micros,
    utc_day,
)
from starwright.operators.ordered import OrderedGroups
from starwright.sources.tables import INGESTED_AT, TableSpec, literal_table

PADDING_CHARS = (" ", "\N{IDEOGRAPHIC SPACE}")


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a lazy assertion that fails the job on a null or duplicate key.

    The check is part of the consuming query's plan, so it does not recompute the input.
    """
    key_counts = df.groupBy(key).agg(
        expr("count(*) AS _rows"), expr("first(struct(*)) AS _row")
    )
    message_sql = (
        f"printf('{key} must be unique and not null: %s has %d rows', `{key}`, _rows)"
    )
    validated = key_counts.where(
        f"assert_true(`{key}` IS NOT NULL AND _rows = 1, {message_sql}) IS NULL"
    )
    select_exprs = (
        f"`{name}`" if name == key else f"_row.`{name}`" for name in df.columns
    )
    return validated.selectExpr(*select_exprs)


def find_grain_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return keys that are duplicated or contain a null, with row, delivery and variant counts.

    Variants ignore audit columns, so a `variant_count` of 1 means the rows are otherwise identical.
    """
    value_columns = [
        name
        for name in spec.columns
        if name not in spec.key and not name.startswith("_")
    ]
    has_null = expr(" OR ".join(f"`{name}` IS NULL" for name in spec.key))
    invalid_keys = df.groupBy(*spec.key).count().where((col("count") > 1) | has_null)
    # Compare values only for the few invalid keys. Joining on a struct makes the join null-safe.
    key = struct(*spec.key)
    return (
        df.join(invalid_keys.select(key.alias("_key")), key == col("_key"), "left_semi")
        .groupBy(*spec.key)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct(INGESTED_AT).alias("delivery_count"),
            count_distinct(struct(*value_columns)).alias("variant_count"),
        )
    )


def find_interval_violations(intervals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys with gaps, overlaps, empty or reversed intervals, or incorrect current flags.

    The input must have one row per key and `valid_from`, as in an SCD Type 2 dimension.
    """
    start = col("valid_from")
    end = col("valid_to")
    next_start = col("_next_from")
    checks = {
        "gap_count": end < next_start,
        "overlap_count": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "empty_count": end <= start,
        "current_count": col("is_current"),
        "flag_errors": ~col("is_current").eqNullSafe(end.isNull()),
    }
    with_next_start = OrderedGroups.of(intervals, key, [start]).following(
        "_next_from", start
    )
    return (
        with_next_start.rows()
        .groupBy(*key)
        .agg(
            F.count("*").alias("interval_count"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .where(
            "current_count != 1 OR gap_count + overlap_count + empty_count + flag_errors > 0"
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column in one scan, with exact null, distinct, empty and padded counts."""
    fields = df.schema.fields

    def cast_to_string(field: StructField) -> Column:
        # Use epoch microseconds: local time strings are ambiguous during the repeated DST hour.
        is_timestamp = field.dataType == TimestampType()
        return (unix_micros(field.name) if is_timestamp else col(field.name)).cast(
            "string"
        )

    unpivoted = df.select(
        posexplode(array(*map(cast_to_string, fields))).alias("position", "value")
    )
    value = col("value")
    count = col("count")
    is_padded = left(value, lit(1)).isin(*PADDING_CHARS) | right(value, lit(1)).isin(
        *PADDING_CHARS
    )
    string_positions = [
        i for i, field in enumerate(fields) if field.dataType == StringType()
    ]
    is_string = col("position").isin(string_positions)

    # Add a zero-count row per column so that every column is reported even for empty input.
    zero_counts = literal_table(
        df.sparkSession, [(None, 0)], "value string, count bigint"
    ).withColumn("position", explode(sequence(lit(0), lit(len(fields) - 1))))
    return (
        unpivoted.groupBy("position", "value")
        .count()
        .unionByName(zero_counts)
        .groupBy("position")
        .agg(
            get(lit(df.columns), "position").alias("column_name"),
            F.sum(count).alias("row_count"),
            total(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            coalesce_zero(F.max(when(value.isNotNull(), count))).alias("top_count"),
            when(is_string, total(when(value == "", count))).alias("empty_count"),
            when(is_string, total(when(is_padded, count))).alias("padded_count"),
            when(is_string, F.max(length(value))).cast("long").alias("max_length"),
        )
        .drop("position")
    )


def lateness_measures(time_column: str, late_after: timedelta) -> list[Column]:
    """Return aggregate expressions that summarize the lag from event time to ingestion time."""
    lag = micros_between(time_column, INGESTED_AT)
    return [
        F.count("*").alias("row_count"),
        count_if(lag.isNull()).alias("untimed_rows"),
        count_if(lag < 0).alias("early_rows"),
        count_if(lag > to_micros(late_after)).alias("late_rows"),
        F.max(lag).alias("max_lag_micros"),
    ]


def daily_freshness(
    df: DataFrame, feed_column: str, time_column: str, late_after: timedelta
) -> DataFrame:
    """Compute volume, lateness and the running high-water mark per feed and UTC ingestion day."""
    daily_stats = df.groupBy(feed_column, utc_day(INGESTED_AT).alias("ingest_day")).agg(
        *lateness_measures(time_column, late_after),
        F.max(time_column).alias("high_water_mark"),
    )
    running_max = F.max("high_water_mark").over(
        Window.partitionBy(feed_column).orderBy("ingest_day")
    )
    return daily_stats.withColumn(
        "high_water_mark", coalesce(running_max, instant(MIN_TIMESTAMP))
    )
