"""Integrity checks for a stored star schema, since Parquet does not enforce constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starwright.operators.aggregates import union_all
from starwright.operators.checks import find_interval_violations
from starwright.operators.dimensions import known_members
from starwright.operators.skew import skew_safe_join
from starwright.plans.model import Dimension, Fact
from starwright.plans.warehouse import Warehouse


def audit_star(warehouse: Warehouse) -> DataFrame:
    """Count the `violations` of each `rule` per dimension and fact. All are 0 for valid data."""
    star = warehouse.star
    violations = {
        table.name: _find_dimension_violations(warehouse, table)
        for table in star.dimensions
    }
    violations |= {
        table.name: _find_fact_violations(warehouse, table) for table in star.facts
    }
    return union_all(
        df.agg(lit(table_name), lit(rule), count("*")).toDF(
            "table_name", "rule", "violations"
        )
        for table_name, violations_by_rule in violations.items()
        for rule, df in violations_by_rule.items()
    )


def flag_orphans(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add `is_orphan`, true when any surrogate key of a fact row is missing from its dimension."""
    df = df.withColumn("is_orphan", lit(False))
    for dimension in warehouse.star.dimensions:
        key = dimension.keys.surrogate
        if key in df.columns:
            dimension_df = warehouse.table(dimension).read_for_lookup()
            keys_df = dimension_df.select(key, col(key).alias("_found"))
            is_orphan = col("is_orphan") | ~col(key).eqNullSafe(col("_found"))
            df = (
                skew_safe_join(df, keys_df, key)
                .withColumn("is_orphan", is_orphan)
                .drop("_found")
            )
    return df


def _find_dimension_violations(
    warehouse: Warehouse, dimension: Dimension
) -> dict[str, DataFrame]:
    df = warehouse.read(dimension)
    keys = dimension.keys
    members_df = known_members(df, keys)
    if dimension.tracked:
        violations = {
            "unbroken_versions": find_interval_violations(members_df, [keys.natural])
        }
    else:
        violations = {
            "one_row_per_member": _find_duplicate_keys(members_df, keys.natural)
        }
    return {"unique_key": _find_duplicate_keys(df, keys.surrogate), **violations}


def _find_fact_violations(warehouse: Warehouse, fact: Fact) -> dict[str, DataFrame]:
    df = warehouse.read(fact)
    violations = {
        "unique_key": _find_duplicate_keys(df, "event_id"),
        "keys_have_members": flag_orphans(warehouse, df).where("is_orphan"),
    }
    if warehouse.star.calendar:
        calendar_df = warehouse.read(warehouse.star.calendar)
        dated_df = df.dropna(subset="date_sk")
        violations["days_in_calendar"] = skew_safe_join(
            dated_df, calendar_df, "date_sk", how="left_anti"
        )
    return violations


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().where("count > 1")
