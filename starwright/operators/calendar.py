"""Gapless runs of days."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, explode, lit, sequence, trunc, when

from starwright.functions.times import calendar_parts, calendar_months_between, utc_day
from starwright.operators.aggregates import union_all


def expand_days(
    rows: DataFrame, first: Column, last: Column, name: str = "date_sk"
) -> DataFrame:
    """Repeat each row for every day from `first` through `last`; never if they are reversed."""
    return rows.withColumn(name, explode(when(first <= last, sequence(first, last))))


def expand_months(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Repeat each row for the first day of every month that the days `first` to `last` touch."""
    offsets = when(
        first <= last, sequence(lit(0), calendar_months_between(first, last))
    )
    repeated = rows.withColumn(name, explode(offsets))
    return repeated.withColumn(name, add_months(trunc(first, "month"), name))


def get_date_bounds(rows: DataFrame, day: Column | str) -> tuple[Column, Column]:
    """Run a job for the first and last day, and give them as literals; null without rows."""
    first, last = rows.agg(F.min(day).cast("string"), F.max(day).cast("string")).first()
    return lit(first).cast("date"), lit(last).cast("date")


def build_date_dimension(times: Iterable[DataFrame], last_day: date) -> DataFrame:
    """One row per day, from the earliest time in any of the one-column tables to `last_day`."""
    earliest = union_all(table.toDF("time") for table in times).agg(
        F.min("time").alias("time")
    )
    days = expand_days(earliest, utc_day("time"), lit(last_day))
    return days.select("date_sk", *calendar_parts("date_sk"))
