"""Exact arithmetic on decimal(38,9) amounts.

Spark makes room for a carry by dropping the ninth decimal when it adds two such values. Sums are
therefore made in a type with one integer digit less, or where that is too small, in billionths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, concat, floor, lit, try_divide, when

_OPERAND_TYPE = "decimal(37,9)"
_INTEGER_PART_TYPE = "decimal(30,0)"


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return coalesce_zero(F.sum(amount))


def subtract_exact(left: Column, right: Column) -> Column:
    """Return `left - right`, exact to nine decimal places."""
    difference = left.try_cast(_OPERAND_TYPE) - right.try_cast(_OPERAND_TYPE)
    overflow_fallback = concat(
        (_to_scaled_integer(left) - _to_scaled_integer(right)).cast("string"),
        lit("E-9"),
    )
    return coalesce(difference, overflow_fallback.cast("decimal(38,9)"))


def weighted_sum(amount: Column, days: Column) -> Column:
    """Sum `amount * days` exactly, then convert to a double. `days` must be below 100."""
    integer_sum, fractional_sum = (
        F.sum(part * days.cast("decimal(2,0)")) for part in _split_decimal(amount)
    )
    return integer_sum.cast("double") + fractional_sum.cast("double")


def _split_decimal(amount: Column) -> tuple[Column, Column]:
    integer_part = when(amount < 0, ceil(amount)).otherwise(floor(amount))
    return integer_part.cast(_INTEGER_PART_TYPE), amount % 1


def _to_scaled_integer(amount: Column) -> Column:
    integer_part, fractional_part = _split_decimal(amount)
    return integer_part * 10**9 + (fractional_part * 10**9).cast("long")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division keeps only six places. Division by 0 gives null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
