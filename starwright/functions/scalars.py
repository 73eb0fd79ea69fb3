"""Row-level conversions for staging. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lit, lpad, when


def parse_digits(text: Column) -> Column:
    """Parse a string of only 1 to 18 ASCII digits as a long; a plain cast would allow spaces."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))


def round_to_long(number: Column) -> Column:
    """Round to the nearest long, with ties away from zero; a plain cast would truncate."""
    return F.round(number, 0).try_cast("long")


def strict_least(left: Column, right: Column) -> Column:
    """Return the lesser value, or null if either is null; `least` would skip the null."""
    return when(left <= right, left).when(left > right, right)


def strict_greatest(left: Column, right: Column) -> Column:
    """Return the greater value, or null if either is null; `greatest` would skip the null."""
    return when(left >= right, left).when(left < right, right)


def zero_pad(value: Column, width: int) -> Column:
    """Left-pad the value with zeros to `width`; `lpad` alone would truncate longer strings."""
    text = value.cast("string")
    return when(length(text) < width, lpad(text, width, "0")).otherwise(text)


def mask_except_last_four(text: Column) -> Column:
    """Return a fixed mask followed by the last four characters."""
    return concat(lit("****-"), F.right(text, lit(4)))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)
