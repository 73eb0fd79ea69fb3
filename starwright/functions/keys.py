"""Deterministic surrogate keys that any task or SQL engine can derive from the natural key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    greatest,
    lit,
    md5,
    substring,
    unix_micros,
)

UNKNOWN_KEY = 0

_LOW_63_BITS = 2**63 - 1


def fingerprint(text: Column) -> Column:
    """Return the first eight bytes of the MD5 digest as a long with the sign bit cleared."""
    digest_prefix = conv(substring(md5(text), 1, 16), 16, -10).cast("long")
    return digest_prefix.bitwiseAND(lit(_LOW_63_BITS))


def member_key(natural_key: str) -> Column:
    """Return the positive surrogate key of a dimension member."""
    return _hash_to_positive_key(col(natural_key).cast("string"))


def version_key(natural_key: str, start: Column | str) -> Column:
    """Hash the natural key and `start`, in microseconds, to a version's positive surrogate key."""
    return _hash_to_positive_key(
        concat(
            col(natural_key).cast("string"), lit("|"), unix_micros(start).cast("string")
        )
    )


def coalesce_unknown_key(key: Column | str) -> Column:
    """Replace a null key from an unmatched lookup with the unknown member's key."""
    return coalesce(key, lit(UNKNOWN_KEY))


def _hash_to_positive_key(text: Column) -> Column:
    return greatest(fingerprint(text), lit(UNKNOWN_KEY + 1))
