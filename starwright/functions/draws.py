"""Seeded random columns that are deterministic per row, regardless of partitioning or retries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    floor,
    get,
    lit,
    shiftrightunsigned,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from starwright.functions.times import to_micros

_MANTISSA_BITS = 53


class RandomColumnGenerator:
    """Generate random columns by hashing `key_columns`. Each `name` gives independent values."""

    def __init__(self, seed: int, *key_columns: str) -> None:
        self._seed = seed
        self._identity = key_columns

    def unit(self, name: str) -> Column:
        """Sample a double uniformly from [0, 1)."""
        row_hash = xxhash64(lit(self._seed), lit(name), *self._identity)
        return shiftrightunsigned(row_hash, 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def chance(self, name: str, probability: float) -> Column:
        """Sample a boolean that is true with the given probability."""
        return self.unit(name) < probability

    def integer(self, name: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer uniformly from `low` to `high` inclusive. Bounds may vary by row."""
        return floor(self.unit(name) * (high - low + 1)) + low

    def time_after(
        self, name: str, start: Column, step: timedelta, low: int, high: int
    ) -> Column:
        """Sample a timestamp `low` to `high` (inclusive) whole steps after `start`."""
        num_steps = self.integer(name, low, high)
        return timestamp_micros(unix_micros(start) + num_steps * to_micros(step))

    def choice(self, name: str, options: Sequence[Column | str]) -> Column:
        """Sample one of the options uniformly."""
        index = self.integer(name, 0, len(options) - 1).cast("int")
        return get(array(*map(lit, options)), index)

    def category(self, name: str, weights: Mapping[str, float]) -> Column:
        """Sample a label with probability proportional to its weight."""
        labels = list(weights)
        cumulative_weights = list(accumulate(weights.values()))
        sample = self.unit(name) * cumulative_weights[-1]
        cases = [
            when(sample < threshold, label)
            for label, threshold in zip(labels[:-1], cumulative_weights)
        ]
        return coalesce(*cases, lit(labels[-1]))
