"""Skew-safe window functions.

A standard window sorts all rows of a key in one task. Here, keys above a row-count threshold are
range-partitioned into consecutive slices. The window runs within each slice, and the carry-over
from the other slices, such as their sum or last value, is computed from one summary row per slice
and applied afterwards. The slices are materialized before each such step, which reads them twice,
so query plans do not grow with the number of steps. Non-skewed keys use standard windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from starwright.operators.skew import split_skewed_keys
from starwright.session import materialize

MAX_WINDOW_ROWS_OPTION = "spark.starwright.maxWindowRows"
DEFAULT_MAX_WINDOW_ROWS = 250_000

_SLICE = "_slice"
_CARRY = "_carry"

# Builds a window expression from its partition columns.
_WindowExprBuilder = Callable[[Sequence[str]], Column]


def _last_value(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _add_carry(value: Column, carry: Column) -> Column:
    return value + coalesce(carry, lit(0))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and sorted in ascending order. Each window method adds one column.

    With `backwards`, a method processes each key in descending order. Rows that tie on the sort
    columns must be interchangeable for the values being computed.
    """

    _light: DataFrame
    _sliced: DataFrame | None
    _key: Sequence[str]
    _order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]
    ) -> OrderedGroups:
        """Detect skewed keys and range-partition their rows. Triggers a Spark job over `df`."""
        max_rows = df.sparkSession.conf.get(
            MAX_WINDOW_ROWS_OPTION, str(DEFAULT_MAX_WINDOW_ROWS)
        )
        non_skewed_df, skewed_df = split_skewed_keys(df, key_cols, int(max_rows))
        if skewed_df is None:
            return cls(non_skewed_df, None, key_cols, order_cols)
        # The source partition ID lets a range boundary fall between tied rows.
        sliced_df = (
            skewed_df.withColumn("_origin", spark_partition_id())
            .repartitionByRange(*key_cols, *order_cols, "_origin")
            .select(*df.columns, spark_partition_id().alias(_SLICE))
        )
        return cls(non_skewed_df, sliced_df, key_cols, order_cols)

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns."""
        if self._sliced is None:
            return self._light
        return self._light.unionByName(materialize(self._sliced.drop(_SLICE), "slices"))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Subsequent methods only see rows that match `condition`."""
        sliced_df = None if self._sliced is None else self._sliced.where(condition)
        return replace(self, _light=self._light.where(condition), _sliced=sliced_df)

    def previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the lag of `value`, which must be non-null. A key's first row gets null."""
        return self._or_nearest(
            name, lambda cols: lag(value).over(self._window(cols)), value
        )

    def following(self, name: str, value: Column) -> OrderedGroups:
        """Add the lead of `value`, which must be non-null. A key's last row gets null."""
        return self._or_nearest(
            name,
            lambda cols: lead(value).over(self._window(cols)),
            value,
            backwards=True,
        )

    def fill(self, name: str, value: Column) -> OrderedGroups:
        """Forward-fill: add the last non-null `value` up to and including the current row."""
        return self._or_nearest(name, self._so_far(_last_value(value)), value)

    def running_min(
        self, name: str, value: Column, backwards: bool = False
    ) -> OrderedGroups:
        """Add the minimum non-null `value` up to and including the current row."""
        min_expr = F.min(value)
        return self._add(
            name, self._so_far(min_expr, backwards), least, min_expr, F.min, backwards
        )

    def running_sum(
        self, name: str, value: Column, backwards: bool = False
    ) -> OrderedGroups:
        """Add the sum of `value`, which must be non-null, up to and including the current row."""
        sum_expr = F.sum(value)
        return self._add(
            name,
            self._so_far(sum_expr, backwards),
            _add_carry,
            sum_expr,
            F.sum,
            backwards,
        )

    def number(self, name: str, backwards: bool = False) -> OrderedGroups:
        """Add the 1-based row number within each key."""
        return self.running_sum(name, lit(1), backwards)

    def _or_nearest(
        self,
        name: str,
        build_expr: _WindowExprBuilder,
        value: Column,
        backwards: bool = False,
    ) -> OrderedGroups:
        sort_key = when(value.isNotNull(), struct(*self._order))
        boundary_value = (min_by if backwards else max_by)(value, sort_key)
        return self._add(
            name, build_expr, coalesce, boundary_value, _last_value, backwards
        )

    def _add(
        self,
        name: str,
        build_expr: _WindowExprBuilder,
        apply_carry: Callable[[Column, Column], Column],
        summary_expr: Column,
        combine_summaries: Callable[[Column], Column],
        backwards: bool,
    ) -> OrderedGroups:
        non_skewed_df = self._light.withColumn(name, build_expr(self._key))
        if self._sliced is None:
            return replace(self, _light=non_skewed_df)
        carry_window = (
            Window.partitionBy(*self._key)
            .orderBy(desc(_SLICE) if backwards else asc(_SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_id = struct(*self._key, _SLICE).alias("_slice_id")
        materialized_df = materialize(self._sliced, "slices")
        carry_df = (
            materialized_df.groupBy(*self._key, _SLICE)
            .agg(summary_expr.alias("_summary"))
            .select(
                slice_id,
                combine_summaries(col("_summary")).over(carry_window).alias(_CARRY),
            )
        )
        sliced_df = (
            materialized_df.select("*", slice_id)
            .join(carry_df, "_slice_id")
            .withColumn(name, apply_carry(build_expr(["_slice_id"]), col(_CARRY)))
            .drop("_slice_id", _CARRY)
        )
        return replace(self, _light=non_skewed_df, _sliced=sliced_df)

    def _window(self, cols: Sequence[str], backwards: bool = False) -> WindowSpec:
        return Window.partitionBy(*cols).orderBy(
            *map(desc if backwards else asc, self._order)
        )

    def _so_far(self, agg_expr: Column, backwards: bool = False) -> _WindowExprBuilder:
        frame = Window.unboundedPreceding, Window.currentRow
        return lambda cols: agg_expr.over(
            self._window(cols, backwards).rowsBetween(*frame)
        )
