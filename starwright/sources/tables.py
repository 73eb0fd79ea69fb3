"""Table specs, schema validation and schema enforcement."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, trunc
from pyspark.sql.types import StructType

from starwright.functions.times import utc_day

INGESTED_AT = "_ingested_at"


class SchemaError(ValueError):
    """Raised when data or configuration does not match the table specs."""


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a feed or a stored table.

    Attributes:
        name: The table's name, which is also its folder or file name.
        ddl: The columns as Spark DDL. `NOT NULL` is enforced on every write.
        key: The columns that identify a row. A feed may contain duplicate keys.
        day: The date partition column, if any.
        day_of: The timestamp column whose UTC date populates `day`. If unset, the input
            provides `day`.
        period: The partition granularity. Use `month` or `year` if daily partitions would produce
            small files. `day` then holds the first day of that period.
        cluster_by: The columns by which rows are clustered within a date partition.
        buckets: The number of buckets per date partition, or per table if it has none, assigned by
            hashing the first key column. An update then rewrites only the affected buckets.
        gather: Whether to repartition by the partition columns before writing. Otherwise, every
            task writes a file to each partition that it has rows for.
        unique: Whether to reject writes that would leave duplicate keys in the table.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    day: str | None = None
    day_of: str | None = None
    period: str = "day"
    cluster_by: tuple[str, ...] = ()
    buckets: int = 1
    gather: bool = True
    unique: bool = False

    def __post_init__(self) -> None:
        if self.period not in ("day", "month", "year"):
            raise SchemaError(f"{self.name} cannot be stored by {self.period}")

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from `ddl`. Requires an active Spark session."""
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return self.schema.fieldNames()

    def dated(self, rows: DataFrame) -> DataFrame:
        """Add the date partition column derived from `day_of`, if set."""
        if not self.day_of:
            return rows
        day = utc_day(self.day_of)
        return rows.withColumn(
            self.day, day if self.period == "day" else trunc(day, self.period)
        )

    def require(self, columns: Iterable[str]) -> None:
        """Raise `SchemaError` if any of the given columns is not in the schema."""
        missing = sorted(set(columns) - set(self.columns))
        if missing:
            raise SchemaError(f"{self.name} has no column {', '.join(missing)}")


def check_schema(actual_schema: StructType, spec: TableSpec) -> None:
    """Raise `SchemaError` unless column names and types match the spec exactly, ignoring order."""
    expected, actual = (
        {f"{field.name} {field.dataType.simpleString()}" for field in schema}
        for schema in (spec.schema, actual_schema)
    )
    if expected != actual:
        raise SchemaError(
            f"{spec.name} lacks {sorted(expected - actual)} "
            f"and does not declare {sorted(actual - expected)}"
        )


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote column names for SQL strings, which need a tenth of the Py4J calls of a Column."""
    return [f"`{name.replace('`', '``')}`" for name in names]


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the spec's columns by name. A null in a `NOT NULL` column fails the job."""
    exprs = []
    for field in spec.schema:
        expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        if not field.nullable:
            expr = f"coalesce({expr}, raise_error('{spec.name}.{field.name} must not be null'))"
        exprs.append(f"{expr} AS `{field.name}`")
    return rows.selectExpr(*exprs)


def with_values(rows: DataFrame, **values: Any) -> DataFrame:
    """Add or replace columns, each given as a literal or an expression over the input columns."""
    return rows.withColumns({name: lit(value) for name, value in values.items()})


def has_values(values: Mapping[str, Any]) -> Column:
    """Build a predicate that is true when every named column equals its given value."""
    return reduce(
        and_, (col(name) == value for name, value in values.items()), lit(True)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).limit(0)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Build a small DataFrame, such as a lookup table, from literals without Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [
        struct(
            *(
                lit(value).cast(field.dataType.simpleString()).alias(field.name)
                for value, field in zip(row, schema, strict=True)
            )
        )
        for row in rows
    ]
    if not records:
        return empty_table(spark, schema)
    return spark.range(1, numPartitions=1).select(inline(array(*records)))


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temporary view and return the view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)
