"""Helpers for comparing the schemas and rows of Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starwright import bank
from starwright.plain_sql import with_shared_ctes


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run SQL in DuckDB over views of the folder's Parquet files."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_bank_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run SQL that may use the bank's shared CTEs, such as `ledger` for the latest ledger rows."""
    return run_sql(with_shared_ctes(sql, Path(bank.__file__).parent), folder)


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def row_multiset(data: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(collect_tuples(data))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order, with a small float tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _columns(actual) == _columns(expected), (
        _columns(actual),
        _columns(expected),
    )
    actual_counts = row_multiset(actual)
    expected_counts = row_multiset(expected)
    extra = sorted((actual_counts - expected_counts).elements(), key=_order)
    missing = sorted((expected_counts - actual_counts).elements(), key=_order)
    assert len(extra) == len(
        missing
    ), f"unexpected: {extra[:3]}, missing: {missing[:3]}"
    for row, other in zip(extra, missing, strict=True):
        assert all(map(_values_match, row, other)), f"found {row}, expected {other}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
    ]


def _order(row: tuple) -> tuple:
    normalized = [
        value.timestamp() if hasattr(value, "timestamp") else value for value in row
    ]
    floats = [value for value in row if isinstance(value, float)]
    return (
        repr(
            [key for key, value in zip(normalized, row) if not isinstance(value, float)]
        ),
        floats,
    )


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
