"""Helpers for building small test DataFrames and feed folders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.bank.feeds import ALL_FEEDS
from starwright.sources.tables import TableSpec


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling missing columns with null."""
    schema = StructType.fromDDL(ddl).toNullable()
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_feeds(
    folder: Path, rows_by_feed: Mapping[TableSpec, Iterable[Sequence | Mapping]]
) -> str:
    """Write each feed's rows as Parquet. Bank feeds that are not given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in (*ALL_FEEDS, *rows_by_feed):
        pq.write_table(
            _to_arrow_table(spec.schema, rows_by_feed.get(spec, [])),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))
