"""Ingestion of DataFrames and CSV files into raw tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from starwright.functions.times import instant, utc_day
from starwright.session import cached
from starwright.sources.store import WriterStep, Store, Table
from starwright.sources.tables import INGESTED_AT, TableSpec

LANDED = "landed"
MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"

# Quotes are escaped by doubling, backslashes are literal, whitespace is preserved, and timestamps
# default to UTC. An empty field is null and `""` is an empty string.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

_RAW_RECORD = "_raw_record"


@dataclass(frozen=True)
class AuditMetadata:
    """Audit column values added to every row of an ingested batch."""

    source_system: str
    ingested_at: datetime
    batch_id: str = field(default_factory=lambda: uuid.uuid4().hex)


def land_rows(
    table: Table, df: DataFrame, audit: AuditMetadata, step: WriterStep | None = None
) -> None:
    """Append rows by column name, adding audit columns and filling missing columns with null."""
    table.spec.require(df.columns)
    null_columns = dict.fromkeys(set(table.spec.columns) - set(df.columns), lit(None))
    audit_columns = {
        INGESTED_AT: instant(audit.ingested_at),
        "_source_system": lit(audit.source_system),
        "_batch_id": lit(audit.batch_id),
    }
    table.append(df.withColumns(null_columns | audit_columns), step)


def quarantine_table_spec(spec: TableSpec) -> TableSpec:
    """Return the spec for a feed's rejected records, with the reason and any malformed raw text."""
    ddl = f"{spec.schema.toNullable().toDDL()}, outcome string, {_RAW_RECORD} string"
    return replace(spec, name=f"{spec.name}_quarantine", ddl=ddl, cluster_by=())


def write_csv_files(df: DataFrame, path: str) -> None:
    """Write rows as CSV without audit columns, in the format that `read_csv_records` expects."""
    data_df = df.select(*(name for name in df.columns if not name.startswith("_")))
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    data_df.write.options(**CSV_DIALECT).csv(path, timestampFormat=timestamp_format)


def read_csv_records(
    spark: SparkSession, path: str, spec: TableSpec, **dialect: str
) -> DataFrame:
    """Read CSV files containing a table's non-audit columns and validate each record.

    The `outcome` is `missing_key` if a required field is null, else `bad_value` if a field cannot
    be parsed as its type, else `landed`. A header that does not match the schema fails the job.
    """
    fields = [field for field in spec.schema if not field.name.startswith("_")]
    records_df = (
        spark.read.schema(StructType([*fields, StructField(_RAW_RECORD, StringType())]))
        .options(**CSV_DIALECT | dialect)
        .csv(
            path,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=_RAW_RECORD,
            multiLine=True,
            enforceSchema=False,
            # The parser substitutes this for empty fields. A random sentinel cannot collide with
            # real data, whereas the default would also turn quoted empty strings into null.
            nullValue=uuid.uuid4().hex,
        )
    )
    null_checks = [col(field.name).isNull() for field in fields if not field.nullable]
    outcome = (
        when(reduce(or_, null_checks, lit(False)), MISSING_KEY)
        .when(col(_RAW_RECORD).isNotNull(), BAD_VALUE)
        .otherwise(LANDED)
    )
    lineage = (
        {"_file_name": col("_metadata.file_name")}
        if "_file_name" in spec.columns
        else {}
    )
    return records_df.withColumns({**lineage, "outcome": outcome})


def land_csv_files(
    store: Store,
    path: str,
    spec: TableSpec,
    audit: AuditMetadata,
    step: WriterStep | None = None,
    **dialect: str,
) -> None:
    """Append valid CSV records to a raw table and invalid ones to its quarantine table."""
    with cached(read_csv_records(store.spark, path, spec, **dialect)) as df:
        is_valid = col("outcome") == LANDED
        land_rows(
            store.table(quarantine_table_spec(spec)), df.where(~is_valid), audit, step
        )
        land_rows(
            store.table(spec),
            df.where(is_valid).drop("outcome", _RAW_RECORD),
            audit,
            step,
        )


def find_undelivered_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the rows of an append-only feed missing from a partial copy, preserving duplicates.

    Row counts per ingestion date identify the days that were copied fully or not at all. Only
    the remaining days are compared row by row.
    """
    day = coalesce(utc_day(INGESTED_AT).cast("string"), lit(""))
    target_counts = dict(target_df.groupBy(day).count().collect())
    if not target_counts:
        return source_df
    source_counts = dict(source_df.groupBy(day).count().collect())
    is_partial_day = day.isin(
        [key for key, count in target_counts.items() if source_counts.get(key) != count]
    )
    missing_df = source_df.where(is_partial_day).exceptAll(
        target_df.where(is_partial_day)
    )
    return source_df.where(~day.isin(list(target_counts))).unionByName(missing_df)
