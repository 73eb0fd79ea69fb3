"""Helpers for reading corpus tables and configuring the Spark session that processes them."""

from __future__ import annotations

import io
import string
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, translate

import starwright
from starwright.session import apply_defaults, new_scratch_path
from starwright.sources.folders import Folder

_ARCHIVE = "starwright-library.zip"
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, a single file or a directory, from `source_dir`."""
    apply_defaults(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def coalesce_empty_string(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def sanitize_utf8(column: str) -> Column:
    """Return a non-null string column with invalid UTF-8 replaced, so Python can decode it."""
    return make_valid_utf8(coalesce_empty_string(column))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as sanitized UTF-8."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_utf8("text").alias("text")
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors' Python workers and limit their Arrow batch size."""
    apply_defaults(spark)
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, "16m")
    sc = spark.sparkContext
    if any(file.endswith(_ARCHIVE) for file in sc.listFiles):
        return
    package_dir = Path(starwright.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = new_scratch_path(spark, "library")
    archive_name = f"{uuid.uuid4().hex}-{_ARCHIVE}"
    Folder(spark, scratch_dir).add_bytes(archive_name, buffer.getvalue())
    sc.addPyFile(f"{scratch_dir}/{archive_name}")
