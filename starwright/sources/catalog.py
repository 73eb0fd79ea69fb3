"""Catalog registration for stored tables, so SQL queries see the current state after each write.

Each table is registered in the session catalog as an external, partitioned table whose partitions
are the active directories. Its name is derived from its path, so any job that writes the table can
look it up and sync its partitions. Views provide the user-facing names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starwright.sources.folders import Folder

NAMESPACE = "starwright_files"


class CatalogEntry:
    """Handle to the external catalog table for the directory at `path`. The table may not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._location = Folder(spark, path).location()
        self.name = f"{NAMESPACE}.files_{hashlib.sha256(self._location.encode()).hexdigest()[:24]}"

    def create(self, schema: StructType, partition_columns: Collection[str]) -> None:
        """Create the table if it does not exist, without registering any partitions."""
        self._spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {NAMESPACE}")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()}) USING parquet"
            f" PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {sql_string_literal(self._location)}"
        )

    def follow(self, folders: Collection[str]) -> None:
        """Sync the table's partitions to match `folders`, if it exists. No files are modified.

        This is not atomic: partitions are added and dropped in two catalog calls, so a query
        planned between them sees both the old and the new partitions.
        """
        if not self._spark.catalog.tableExists(self.name):
            return
        registered = {
            row[0] for row in self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        if new_partitions := set(folders) - registered:
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD {' '.join(map(_partition_clause, new_partitions))}"
            )
        if stale_partitions := registered - set(folders):
            self._spark.sql(
                f"ALTER TABLE {self.name} DROP {', '.join(map(_partition_clause, stale_partitions))}"
            )


def define_view(spark: SparkSession, namespace: str, name: str, query: str) -> None:
    """Create or replace a catalog view. Its query is re-evaluated on every read."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {query}")


def sql_string_literal(value: object) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(folder: str) -> str:
    partition_spec = (segment.split("=") for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'`{name}` = {sql_string_literal(value)}' for name, value in partition_spec)})"
