"""Row generators for load tests. Column values come from `starwright.functions.draws`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, sequence

from starwright.functions.scalars import zero_pad

_ROWS_PER_TASK = 2_000_000


def generate_sequential_ids(
    spark: SparkSession, count: int, id_col: str, prefix: str
) -> DataFrame:
    """Generate `count` ids (`<prefix>000001`, `<prefix>000002`, ...), scaling partitions to fit."""
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    numbers = spark.range(1, count + 1, numPartitions=num_partitions)
    return numbers.select(concat(lit(prefix), zero_pad(col("id"), 6)).alias(id_col))


def generate_child_rows(
    parents: DataFrame, parent_key: str, count: int, id_col: str, prefix: str
) -> DataFrame:
    """Generate `count` child rows per parent, with ids `<prefix><parent key>_001`, `_002`, ..."""
    if count < 0:
        raise ValueError(f"A parent cannot have {count} children")
    numbers = F.slice(sequence(lit(0), lit(count)), 2, count)
    child_id = concat(lit(prefix), parent_key, lit("_"), zero_pad(col(id_col), 3))
    # Always repartition before the explode, since even a small input can fan out to many rows.
    num_partitions = int(parents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = parents.repartition(num_partitions, parent_key)
    return repartitioned.withColumn(id_col, explode(numbers)).withColumn(
        id_col, child_id
    )
