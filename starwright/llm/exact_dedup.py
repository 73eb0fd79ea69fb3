"""Exact deduplication using an extendible hash index on shared storage.

A text's *key* is its 64-bit hash. The *directory* maps key prefixes to *buckets*, each covering a
range of keys. An overfull bucket is split on the next bit, and the directory doubles when that
bucket's local depth has reached the global depth. The task that processes a bucket compares texts
byte by byte, resolves hash collisions by chaining, and writes the chains to the index.

Splitting cannot separate duplicates, since they share a key. A bucket filled by duplicates gets
overflow *pages* instead. Pages are partitioned independently, so a duplicate group of any size is
spread across as many tasks as it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sha2,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starwright.llm.corpus import coalesce_empty_string
from starwright.operators.skew import skew_safe_join
from starwright.session import materialize, get_shuffle_partitions

# The directory is broadcast, and is capped at 2**22 slots: 256 TB with 64 MB buckets.
MAX_DEPTH = 22

_CELL_BITS = 30
_ROW_BYTES = 64
_BUCKET_BYTES = (64 << 10, 64 << 20)


def mark_exact_duplicates(
    docs: DataFrame, bucket_bytes: int | None = None, key_bits: int = 64
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Among documents with identical text, the one with the largest id is kept. Null text is treated
    as empty, and null ids sort lowest. Repeated rows are each returned and counted, and are all
    marked `kept` if they have the largest id. Empty input returns no rows.
    """
    entries = _explode_index_entries(
        build_index(docs.select("doc_id", "text"), bucket_bytes, key_bits)
    )
    single_page = entries.where("pages = 1")
    multi_page = entries.where("pages > 1")
    group_stats = multi_page.groupBy("key", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    multi_page = skew_safe_join(
        multi_page.drop("keep_id", "group_size"), group_stats, ["key", "text"]
    )
    groups = single_page.unionByName(multi_page).withColumn(
        "text_sha256", sha2("text", 256)
    )
    return groups.select(
        inline("members"), "keep_id", "group_size", "text_sha256"
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int | None = None, key_bits: int = 64
) -> DataFrame:
    """Deduplicate by text, returning the full row that `mark_exact_duplicates` marks as kept.

    Ties are broken arbitrarily. The index stores these rows, so the documents are shuffled once
    and need no join back to the input.
    """
    entries = _explode_index_entries(build_index(docs, bucket_bytes, key_bits))
    single_page = entries.where("pages = 1").select("text", "row")
    merged_pages = (
        entries.where("pages > 1").groupBy("text").agg(_row_with_max_id("keep_id"))
    )
    restored_row = col("row").withField("text", concat("row.text", "text"))
    return (
        single_page.unionByName(merged_pages)
        .select(restored_row.alias("row"))
        .select("row.*")
    )


def build_index(
    docs: DataFrame, bucket_bytes: int | None = None, key_bits: int = 64
) -> DataFrame:
    """Write the index to shared scratch storage, with one `chain` per `bucket`, `page` and `key`.

    A chain has one entry per distinct `text`, holding the page's `members`, `group_size`,
    `keep_id` and the `row` for that id with its text field blanked.

    Args:
        bucket_bytes: Capacity of a bucket or page. The default gives each task a few of them.
        key_bits: Number of hash bits to use. Fewer bits give longer chains but the same results.
    """
    text = coalesce_empty_string("text")
    keyed_docs = docs.select(
        shiftleft(xxhash64(text), 64 - key_bits).alias("key"),
        text.alias("text"),
        col("doc_id").cast("long").alias("doc_id"),
        struct("*").withField("text", when(col("text").isNotNull(), "")).alias("row"),
    )
    directory = build_hash_directory(keyed_docs, bucket_bytes)
    # Salt with the partition id so that duplicates with null or repeated ids also spread over pages.
    page = pmod(xxhash64("doc_id", spark_partition_id()), "pages")
    partitioned_docs = (
        directory.locate(keyed_docs)
        .withColumn("page", page)
        .repartition("bucket", "page")
    )

    chain_columns = ["bucket", "page", "pages", "key"]
    entries = partitioned_docs.groupBy(*chain_columns, "text").agg(
        collect_list(struct("doc_id")).alias("members"),
        count("*").alias("group_size"),
        F.max("doc_id").alias("keep_id"),
        _row_with_max_id("doc_id"),
    )
    entry = struct("text", "members", "group_size", "keep_id", "row")
    return materialize(
        entries.groupBy(*chain_columns).agg(collect_list(entry).alias("chain")), "index"
    )


@dataclass(frozen=True)
class HashDirectory:
    """An extendible hash directory with one row (`slot`) per key prefix of `depth` bits.

    Slots that share their first `local_depth` bits map to one `bucket`; `pages` is its page count.
    """

    slots: DataFrame
    depth: int

    @staticmethod
    def uniform(spark: SparkSession, depth: int) -> HashDirectory:
        """Create a directory with one bucket per slot."""
        slots = spark.range(1 << depth, numPartitions=1).toDF("slot")
        return HashDirectory(
            slots.withColumns({"local_depth": lit(depth), "pages": lit(1)}), depth
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Look up each row's `key` and add the matching `bucket`, `local_depth` and `pages`."""
        slot = shiftrightunsigned(shiftrightunsigned("key", 1), 63 - self.depth)
        return df.withColumn("slot", slot).join(
            broadcast(self._named()), "slot", "left"
        )

    def doubled(self) -> HashDirectory:
        """Return a directory one bit deeper, with the same buckets and twice the slots."""
        child_slots = explode(array(2 * col("slot"), 2 * col("slot") + 1))
        return HashDirectory(self.slots.withColumn("slot", child_slots), self.depth + 1)

    def split(self, buckets: DataFrame) -> HashDirectory:
        """Split each of the given buckets in two by incrementing its local depth."""
        joined = self._joined(buckets.select("bucket", lit(1).alias("more_bits")))
        local_depth = col("local_depth") + coalesce("more_bits", lit(0))
        return HashDirectory(
            joined.select("slot", local_depth.alias("local_depth"), "pages"), self.depth
        )

    def paged(self, buckets: DataFrame) -> HashDirectory:
        """Set the page count of the given buckets from their `needed` column."""
        joined = self._joined(buckets.select("bucket", "needed"))
        pages = coalesce("needed", "pages").alias("pages")
        return HashDirectory(joined.select("slot", "local_depth", pages), self.depth)

    def _joined(self, buckets: DataFrame) -> DataFrame:
        return self._named().join(broadcast(buckets), "bucket", "left")

    def _named(self) -> DataFrame:
        """Add each slot's `bucket` id: a leading 1 bit followed by the bucket's key prefix."""
        bucket_expr = (
            f"shiftright({1 << self.depth} + slot, {self.depth} - local_depth)"
        )
        return self.slots.withColumn("bucket", expr(bucket_expr))


def build_hash_directory(
    df: DataFrame, bucket_bytes: int | None = None
) -> HashDirectory:
    """Split buckets until the `key` and `text` rows of `df` fit. Only sizes are shuffled."""
    spark = df.sparkSession
    key_prefix = col("key").bitwiseAND(-1 << (64 - _CELL_BITS))
    size = F.sum(octet_length("text") + _ROW_BYTES)
    prefix_sizes = materialize(
        df.groupBy(key_prefix.alias("key")).agg(size.alias("bytes")), "key-sizes"
    )
    total_bytes = prefix_sizes.agg(F.sum("bytes")).first()[0] or 0
    min_bytes, max_bytes = _BUCKET_BYTES
    capacity = bucket_bytes or min(
        max(total_bytes // (2 * get_shuffle_partitions(spark)), min_bytes), max_bytes
    )

    # Skip directory depths that are too small to hold the data.
    directory = HashDirectory.uniform(
        spark, min((total_bytes // capacity // 2).bit_length(), MAX_DEPTH)
    )
    # Splitting cannot shrink a large duplicate group, so cap its contribution to the bucket size.
    splittable_bytes = F.sum(least("bytes", lit(capacity // 4)))
    is_overfull = (splittable_bytes > capacity) & (col("local_depth") < MAX_DEPTH)
    pages_needed = ceil(F.sum("bytes") / capacity)
    while True:
        buckets = directory.locate(prefix_sizes).groupBy("bucket", "local_depth")
        bucket_stats = buckets.agg(
            is_overfull.alias("is_overfull"), pages_needed.alias("needed")
        )
        bucket_stats = materialize(
            bucket_stats.coalesce(spark.sparkContext.defaultParallelism), "bucket-sizes"
        )
        overfull_buckets = bucket_stats.where("is_overfull")
        max_local_depth = overfull_buckets.agg(F.max("local_depth")).first()[0]
        if max_local_depth is None:
            return directory.paged(bucket_stats.where("needed > 1"))
        if max_local_depth == directory.depth:
            directory = directory.doubled()
        directory = directory.split(overfull_buckets)


def _explode_index_entries(index: DataFrame) -> DataFrame:
    return index.select("key", "pages", inline("chain"))


def _row_with_max_id(id_column: str) -> Column:
    """Select the `row` with the largest id. The struct stops `max_by` from skipping null ids."""
    return max_by("row", struct(id_column)).alias("row")
