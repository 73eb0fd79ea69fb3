"""Near-duplicate detection: SuperMinHash, LSH banding, exact Jaccard verification, and union-find.

Exact duplicates are first reduced to one representative. Representatives whose signatures match in
a band share a bucket. Buckets are never expanded into all pairs: each member is verified against a
single *pivot*, which resolves nearly all buckets regardless of size.

A bucket is unresolved if its non-pivot members still span multiple components, e.g. when unrelated
texts quote the same passage. These texts are re-bucketed by their rarest shingles using lossless
prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Additional pivots are then verified against members of other components until every bucket is
resolved. A small per-text bitmap prunes most of those pairs before their texts are fetched, also
without false negatives (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with
Bitwise Operations", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    least,
    lit,
    pmod,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from starwright.llm.corpus import select_id_and_text, prepare_workers
from starwright.llm.superminhash import (
    compute_band_keys,
    hash_shingles,
    shingle_set,
    compute_signatures,
)
from starwright.llm.text_arrays import batch_slices, list_array
from starwright.llm.union_find import label_components
from starwright.operators.skew import skew_safe_join
from starwright.session import materialize

_SLICE_BYTES = 3 << 20
_BITMAP_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is about 1 in 200,000 at the
    threshold, and 1 in 20 million at 80% similarity.

    Attributes:
        percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
        shingle_words: Number of words per shingle.
        bands: Number of bands per signature.
        band_rows: Number of signature values per band.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4

    def is_reached(
        self, overlap: Column | int, total_size: Column | int
    ) -> Column | bool:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` per row.

    Texts are compared in full. A text that is null or has no words has no shingles and no matches;
    one shorter than the shingle width forms a single shingle. The threshold is inclusive. Rows with
    a null id are never matched and always kept. Rows with the same id share a component and are all
    returned. Empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    texts = select_id_and_text(docs)
    sketches = texts.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
        partial(_sketch, similarity=similarity),
        "doc_id long, digest binary, n_shingles long, bands array<long>",
    )
    sketches = materialize(sketches, "sketches")
    eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")

    min_doc_id = F.min("doc_id").alias("target")
    duplicate_digests = (
        eligible.groupBy("digest")
        .agg(min_doc_id, count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    duplicates = skew_safe_join(
        eligible.select("digest", "doc_id"), duplicate_digests, "digest", how="inner"
    )
    duplicates = materialize(duplicates.where("doc_id != target"), "copies")
    representatives = eligible.join(
        duplicates.hint("merge"), ["doc_id", "digest"], "left_anti"
    )
    duplicate_edges = duplicates.select(col("doc_id").alias("source"), "target")
    components = _find_components(representatives, duplicate_edges, texts, similarity)

    return _with_component_labels(sketches, components).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the rows with the minimum id in each component. See `mark_near_duplicates`."""
    duplicate_ids = (
        mark_near_duplicates(docs, similarity).where("NOT kept").select("doc_id")
    )
    duplicate_ids = materialize(duplicate_ids, "near-copies")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _find_components(
    sketches: DataFrame,
    known_edges: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    banded = sketches.select("doc_id", explode("bands").alias("bucket"))
    pivots = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n")
    )
    members = skew_safe_join(
        banded, pivots.where("n > 1"), "bucket", how="inner"
    ).where("doc_id != pivot")
    members = materialize(members, "buckets")
    texts = _select_texts_by_id(
        texts, members.select(explode(array("doc_id", "pivot")).alias("doc_id"))
    )
    components = label_components(
        known_edges.union(_verified(members, texts, similarity))
    )

    members = _with_component_labels(members.where("n > 2"), components)
    is_unresolved = F.min("component") != F.max("component")
    unresolved_buckets = (
        members.groupBy("bucket").agg(is_unresolved.alias("is_open")).where("is_open")
    )
    unresolved_texts = _select_texts_by_id(
        texts, skew_safe_join(members, unresolved_buckets, "bucket", how="left_semi")
    )
    if unresolved_texts.isEmpty():
        return components
    return _merge_linked_components(unresolved_texts, components, similarity)


def _merge_linked_components(
    texts: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge all components that are connected by a near-duplicate pair in `texts`."""
    members = _rare_shingle_buckets(texts, similarity)
    max_pivots = 4
    while not (
        members := _filter_unresolved_members(members, components, similarity)
    ).isEmpty():
        # Pick pivots outside each bucket's largest component, since its members don't need to be
        # compared with each other.
        pivot_group = pmod(xxhash64("doc_id"), lit(max_pivots))
        smallest_member = F.min(
            struct("size", "doc_id", "rest", "component", "bitmap")
        ).alias("chosen")
        pivots = (
            members.where("component != largest")
            .groupBy("bucket", pivot_group)
            .agg(smallest_member)
        )
        bitmap_bound = _overlap_upper_bound(col("bitmap"), col("chosen.bitmap"))
        is_candidate = (
            col("component") != col("chosen.component")
        ) & similarity.is_reached(
            least("rest", "chosen.rest", bitmap_bound), col("size") + col("chosen.size")
        )
        pairs = skew_safe_join(
            members, pivots.select("bucket", "chosen"), "bucket", is_candidate, "inner"
        )
        edges = _verified(
            pairs.withColumn("pivot", col("chosen.doc_id")), texts, similarity
        )
        components = label_components(components.toDF("source", "target").union(edges))
        processed_pivots = pivots.select("bucket", "chosen.doc_id")
        members = members.drop("component", "largest").join(
            processed_pivots, processed_pivots.columns, "left_anti"
        )
        max_pivots *= 4
    return components


def _rare_shingle_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket each text by every shingle that could be the rarest it shares with a near duplicate.

    `rest` counts the text's shingles that are at least as frequent as the `bucket` shingle, which
    is an upper bound on the overlap of such a pair. `bitmap` encodes the text's shingles that also
    occur in another text.
    """
    shingles = texts.mapInArrow(
        partial(_shingle_batches, width=similarity.shingle_words),
        "doc_id long, size long, bucket long",
    )
    shared_shingles = shingles.groupBy("bucket").count().where("count > 1")
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        desc("count"), "bucket"
    )
    doc_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency_rank = dense_rank().over(frequency_window).cast("long").alias("rest")
    bitmap = _build_shingle_bitmap(col("bucket"), doc_window).alias("bitmap")
    return (
        skew_safe_join(shingles, shared_shingles, "bucket", how="inner")
        .select("bucket", "doc_id", "size", frequency_rank, bitmap)
        .where(similarity.is_reached(col("rest"), col("size") + col("rest")))
        .transform(materialize, "rare-shingles")
    )


def _build_shingle_bitmap(shingle: Column, text: WindowSpec) -> Column:
    """Build an XOR bitmap over the `text` window, with each shingle hash toggling one bit.

    Returns a struct of the shingle `count` and the bitmap's 64-bit `words`.
    """
    word_index = pmod(shiftright(shingle, 32), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shingle.bitwiseAND(63).cast("int")
    )
    word_masks = (
        when(word_index == i, bit_mask).otherwise(0) for i in range(_BITMAP_WORDS)
    )
    words = array(*(bit_xor(mask).over(text) for mask in word_masks))
    return struct(count("*").over(text).alias("count"), words.alias("words"))


def _overlap_upper_bound(left: Column, right: Column) -> Column:
    """Bound the overlap using two bitmaps: each differing bit implies a shingle in only one text."""
    xor_words = (
        left["words"][i].bitwiseXOR(right["words"][i]) for i in range(_BITMAP_WORDS)
    )
    return shiftright(
        left["count"] + right["count"] - sum(map(bit_count, xor_words)), 1
    )


def _filter_unresolved_members(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of multi-component buckets, excluding any that cannot meet the threshold."""
    members = _with_component_labels(members, components)
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("n"), F.min("size").alias("size")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        count("*").alias("components"),
        F.max(struct("n", "component"))["component"].alias("largest"),
        F.min("size").alias("least_size"),
    )
    is_candidate = similarity.is_reached(col("rest"), col("size") + col("least_size"))
    unresolved = skew_safe_join(
        members, bucket_stats.where("components > 1"), "bucket", is_candidate, "inner"
    )
    return materialize(unresolved.drop("components", "least_size"), "buckets")


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _select_texts_by_id(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the texts for the candidate ids, deduplicated to avoid fan-out when joining to pairs.

    Materializing the ids first gives Spark their size, so it can avoid shuffling the other texts
    where possible.
    """
    ids = materialize(candidates.select("doc_id").distinct(), "candidates")
    return materialize(
        texts.join(ids, "doc_id", "left_semi").distinct(), "candidate-texts"
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges for the (`doc_id`, `pivot`) pairs whose full shingle sets meet the threshold."""
    # Use a sort-merge join: near duplicates compress so well that their size on disk is not a
    # reliable estimate of their broadcast size.
    texts = texts.hint("merge")
    pairs_with_texts = (
        pairs.select("doc_id", "pivot")
        .distinct()
        .join(texts, "doc_id")
        .toDF("source", "doc_id", "source_text")
        .join(texts, "doc_id")
        .select("source", col("doc_id").alias("target"), "source_text", "text")
    )
    verify = partial(_verify_candidate_pairs, similarity=similarity)
    return materialize(
        pairs_with_texts.mapInArrow(verify, "source long, target long"), "links"
    )


def _sketch(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for docs in batch_slices(batches, _SLICE_BYTES):
        shingles, offsets = hash_shingles(docs["text"], similarity.shingle_words)
        signatures = compute_signatures(
            shingles, offsets, similarity.bands * similarity.band_rows
        )
        band_keys = compute_band_keys(signatures, similarity.bands).ravel()
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "digest": docs["digest"],
                "n_shingles": np.diff(offsets),
                "bands": list_array(
                    band_keys, similarity.bands * np.arange(len(offsets))
                ),
            }
        )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for docs in batch_slices(batches, _SLICE_BYTES):
        shingles, offsets = hash_shingles(docs["text"], width)
        sizes = np.diff(offsets)
        yield pa.record_batch(
            {
                "doc_id": np.repeat(docs["doc_id"].to_numpy(), sizes),
                "size": np.repeat(sizes, sizes),
                "bucket": shingles.view(np.int64),
            }
        )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    get_shingles = lru_cache(maxsize=4)(
        partial(shingle_set, width=similarity.shingle_words)
    )

    def is_near_duplicate(*texts: pa.StringScalar) -> bool:
        left, right = (get_shingles(text.as_buffer().to_pybytes()) for text in texts)
        overlap = len(left & right)
        return overlap > 0 and similarity.is_reached(overlap, len(left) + len(right))

    for pairs in batches:
        match_mask = pa.array(
            map(is_near_duplicate, pairs["source_text"], pairs["text"]), pa.bool_()
        )
        yield pairs.select(["source", "target"]).filter(match_mask)
