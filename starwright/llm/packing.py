"""Pack documents into training sequences, ordered by a space-filling curve.

Each document's hashed token vector is projected to four dimensions and mapped to a Hilbert key.
The corpus is range-partitioned and sorted by that key, then split into sequences as a single token
stream. Each sequence therefore holds documents adjacent on the curve, and only the last is short.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from starwright.functions.search import count_below, literal_array
from starwright.llm.corpus import select_id_and_text, prepare_workers
from starwright.llm.curve import CURVE_DOCUMENT_SCHEMA, place_documents
from starwright.llm.vocabulary import Vocabulary
from starwright.session import materialize, get_shuffle_partitions

_ID_BYTES = 4

# Range boundaries are chosen from a sample of the keys and embedded in the query plan.
_RANGES_PER_TASK = 8
_MAX_RANGES = 1 << 18
_SAMPLES_PER_RANGE = 16

# Duplicates share a curve key. Salting lets them be spread across multiple ranges.
_SALT_BITS = 20


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 1024,
    end_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split it into pieces at sequence boundaries.

    A piece has `doc_id`, `start` (in its document), `length`, `ids` (little-endian 32-bit),
    `doc_tokens`, `sequence_id` (zero-based), `offset` (in its sequence) and `curve_key`. The result
    does not depend on how the input is partitioned.

    Null or empty text yields only `end_id`, and long texts span multiple sequences. Documents with
    the same curve key are ordered by a hash of their ID. Every row is packed, including those with
    null or duplicate IDs. Empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    tokenize_and_key = partial(
        place_documents, vocabulary=vocabulary, end_id=end_id, seed=seed
    )
    tokenized_docs = materialize(
        select_id_and_text(docs).mapInArrow(tokenize_and_key, CURVE_DOCUMENT_SCHEMA),
        "tokens",
    )

    doc_start = col("position")
    doc_end = col("position") + col("doc_tokens")
    sequence_ids = expr(
        f"sequence(position DIV {sequence_length},"
        f" (position + doc_tokens - 1) DIV {sequence_length})"
    )
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(doc_start, sequence_start)
    start_in_doc = piece_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - piece_start
    ids = substring(
        "ids",
        (start_in_doc * _ID_BYTES + 1).cast("int"),
        (length * _ID_BYTES).cast("int"),
    )
    return (
        _with_positions(tokenized_docs)
        .withColumn("sequence_id", explode(sequence_ids))
        .select(
            "doc_id",
            start_in_doc.alias("start"),
            length.alias("length"),
            ids.alias("ids"),
            "doc_tokens",
            "sequence_id",
            (piece_start - sequence_start).alias("offset"),
            "curve_key",
        )
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, `ids` and its pieces' `doc_ids` and `offsets`.

    Token IDs are padded to `sequence_length` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded_ids = rpad(ids, sequence_length * _ID_BYTES, padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _with_positions(tokenized_docs: DataFrame) -> DataFrame:
    """Range-partition and sort documents, adding each one's starting `position` in the token stream.

    Range boundaries and totals use only the narrow columns, so token IDs are shuffled just once.
    """
    salt = pmod(xxhash64("doc_id"), lit(1 << _SALT_BITS))
    keyed_docs = tokenized_docs.withColumn(
        "sort_key", shiftleft("curve_key", _SALT_BITS) + salt
    )
    bounds = _range_bounds(keyed_docs.select("sort_key"))
    range_index = count_below(
        col("sort_key"), literal_array(bounds, "long"), len(bounds)
    )
    bucketed_docs = keyed_docs.withColumn("range", range_index)

    range_totals = dict(bucketed_docs.groupBy("range").sum("doc_tokens").collect())
    range_offsets = accumulate(
        (range_totals.get(i, 0) for i in range(len(bounds))), initial=0
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("sort_key", "doc_id", "ids")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset_in_range = F.sum("doc_tokens").over(cumulative_window) - col("doc_tokens")
    return bucketed_docs.withColumn(
        "position", get(literal_array(range_offsets, "long"), "range") + offset_in_range
    )


def _range_bounds(keys: DataFrame) -> list[int]:
    """Sample boundaries that split the keys into roughly equal ranges. They do not affect packing."""
    num_ranges = min(
        _RANGES_PER_TASK * get_shuffle_partitions(keys.sparkSession), _MAX_RANGES
    )
    sample_hash = pmod(xxhash64("sort_key"), lit(max(keys.count(), 1)))
    sample = (
        keys.where(sample_hash < num_ranges * _SAMPLES_PER_RANGE)
        .distinct()
        .toArrow()["sort_key"]
    )
    return sample.sort().to_numpy()[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].tolist()
