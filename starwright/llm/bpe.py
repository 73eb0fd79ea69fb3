"""Byte-level BPE tokenization using a global shuffle of distinct words.

1. Each block of documents is split into pre-tokens and dictionary-encoded into its distinct words
   and a *layout*, which maps each position to a word.
2. The words are hash-partitioned into shards. Each distinct word in the corpus is encoded once by
   its shard, which joins the token ids back to every block containing the word.
3. The token ids are shuffled back to their blocks and reassembled in order using the layout.

Words are deduplicated per block before the shuffle, so frequent words do not cause skew. Words,
ids and positions are shuffled as compressed columns, since a Spark row for each would be ten times
the size of the text. A block's layout is split evenly across its shard payloads.

Decoding joins the ids to the token-byte table, and concatenates each document's bytes.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from starwright.llm.corpus import select_id_and_text, prepare_workers
from starwright.llm.text_arrays import (
    batch_slices,
    binary_array,
    bounded_ranges,
    hash_words,
    list_array,
    list_offsets,
    lengths_to_offsets,
    flatten_text_bytes,
)
from starwright.llm.vocabulary import (
    Vocabulary,
    decode_token_ids,
    pre_tokenize,
    gather_token_ids,
)
from starwright.session import get_shuffle_partitions

_SLICE_BYTES = 2 << 20
_SLICE_ITEMS = 400_000
_SHARD_PAYLOAD_SCHEMA = "block long, shard int, layout binary, content binary"
_HEADER = struct.Struct("<BI")

# Every block sends a payload to every shard. If the shard count scaled with the block count, the
# payload count would be quadratic in corpus size, while distinct words grow only sublinearly.
_MAX_DEFAULT_SHARDS = 4096


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = 32 << 20,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each full text without special tokens, returning `doc_id` and `token_ids`.

    Null or empty text yields no tokens. Rows with a null or duplicate id are encoded normally, and
    empty input yields no rows. A block holds about `block_bytes` of text, or one longer document.
    Each of the `shards` keeps its distinct words in memory. The default is one shard per shuffle
    partition, capped at 4096, which covers ten billion words at 2.5 million per shard.
    """
    prepare_workers(docs_df.sparkSession)
    shards = shards or min(
        get_shuffle_partitions(docs_df.sparkSession), _MAX_DEFAULT_SHARDS
    )

    def reassemble_block(
        payloads: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _reassemble_documents(pa.Table.from_batches(payloads).sort_by("shard"))

    return (
        select_id_and_text(docs_df)
        # Sort so that a retried task builds the same blocks regardless of input row order.
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_explode_blocks, shards=shards, block_bytes=block_bytes),
            _SHARD_PAYLOAD_SCHEMA,
        )
        .repartitionById(shards, "shard")
        .mapInArrow(
            partial(_encode_shard, vocabulary=vocabulary), _SHARD_PAYLOAD_SCHEMA
        )
        .groupBy("block")
        .applyInArrow(reassemble_block, "doc_id long, token_ids array<int>")
    )


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids to bytes, adding or replacing the `decoded` column.

    The token-byte table is only vocabulary-sized, so each task uses a local copy and no shuffle is
    needed. A null list or id yields no bytes; an out-of-range id fails the job.
    """
    prepare_workers(df.sparkSession)

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        row_ranges = bounded_ranges(np.diff(list_offsets(id_lists)), _SLICE_ITEMS)
        return pa.concat_arrays(
            [
                decode_token_ids(id_lists.slice(*row_range), vocabulary.token_bytes)
                for row_range in row_ranges
            ]
        )

    return df.withColumn("decoded", decode_batch(coalesce(col(ids_column), array())))


def _explode_blocks(
    batches: Iterator[pa.RecordBatch], shards: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, slices in enumerate(
        _iter_blocks(batches, block_bytes), first_block_id
    ):
        yield _explode_block(slices, block_id, shards)
        slices.clear()
        pa.default_memory_pool().release_unused()


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    slices, buffered_bytes = [], 0
    for batch in batch_slices(batches, min(block_bytes, _SLICE_BYTES)):
        slices.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield slices
            slices, buffered_bytes = [], 0
    if slices:
        yield slices


def _explode_block(
    slices: Sequence[pa.RecordBatch], block_id: int, shards: int
) -> pa.RecordBatch:
    """Hash-partition a block's distinct words into one payload row per shard."""
    distinct_words, word_indices, word_counts = _deduplicate_pretokens(slices)
    shard_ids = (hash_words(distinct_words) % np.uint64(shards)).astype(np.int32)

    # Assign the lowest indices to the most frequent words so that the layout compresses well.
    frequency_order = np.lexsort(
        (shard_ids, -np.bincount(word_indices, minlength=len(distinct_words)))
    )
    word_ranks = np.argsort(frequency_order).astype(np.int32)
    distinct_words = distinct_words.take(frequency_order)
    shard_ids = shard_ids[frequency_order]

    doc_ids = pa.concat_arrays([batch["doc_id"] for batch in slices])
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False).view(np.int8)
    layout = _compress_columns(
        doc_ids.fill_null(0).to_numpy(),
        null_mask,
        word_counts,
        shard_ids,
        word_ranks[word_indices],
    )
    words_by_shard = distinct_words.take(np.argsort(shard_ids, kind="stable"))
    shard_ranges = pairwise(
        lengths_to_offsets(np.bincount(shard_ids, minlength=shards))
    )
    word_buffers = (
        flatten_text_bytes(words_by_shard[start:end]) for start, end in shard_ranges
    )
    return pa.record_batch(
        {
            "block": np.full(shards, block_id),
            "shard": np.arange(shards, dtype=np.int32),
            "layout": binary_array(
                layout, np.arange(shards + 1) * len(layout) // shards
            ),
            "content": [
                _compress_columns(data, np.diff(offsets).astype(np.int32))
                for data, offsets in word_buffers
            ],
        }
    )


def _deduplicate_pretokens(
    slices: Sequence[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode pre-tokens, returning the dictionary, indices and per-document counts."""
    chunks = [pre_tokenize(batch["text"]) for batch in slices]
    words = pa.chunked_array([chunk.flatten() for chunk in chunks])
    words = words.dictionary_encode().combine_chunks()
    word_counts = np.concatenate([np.diff(list_offsets(chunk)) for chunk in chunks])
    return words.dictionary, words.indices.to_numpy(), word_counts


def _encode_shard(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Replace the words in each payload with their token ids."""
    cached_words = pa.array([], pa.binary())
    cached_token_ids = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        payload_words = [
            binary_array(data, lengths_to_offsets(lengths))
            for data, lengths in map(_decompress_columns, batch["content"].to_pylist())
        ]
        # Cached words come first so they keep their dictionary indices; only new words are tokenized.
        all_words = pa.concat_arrays([cached_words, *payload_words]).dictionary_encode()
        new_token_ids = vocabulary.encode_words(
            all_words.dictionary[len(cached_words) :]
        )
        cached_token_ids = pa.concat_arrays([cached_token_ids, new_token_ids])
        encoded_payloads = []
        for start, end in pairwise(
            len(cached_words)
            + lengths_to_offsets([len(words) for words in payload_words])
        ):
            token_ids = cached_token_ids.take(all_words.indices[start:end])
            encoded_payloads.append(
                _compress_columns(
                    token_ids.flatten().to_numpy(), np.diff(list_offsets(token_ids))
                )
            )
        cached_words = all_words.dictionary
        yield batch.drop_columns("content").append_column(
            "content", pa.array(encoded_payloads)
        )


def _reassemble_documents(payloads: pa.Table) -> Iterator[pa.RecordBatch]:
    """Rebuild a block's tokenized documents from its payloads, which must be sorted by shard."""
    layout = b"".join(payloads["layout"].to_pylist())
    doc_ids, null_mask, word_counts, shard_ids, word_indices = _decompress_columns(
        layout
    )
    shard_results = map(_decompress_columns, payloads["content"].to_pylist())
    doc_ids = pa.array(doc_ids, mask=null_mask.astype(bool))
    token_ids_by_shard = [
        list_array(token_ids, lengths_to_offsets(lengths))
        for token_ids, lengths in shard_results
    ]
    token_ids_by_word = pa.concat_arrays(token_ids_by_shard).take(
        np.argsort(np.argsort(shard_ids, kind="stable"))
    )
    offsets = lengths_to_offsets(word_counts)
    for start, length in bounded_ranges(word_counts, _SLICE_ITEMS):
        slice_offsets = offsets[start : start + length + 1]
        token_ids = gather_token_ids(
            token_ids_by_word,
            word_indices[slice_offsets[0] : slice_offsets[-1]],
            slice_offsets - slice_offsets[0],
        )
        yield pa.record_batch(
            {"doc_id": doc_ids.slice(start, length), "token_ids": token_ids}
        )


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Split integer columns into byte planes and compress them with Zstandard."""
    buffer = io.BytesIO()
    with zstandard.ZstdCompressor().stream_writer(buffer, closefd=False) as stream:
        for column in columns:
            stream.write(_HEADER.pack(column.itemsize, len(column)))
            for byte_plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
                stream.write(byte_plane.tobytes())
                stream.flush()
    return buffer.getvalue()


def _decompress_columns(content: bytes) -> list[np.ndarray]:
    stream = io.BufferedReader(zstandard.ZstdDecompressor().stream_reader(content))
    columns = []
    while header := stream.read(_HEADER.size):
        item_size, length = _HEADER.unpack(header)
        column = np.empty(length, f"i{item_size}")
        for byte_plane in column.view(np.uint8).reshape(-1, item_size).T:
            byte_plane[:] = np.frombuffer(stream.read(length), np.uint8)
        columns.append(column)
    return columns
