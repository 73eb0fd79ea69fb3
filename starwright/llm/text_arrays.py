"""Vectorized word splitting for Arrow text columns, without creating a Python object per word."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

OTHER, LETTER, NUMBER, SPACE = range(4)

# Minimum size counted per row, so that slices of empty strings are also bounded.
_ROW_BYTES = 1024


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive `(start, length)` row ranges of bounded total size.

    Each range fits within `limit`, not counting its first row.
    """
    cumulative_sizes = np.cumsum(np.maximum(sizes, _ROW_BYTES), dtype=np.int64)
    if len(cumulative_sizes):
        bounds = np.linspace(
            0, cumulative_sizes[-1], -(-cumulative_sizes[-1] // limit) + 1
        )
        for start, end in pairwise(
            np.unique(np.searchsorted(cumulative_sizes, bounds, "right")).tolist()
        ):
            yield start, end - start


def text_slices(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield slices of about `limit` bytes without splitting any individual text."""
    for start, length in bounded_ranges(pc.binary_length(texts).to_numpy(), limit):
        yield texts.slice(start, length)


def batch_slices(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `limit` bytes in the `text` column."""
    for batch in batches:
        for start, length in bounded_ranges(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, length)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], row_threshold: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last have more than `row_threshold` rows."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count > row_threshold:
            yield pa.concat_batches(buffered)
            buffered, row_count = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte array and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with `data`. Inverse of `flatten_text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets that delimit each list in `lists.flatten()`."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


@cache
def _build_char_class_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(characters), OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with its character's class: letter, number, space or other."""
    table = _build_char_class_table()
    char_classes = np.frombuffer(
        bytearray(data).translate(table[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_widths = 2 + (code_points >= 0x800).astype(np.int8) + (code_points >= 0x10000)
    char_classes[non_ascii] = np.repeat(table[code_points], byte_widths)
    return char_classes


def mark_run_boundaries(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each text or run of equal values, plus the end offset."""
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    return is_boundary


def extract_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    mask: np.ndarray,
    max_length: int | None = None,
) -> pa.ListArray:
    """Extract each text's runs of bytes selected by `mask`, splitting runs over `max_length`."""
    bounds = np.flatnonzero(mark_run_boundaries(mask, offsets))
    if max_length and len(long_runs := np.flatnonzero(np.diff(bounds) > max_length)):
        splits = [
            np.arange(bounds[run] + max_length, bounds[run + 1], max_length)
            for run in long_runs
        ]
        bounds = np.sort(np.concatenate([bounds, *splits]))
    is_word = mask[bounds[:-1]]
    words = binary_array(data, bounds).filter(is_word)
    return list_array(
        words, lengths_to_offsets(is_word)[np.searchsorted(bounds, offsets)]
    )
