"""Word shingling and SuperMinHash signatures (Ertl, "SuperMinHash", 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwright.llm.text_arrays import (
    mark_run_boundaries,
    hash_words,
    list_offsets,
    lengths_to_offsets,
    extract_runs,
    flatten_text_bytes,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_FRACTION_BITS = 40
_UNSET = np.iinfo(np.uint64).max


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of `width`-word shingles, with A-Z lowercased.

    A text shorter than `width` words yields one shingle, or none if it has no words.
    """
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit hashes of each text's `shingle_set`, and per-text offsets."""
    data, offsets = flatten_text_bytes(pc.ascii_lower(texts))
    words = extract_runs(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    encoded_words = words.flatten().dictionary_encode()
    offsets = list_offsets(words)
    word_hashes = hash_words(encoded_words.dictionary)[encoded_words.indices.to_numpy()]

    # Zero padding stops windows from crossing texts and completes a short text's single shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes *= _GOLDEN_GAMMA
        window_hashes += padded[shift : shift + len(window_hashes)]
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = offsets[:-1] + width * np.arange(len(texts))
    sorted_hashes = np.concatenate(
        [np.sort(window_hashes[i : i + n]) for i, n in zip(starts, shingle_counts)]
    )
    is_first = mark_run_boundaries(sorted_hashes, lengths_to_offsets(shingle_counts))[
        :-1
    ]
    return (
        sorted_hashes[is_first],
        lengths_to_offsets(is_first)[lengths_to_offsets(shingle_counts)],
    )


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of `size` values for each set of elements delimited by `offsets`.

    Each element permutes the signature slots and generates the candidate value `rank + fraction`
    for the slot at each rank; each slot keeps its minimum. An element thus generates only one value
    below 1, which reduces variance compared with independent hashes. The Fisher-Yates shuffles are
    vectorized across elements, and a set stops early once no later rank can lower any of its values.
    """
    signatures = np.full((len(offsets) - 1, size), _UNSET)
    set_ids = np.repeat(np.arange(len(signatures)), np.diff(offsets))
    rng_states = _mix64(elements)
    slots, candidates = _draw_slot_and_value(rng_states, 0, size)
    np.minimum.at(signatures.ravel(), set_ids * size + slots, candidates)

    # Large sets are already complete, so only store permutations for elements of the remaining sets.
    is_incomplete = (signatures == _UNSET).any(axis=1)
    is_active = is_incomplete[set_ids]
    set_ids = set_ids[is_active]
    rng_states = rng_states[is_active]
    slots = slots[is_active]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(set_ids)
    )
    starts = np.arange(len(set_ids)) * size
    permutations[starts + slots] = 0
    for rank in range(1, size):
        if not len(set_ids):
            break
        swap_indices, candidates = _draw_slot_and_value(rng_states, rank, size)
        swap_indices += starts
        np.minimum.at(
            signatures.ravel(), set_ids * size + permutations[swap_indices], candidates
        )
        permutations[swap_indices] = permutations[starts + rank]
        is_incomplete[is_incomplete] = (signatures[is_incomplete] == _UNSET).any(axis=1)
        is_active = is_incomplete[set_ids]
        set_ids = set_ids[is_active]
        rng_states = rng_states[is_active]
        starts = starts[is_active]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each band."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for row in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = _mix64(keys * _GOLDEN_GAMMA + row)
    return keys.view(np.int64)


def _draw_slot_and_value(
    rng_states: np.ndarray, rank: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Advance each RNG in place; return an index in [rank, size) and a fixed-point candidate value."""
    rng_states += _GOLDEN_GAMMA
    bits = _mix64(rng_states)
    slot_offsets = (bits >> _FRACTION_BITS) * (size - rank) >> 64 - _FRACTION_BITS
    return (
        slot_offsets.view(np.int64) + rank,
        bits & (1 << _FRACTION_BITS) - 1 | rank << _FRACTION_BITS,
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values = values ^ values >> shift
        values *= multiplier
    return values ^ values >> 31
