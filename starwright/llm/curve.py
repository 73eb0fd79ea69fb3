"""Map documents onto a Hilbert curve so that documents with similar tokens get nearby keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starwright.llm.text_arrays import batch_slices, binary_array, list_offsets
from starwright.llm.vocabulary import Vocabulary

NUM_FEATURES = 512
NUM_DIMENSIONS = 4
BITS_PER_DIMENSION = 8
CURVE_DOCUMENT_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"

_SLICE_BYTES = 6 << 20


def place_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document, append `end_id`, and compute its Hilbert curve key."""
    rng = np.random.RandomState(seed)
    signed_features = rng.randint(
        2 * NUM_FEATURES, size=len(vocabulary.token_bytes), dtype=np.int32
    )
    projection = rng.choice([-1, 1], size=(NUM_FEATURES, NUM_DIMENSIONS))
    for docs in batch_slices(batches, _SLICE_BYTES):
        encoded = vocabulary.encode(docs["text"])
        ids = encoded.flatten().to_numpy()
        offsets = list_offsets(encoded)
        coordinates = _project_to_grid(
            _build_hashed_vectors(signed_features[ids], offsets), projection
        )
        ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False)
        offsets_with_eos = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "curve_key": hilbert_keys(coordinates, BITS_PER_DIMENSION),
                "doc_tokens": np.diff(offsets_with_eos),
                "ids": binary_array(
                    ids_with_eos.view(np.uint8),
                    offsets_with_eos * ids_with_eos.itemsize,
                ),
            }
        )


def _build_hashed_vectors(
    signed_features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return signed feature counts, square-root scaled so that stop words do not dominate.

    Values are rounded to integers so that a document's key does not depend on the rest of its batch.
    """
    doc_features = np.split(signed_features, offsets[1:-1])
    counts = np.array(
        [
            np.bincount(features, minlength=2 * NUM_FEATURES)
            for features in doc_features
        ],
        np.int32,
    )
    signed_counts = counts[:, :NUM_FEATURES] - counts[:, NUM_FEATURES:]
    return np.sign(signed_counts) * np.rint(8 * np.sqrt(np.abs(signed_counts))).astype(
        np.int64
    )


def _project_to_grid(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Normalize and project vectors, then map the near-Gaussian results uniformly onto the grid."""
    norms = np.sqrt(np.maximum((vectors**2).sum(axis=1, keepdims=True), 1))
    cdf_values = 1 / (1 + np.exp(-1.7 * (vectors @ projection) / norms))
    return np.minimum(
        cdf_values * 2**BITS_PER_DIMENSION, 2**BITS_PER_DIMENSION - 1
    ).astype(np.int64)


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `coordinates`, whose values must be below `2**bits`.

    This follows Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coordinates.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
