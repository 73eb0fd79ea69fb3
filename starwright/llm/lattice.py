"""Sum over all segmentations of words into fixed vocabulary pieces using dynamic programming."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

from starwright.llm.text_arrays import flatten_text_bytes

WORD_START = " "

# Size limit for one lattice, as positions * words * languages.
_LATTICE_CELLS = 1 << 19


class PieceTrie:
    """A trie of byte-reversed pieces, with byte fallback so that any word can be segmented.

    A piece is identified by its node id; 0 means no match and 1 is the root. The trie is pickled as
    its list of pieces and rebuilt once per Python worker.

    Attributes:
        children: Transition table from (node, byte) to child node.
        is_piece: Whether each node represents a complete piece.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        self._pieces = tuple(pieces)
        keys = {bytes([byte]) for byte in range(256)}
        keys.update(piece.encode()[::-1] for piece in self._pieces)
        prefixes = {key[:end] for key in keys for end in range(len(key) + 1)}
        nodes = {prefix: node for node, prefix in enumerate(sorted(prefixes), 1)}
        self.children = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
        for prefix, node in nodes.items():
            if prefix:
                self.children[nodes[prefix[:-1]], prefix[-1]] = node
        self.is_piece = np.array([False, *(prefix in keys for prefix in nodes)])

    def __reduce__(self) -> tuple:
        return _get_cached_trie, (self._pieces,)

    @staticmethod
    def load(path: str | Path) -> PieceTrie:
        """Build a trie from the SentencePiece model's pieces that can occur in lowercase words."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        pieces = (
            model.id_to_piece(n).replace("▁", WORD_START) for n in range(len(model))
        )
        return PieceTrie(
            piece
            for piece in pieces
            if piece.removeprefix(WORD_START).isalpha() and piece == piece.lower()
        )


@lru_cache(maxsize=1)
def _get_cached_trie(pieces: tuple[str, ...]) -> PieceTrie:
    return PieceTrie(pieces)


def log_likelihoods(
    trie: PieceTrie, probabilities: np.ndarray, words: pa.Array
) -> np.ndarray:
    """Return each word's marginal log-likelihood under each column of piece probabilities."""
    result = np.zeros((len(words), probabilities.shape[1]))
    for row_indices, word_bytes in _batch_words_by_length(
        words, probabilities.shape[1]
    ):
        result[row_indices] = np.log(
            _Lattice(trie, probabilities, word_bytes).growth
        ).sum(axis=0)
    return result


def expected_counts(
    trie: PieceTrie, probabilities: np.ndarray, words: pa.Array, occurrences: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count in `words`, weighting segmentations by probability."""
    counts = np.zeros(len(probabilities))
    for row_indices, word_bytes in _batch_words_by_length(words, 1):
        lattice = _Lattice(trie, probabilities[:, None], word_bytes)
        boundary_counts = np.zeros((len(word_bytes) + 1, len(row_indices)))
        boundary_counts[-1] = occurrences[row_indices]
        for end in reversed(range(len(word_bytes))):
            for start, nodes, mass in lattice.pieces_ending_at(end):
                piece_counts = (
                    boundary_counts[end + 1] * (mass / lattice.growth[end])[:, 0]
                )
                np.add.at(counts, nodes, piece_counts)
                boundary_counts[start] += piece_counts
    return counts


class _Lattice:
    """The forward algorithm over equal-length words, with `word_bytes` indexed by position.

    `growth[n]` is the scaling factor at position n: the forward probability of the bytes through n
    divided by that of the bytes before n. Storing ratios instead of probabilities avoids underflow.
    """

    def __init__(
        self, trie: PieceTrie, probabilities: np.ndarray, word_bytes: np.ndarray
    ) -> None:
        self._children = trie.children.ravel()
        self._probabilities = probabilities
        self._letters = word_bytes
        self.growth = np.zeros((*word_bytes.shape, probabilities.shape[1]))
        for end, scale in enumerate(self.growth):
            for _, _, mass in self.pieces_ending_at(end):
                scale += mass

    def pieces_ending_at(
        self, end: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each start position, the words' trie nodes and their contribution to `growth[end]`."""
        nodes = np.ones(self._letters.shape[1], np.intp)
        cumulative_scale = np.ones_like(self.growth[end])
        for start in range(end, -1, -1):
            nodes = self._children.take(nodes << 8 | self._letters[start]).astype(
                np.intp
            )
            if not nodes.any():
                return
            if start < end:
                cumulative_scale *= self.growth[start]
            yield start, nodes, self._probabilities.take(
                nodes, axis=0
            ) / cumulative_scale


def _batch_words_by_length(
    words: pa.Array, num_columns: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of equal-length words as (row indices, `WORD_START`-prefixed bytes)."""
    data, offsets = flatten_text_bytes(words)
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        matching_indices = np.flatnonzero(lengths == length)
        batch_size = max(_LATTICE_CELLS // (num_columns * (length + 1)), 1)
        for start in range(0, len(matching_indices), batch_size):
            row_indices = matching_indices[start : start + batch_size]
            word_bytes = np.full(
                (length + 1, len(row_indices)), ord(WORD_START), np.uint8
            )
            word_bytes[1:] = data[offsets[row_indices] + np.arange(length)[:, None]]
            yield row_indices, word_bytes
