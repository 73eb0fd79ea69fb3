"""A public byte-level BPE vocabulary, applied to Arrow columns inside tasks."""

from __future__ import annotations

import base64
import json
import os
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from starwright.llm.text_arrays import (
    SPACE,
    binary_array,
    mark_run_boundaries,
    classify_characters,
    list_array,
    list_offsets,
    flatten_text_bytes,
)

# The English endings that form a pre-token together with the apostrophe before them.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# No pre-token has a space after a visible character, so none contains this.
_SEPARATOR = "| |"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """A file in `folder`, or else in the folder that the variable TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def pre_tokenize(texts: pa.Array) -> pa.ListArray:
    r"""The matches in each text of the usual split pattern of byte-level BPE:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
    """
    data, offsets = flatten_text_bytes(texts)
    kinds = classify_characters(data)
    starts = mark_run_boundaries(kinds, offsets)

    # The last white space before a word leaves its run. If it is a blank, it joins the word.
    ends_space = starts[1:] & (kinds == SPACE)
    ends_space[offsets[offsets > 0] - 1] = False
    last = np.flatnonzero(ends_space)
    starts[last[data[last] == ord(" ")] + 1] = False
    while (is_continuation := data[last] & 0xC0 == 0x80).any():
        last -= is_continuation
    starts[last] = True

    quotes = np.flatnonzero(starts[:-1] & (data == ord("'")))
    room = offsets[np.searchsorted(offsets, quotes, "right")] - quotes
    for ending in CONTRACTIONS:
        found = quotes[room > len(ending)]
        for distance, letter in enumerate(ending, 1):
            found = found[data[found + distance] == letter]
        starts[found + 1] = False
        starts[found + 1 + len(ending)] = True

    cuts = np.flatnonzero(starts)
    return list_array(binary_array(data, cuts), np.searchsorted(cuts, offsets))


def gather_token_ids(
    word_ids: pa.ListArray, words: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """The token ids of texts whose `words`, between `offsets`, are indexes into `word_ids`."""
    ids = word_ids.take(words)
    return list_array(ids.flatten(), list_offsets(ids)[offsets])


def decode_token_ids(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """Join each id to its row of the token-byte table, and concatenate the bytes of each list."""
    data, token_offsets = flatten_text_bytes(token_bytes.take(ids.flatten()))
    return binary_array(data, token_offsets[list_offsets(ids)])


class Vocabulary:
    """Tokens whose ids are their merge ranks.

    It travels to tasks as the content of its file, and each Python worker parses it once.
    """

    def __init__(self, content: bytes) -> None:
        self._content = content

    def __reduce__(self) -> tuple:
        return _get_cached_vocabulary, (self._content,)

    @staticmethod
    def load(path: str | Path) -> Vocabulary:
        """Read a tiktoken rank file, or the JSON file of a byte-level BPE tokenizer."""
        return Vocabulary(Path(path).read_bytes())

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The token-byte table, in which a token's row number is its id."""
        parse = (
            _parse_json_ranks
            if self._content.lstrip().startswith(b"{")
            else _parse_tiktoken_ranks
        )
        by_id = {rank: token for token, rank in parse(self._content).items()}
        return pa.array(
            [by_id.get(rank, b"") for rank in range(max(by_id) + 1)], pa.binary()
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        tokens = self.token_bytes.to_pylist()
        return tiktoken.Encoding(
            "whole words",
            pat_str="(?s).+",
            mergeable_ranks={token: rank for rank, token in enumerate(tokens) if token},
            special_tokens={_SEPARATOR: len(tokens)},
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """The token ids of each pre-token."""
        separated, _ = flatten_text_bytes(
            pc.binary_join_element_wise(words, b"", _SEPARATOR.encode())
        )
        ids = self._merger.encode_to_numpy(
            separated.tobytes().decode(), allowed_special="all"
        )
        is_token = ids != len(self.token_bytes)
        ends = np.flatnonzero(~is_token) - np.arange(len(words))
        return list_array(ids[is_token].view(np.int32), np.concatenate([[0], ends]))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text. Strings that look like special tokens are ordinary text."""
        words = pre_tokenize(texts)
        distinct = words.flatten().dictionary_encode()
        word_ids = self.encode_words(distinct.dictionary)
        return gather_token_ids(
            word_ids, distinct.indices.to_numpy(), list_offsets(words)
        )


@lru_cache(maxsize=1)
def _get_cached_vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


def _parse_tiktoken_ranks(content: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _parse_json_ranks(content: bytes) -> dict[bytes, int]:
    """Such files write visible bytes as themselves, and the others as characters from U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    stand_ins = dict(enumerate(sorted(set(range(256)) - set(visible)), 256))
    tokenizer = json.loads(content)
    special = {token["id"] for token in tokenizer["added_tokens"]}
    return {
        token.translate(stand_ins).encode("latin-1"): rank
        for token, rank in tokenizer["model"]["vocab"].items()
        if rank not in special
    }
