"""Fixtures for the public tokenizer vocabularies shared by the corpus tests."""

from __future__ import annotations

import pytest

from starwright.llm.lattice import PieceTrie
from starwright.llm.queries import BPE_RANKS, WORD_PIECES
from starwright.llm.vocabulary import Vocabulary, resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(resolve_tokenizer_path(BPE_RANKS))


@pytest.fixture(scope="session")
def trie() -> PieceTrie:
    return PieceTrie.load(resolve_tokenizer_path(WORD_PIECES))
