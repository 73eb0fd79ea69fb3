"""Tests that packing emits each token once, leaves no gaps and follows Hilbert curve order."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from starwright.llm.curve import hilbert_keys
from starwright.llm.packing import assemble_sequences, pack_documents
from starwright.llm.queries import BPE_TOKENIZER, packed_pieces
from starwright.llm.vocabulary import resolve_tokenizer_path
from tests.comparing import row_multiset, collect_tuples
from tests.llm.corpora import documents, edge_case_rows, provided


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BPE_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)


def sort_in_stream_order(pieces_df) -> list:
    sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 1024)
        assert 0 < piece.length <= 1024 - piece.offset
        position += piece.length
    return sorted_pieces


def test_edge_cases_round_trip_through_contiguous_token_stream(
    spark, vocabulary, ids_of
):
    pieces = sort_in_stream_order(
        pack_documents(documents(spark, edge_case_rows()), vocabulary)
    )
    assert all(prev.curve_key <= curr.curve_key for prev, curr in pairwise(pieces))
    reassembled = []
    for piece in pieces:
        if piece.start == 0:
            reassembled.append((piece.doc_id, piece.doc_tokens))
        reassembled[-1] += tuple(np.frombuffer(piece.ids, "<u4"))
    expected = [
        (doc_id, len(ids := ids_of(text)), *ids) for doc_id, text in edge_case_rows()
    ]
    assert Counter(reassembled) == Counter(expected)


def test_report_covers_all_tokens_and_clusters_similar_documents(spark, tables, ids_of):
    docs = {doc["doc_id"]: doc for doc in provided(tables("sf0.01"))}
    token_ids = {
        doc_id: np.array(ids_of(doc["text"]), "<u4") for doc_id, doc in docs.items()
    }
    pieces = sort_in_stream_order(packed_pieces(spark, tables("sf0.01")))
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    languages = [docs[piece.doc_id]["lang"] for piece in pieces if piece.start == 0]
    random_baseline = sum(
        (count / len(docs)) ** 2 for count in Counter(languages).values()
    )
    assert (
        np.mean([prev == curr for prev, curr in pairwise(languages)])
        > random_baseline + 0.25
    )


def test_layout_is_independent_of_partitioning(spark, strained, vocabulary):
    rows = [(n, "tied " * 30 if n % 3 == 0 else f"text {n} " * n) for n in range(200)]
    default_df, strained_df = (
        pack_documents(documents(s, rows), vocabulary) for s in (spark, strained)
    )
    assert row_multiset(default_df) == row_multiset(strained_df)


@pytest.mark.parametrize(
    ("words", "last"), [(10, [257, 257, 0, 7, 7, 7, 7, 7]), (9, [257, 0])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, words, last
):
    pieces_df = pack_documents(
        documents(spark, [(1, " a" * words)]), vocabulary, sequence_length=8
    )
    sequences_df = (
        assemble_sequences(pieces_df, 8, pad_id=7).orderBy("sequence_id").select("ids")
    )
    actual = [
        np.frombuffer(ids, "<u4").tolist() for (ids,) in collect_tuples(sequences_df)
    ]
    assert actual == [[257] * 8, last]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()
