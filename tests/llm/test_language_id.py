"""Tests the forward algorithm against brute force, and language ID on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from starwright.llm.lattice import PieceTrie, expected_counts, log_likelihoods
from starwright.llm.queries import language_predictions
from tests.comparing import row_multiset, collect_tuples
from tests.llm.corpora import documents, edge_case_rows, provided

PIECES = [" a", " ab", "ab", "aba", "ba", "é", "bé"]
WORDS = [b"ababa", b"b", "abé".encode(), b"xbaab"]

# Synthetic training data.
LABELLED_DOCS = [
    (100, "the weather was nothing like what they thought", "en"),
    (101, "das Wetter war überhaupt nicht so schön", "de"),
    (102, "unlabelled", None),
    (103, None, "fr"),
]


def find_trie_node(trie: PieceTrie, piece: bytes) -> int:
    node = 1
    for byte in reversed(piece):
        node = trie.children[node, byte]
    return node


def enumerate_segmentations(trie: PieceTrie, word: bytes) -> list[list[int]]:
    splits = [
        (find_trie_node(trie, word[:end]), word[end:])
        for end in range(1, len(word) + 1)
    ]
    valid_splits = [(node, rest) for node, rest in splits if trie.is_piece[node]]
    return (
        [
            [node, *tail]
            for node, rest in valid_splits
            for tail in enumerate_segmentations(trie, rest)
        ]
        if word
        else [[]]
    )


def test_likelihoods_and_expected_counts_match_brute_force():
    trie = PieceTrie(PIECES)
    probabilities = np.random.default_rng(0).random(len(trie.is_piece)) * trie.is_piece
    likelihoods = []
    counts = np.zeros(len(probabilities))
    for occurrences, word in enumerate(WORDS, 1):
        weighted_paths = [
            (path, probabilities[path].prod())
            for path in enumerate_segmentations(trie, b" " + word)
        ]
        likelihoods.append(sum(weight for _, weight in weighted_paths))
        for path, weight in weighted_paths:
            np.add.at(counts, path, occurrences * weight / likelihoods[-1])
    words = pa.array(WORDS)
    assert np.allclose(
        log_likelihoods(trie, probabilities[:, None], words).T, np.log(likelihoods)
    )
    assert np.allclose(
        expected_counts(trie, probabilities, words, np.arange(1, 5)), counts
    )


def test_long_low_probability_word_does_not_underflow():
    trie = PieceTrie([])
    actual = log_likelihoods(
        trie, 1e-9 * trie.is_piece[:, None], pa.array([b"x" * 255])
    )
    assert actual.item() == pytest.approx(256 * math.log(1e-9))


def test_predicts_language_of_held_out_documents(spark, tables):
    languages = {doc["doc_id"]: doc["lang"] for doc in provided(tables("sf0.01"))}
    rows = language_predictions(spark, tables("sf0.01")).collect()
    assert len(rows) == len(languages) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_edge_cases_are_classified_using_full_text(spark, trie):
    model = train_language_model(documents(spark, LABELLED_DOCS, ", lang string"), trie)
    assert model.languages == ("de", "en")
    rows = [
        *edge_case_rows(),
        (60, "12 + 3 ..."),
        (61, "the weather " * 500 + "NICHT SCHÖN " * 5000),
    ]
    docs_df = documents(spark, rows)
    predictions = collect_tuples(identify_languages(docs_df, model))
    assert Counter(row[0] for row in predictions) == Counter(row[0] for row in rows)
    assert {row for row in predictions if row[1] == "und"} == {
        (n, "und", 0) for n in (0, 1, 2, 60)
    }
    assert (61, "de", 1) in predictions
    german_df = filter_by_language(docs_df, model, ["de"], min_score=0.9)
    assert german_df.dtypes == docs_df.dtypes
    expected = Counter(
        row[:1] for row in predictions if row[1] == "de" and row[2] >= 0.9
    )
    assert row_multiset(german_df.select("doc_id")) == expected


def test_tie_predicts_first_language_and_is_filtered_out(spark, trie):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")], ", lang string")
    model = train_language_model(docs_df, trie, iterations=1)
    assert sorted(collect_tuples(identify_languages(docs_df, model))) == [
        (1, "a", 0.5),
        (2, "a", 0.5),
    ]
    assert filter_by_language(docs_df, model).isEmpty()


def test_empty_training_set_predicts_undetermined(spark, trie):
    empty_df = documents(spark, [], ", lang string")
    model = train_language_model(empty_df, trie)
    assert filter_by_language(empty_df, model).isEmpty()
    assert collect_tuples(
        identify_languages(documents(spark, [(1, "text")]), model)
    ) == [(1, "und", 0)]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark, trie):
    rows = [
        (1, "text", None),
        (2, "12 + 3", None),
        (3, None, None),
        (4, "日本語", None),
    ]
    docs_df = documents(spark, rows, ", lang string")
    model = train_language_model(docs_df, trie)
    assert sorted(
        collect_tuples(filter_by_language(docs_df, model).select("doc_id"))
    ) == [(1,), (4,)]
    assert filter_by_language(docs_df, model, ["en"]).isEmpty()
