"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import near_dedup, superminhash
from starwright.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from starwright.llm.superminhash import hash_shingles, shingle_set, compute_signatures
from starwright.llm.union_find import label_components
from tests.building import make_df
from tests.comparing import row_multiset, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, edge_case_rows, generate_prose


def brute_force_near_dedup(rows) -> Counter:
    shingle_sets = [
        (doc_id, shingle_set((text or "").encode(), 5)) for doc_id, text in rows
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        overlap = len(left_set & right_set)
        if (
            None not in (left_id, right_id)
            and overlap
            and 7 * overlap >= 3 * (len(left_set) + len(right_set))
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (i, len(shingles), min(groups[i]), i == min(groups[i]))
        for i, shingles in shingle_sets
    )


def make_numbered_text(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    chain = [
        (100 + n, make_numbered_text(10 * n, 10 * n + 104)) for n in reversed(range(12))
    ]
    at_threshold = [
        (200, make_numbered_text(0, 104, "a")),
        (201, make_numbered_text(0, 79, "a")),
    ]
    below_threshold = [
        (202, make_numbered_text(0, 104, "b")),
        (203, make_numbered_text(0, 78, "b")),
    ]
    short_rows = [
        (300, "Two  WORDS"),
        (301, "two\nwords"),
        (302, "ÉTÉ"),
        (303, "été"),
        (304, ""),
    ]
    rows = [
        *edge_case_rows(),
        *chain,
        *at_threshold,
        *below_threshold,
        *short_rows,
        (None, "two words"),
    ]
    docs_df = documents(spark, rows)
    expected = brute_force_near_dedup(rows)
    assert {(201, 75, 200, False), (203, 74, 203, True), (111, 100, 100, False)} <= set(
        expected
    )
    assert row_multiset(mark_near_duplicates(docs_df)) == expected
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert row_multiset(deduped_df.select("doc_id")) == Counter(
        row[:1] for row in expected.elements() if row[3]
    )


def test_many_variants_near_threshold_match_brute_force(strained):
    rng = random.Random(0)
    rows = []
    for doc_id in range(120):
        words = make_numbered_text(0, 80).split()
        for _ in range(rng.randint(2, 4)):
            words[rng.randrange(0, 80, 5)] = f"edit{rng.randrange(2)}"
        rows.append((doc_id, " ".join(words)))
    expected = brute_force_near_dedup(rows)
    assert 5 < len({row[2] for row in expected}) < 100
    assert row_multiset(mark_near_duplicates(documents(strained, rows))) == expected


def test_large_groups_and_shared_passage_need_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verify = near_dedup._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.select("doc_id", "pivot").distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    duplicates = [(n, generate_prose(-1)) for n in range(1000)]
    variants = [(n, f"{generate_prose(-2)} {n}") for n in range(1000, 2000)]
    shared_passage_rows = [
        (n, f"{generate_prose(-3)} {generate_prose(n, 20)}") for n in range(2000, 3000)
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, duplicates + variants + shared_passage_rows)
    ).select("doc_id")
    assert sorted(collect_tuples(deduped_df)) == [
        (n,) for n in (0, 1000, *range(2000, 3000))
    ]
    assert sum(pair_counts) < 20_000


def test_pairs_just_below_threshold_are_pruned_without_text_comparison(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = near_dedup._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.select("doc_id", "pivot").distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    rng = random.Random(0)
    rows = []
    for doc_id in range(150):
        words = make_numbered_text(0, 150).split()
        for position in rng.sample(range(5, 145, 5), 5):
            words[position] = "edit"
        rows.append((doc_id, " ".join(words)))
    assert row_multiset(
        mark_near_duplicates(documents(spark, rows))
    ) == brute_force_near_dedup(rows)
    assert len(pair_counts) > 1 and sum(pair_counts[1:]) < 3 * len(rows)


def test_duplicate_rows_are_compared_once(spark, monkeypatch):
    text_counts = []
    original_verify = near_dedup._verified

    def verify_spy(pairs_df, texts_df, similarity):
        text_counts.append(texts_df.count())
        return original_verify(pairs_df, texts_df, similarity)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    rows = [(1, make_numbered_text(0, 100)), (2, make_numbered_text(0, 101))] * 100
    assert row_multiset(
        mark_near_duplicates(documents(spark, rows))
    ) == brute_force_near_dedup(rows)
    assert text_counts == [2]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_hashed_shingle_counts_match_shingle_set_sizes():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d",
        "a b c d e",
        "a b " * 9,
        generate_prose(0),
    ]
    _, offsets = hash_shingles(pa.array(texts), 5)
    assert np.diff(offsets).tolist() == [
        len(shingle_set(text.encode(), 5)) for text in texts
    ]


def test_early_termination_matches_full_permutation_signatures():
    elements = np.arange(330, dtype=np.uint64)
    offsets = np.array([0, 0, 1, 4, 30, 330])
    hash_values = np.zeros((len(elements), 32), np.uint64)
    states = superminhash._mix64(elements)
    permutations = [list(range(32)) for _ in elements]
    for rank in range(32):
        for row, (slot, value) in enumerate(
            zip(*superminhash._draw_slot_and_value(states, rank, 32))
        ):
            permutations[row][rank], permutations[row][slot] = (
                permutations[row][slot],
                permutations[row][rank],
            )
            hash_values[row, permutations[row][rank]] = value
    expected = np.minimum.reduceat(hash_values, offsets[1:-1])
    assert (compute_signatures(elements, offsets, 32)[1:] == expected).all()


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    sets = np.arange(2000, dtype=np.uint64)[:, None] * 100 + np.r_[0:30, 10:40].astype(
        np.uint64
    )
    signatures = compute_signatures(sets.ravel(), np.arange(4001) * 30, 128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("links_per_task", [1000, 30])
def test_union_find_merges_components_within_and_across_tasks(spark, links_per_task):
    edges = [(n, n + 3) for n in random.Random(0).sample(range(90), 90)]
    edges_df = make_df(spark, "source long, target long", edges).repartition(3)
    assert dict(collect_tuples(label_components(edges_df, links_per_task))) == {
        n: n % 3 for n in range(93)
    }
