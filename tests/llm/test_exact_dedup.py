"""Tests that exact deduplication matches grouping by text, regardless of index layout."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import inline, lit, shiftleft

from starwright.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    build_hash_directory,
    mark_exact_duplicates,
)
from tests.comparing import row_multiset, collect_tuples
from tests.llm.corpora import documents, edge_case_rows, generate_prose

SKEWED_ROWS = [
    (n, "copied" if n % 3 == 0 else generate_prose(n // 2, 5)) for n in range(100, 700)
]


def brute_force_exact_dedup(rows) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        canonical_id = max((i for i in ids if i is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        expected.update(
            (i, canonical_id, len(ids), i == canonical_id, digest) for i in ids
        )
    return expected


@pytest.mark.parametrize("layout", [{}, {"bucket_bytes": 2000}, {"key_bits": 2}])
def test_matches_brute_force_with_edge_cases_skew_and_hash_collisions(spark, layout):
    rows = [
        *edge_case_rows(),
        *SKEWED_ROWS,
        (None, "copied"),
        (800, "Copied"),
        (801, "copied "),
    ]
    assert row_multiset(
        mark_exact_duplicates(documents(spark, rows), **layout)
    ) == brute_force_exact_dedup(rows)


def test_keeps_one_full_row_per_distinct_text(spark):
    rows = [*edge_case_rows(), *SKEWED_ROWS, (900, None)]
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df, bucket_bytes=2000)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_by_text = {
        text or "": (i, text) for i, text in sorted(rows, key=lambda row: row[0] or -1)
    }
    assert row_multiset(deduped_df.select("doc_id", "text")) == Counter(
        expected_by_text.values()
    )


def test_directory_doubles_only_for_skewed_key_range(spark):
    skewed_df = spark.range(256).select(
        shiftleft("id", 50).alias("key"), lit("").alias("text")
    )
    directory = build_hash_directory(skewed_df, bucket_bytes=64 * 16)
    assert directory.depth == 10 and directory.slots.count() == 2**10
    assert {
        depth for (depth,) in collect_tuples(directory.slots.select("local_depth"))
    } == {4, 5, 6, 10}
    assert set(row_multiset(directory.locate(skewed_df).select("bucket")).values()) == {
        16
    }


def test_large_duplicate_group_is_split_across_pages(spark):
    entries_df = build_index(documents(spark, SKEWED_ROWS), bucket_bytes=2000).select(
        inline("chain")
    )
    sizes = [
        size
        for (size,) in collect_tuples(
            entries_df.where("text = 'copied'").select("group_size")
        )
    ]
    assert sum(sizes) == 200 and max(sizes) < 50


@pytest.mark.parametrize("doc_id", [7, None])
def test_many_identical_rows_are_split_across_pages(spark, doc_id):
    columns = {"doc_id": lit(doc_id).cast("long"), "text": lit("copied")}
    docs_df = spark.range(200, numPartitions=20).withColumns(columns)
    entries_df = build_index(docs_df, bucket_bytes=2000).select(inline("chain"))
    assert (
        max(size for (size,) in collect_tuples(entries_df.select("group_size"))) < 100
    )
    assert row_multiset(
        mark_exact_duplicates(docs_df, 2000)
    ) == brute_force_exact_dedup([(doc_id, "copied")] * 200)


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
