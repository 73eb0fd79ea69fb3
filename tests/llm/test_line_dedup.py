"""Tests that lines are removed by distinct site count, including exactly at the threshold."""

from __future__ import annotations

from collections import Counter

from starwright.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.comparing import row_multiset, collect_tuples
from tests.llm.corpora import documents, edge_case_rows


def test_removes_only_lines_meeting_min_sites(spark):
    # Synthetic pages.
    rows = [
        (100, "menu\nfirst\n\nours\nmenu", "a"),
        (101, " menu\r\n\nours\ntwo sites", "a"),
        (101, "ours\nmenu", "a"),
        (102, "two sites\n\nmenu", "b"),
        (None, "menu", None),
    ]
    edge_cases = [(doc_id, text, "c") for doc_id, text in edge_case_rows()]
    cleaned_df = remove_boilerplate(
        documents(spark, rows + edge_cases, ", source string"), min_sites=3
    )
    unchanged_rows = [
        (i, (text or "").count("\n") + 1, 0, text or "") for i, text in edge_case_rows()
    ]
    assert row_multiset(cleaned_df) == Counter(
        [
            (100, 5, 2, "first\n\nours"),
            (101, 4, 1, "\nours\ntwo sites"),
            (101, 2, 1, "ours"),
            (102, 3, 1, "two sites\n"),
            (None, 1, 1, ""),
            *unchanged_rows,
        ]
    )


def test_threshold_is_exact_despite_sketch_error(spark):
    lines_df = spark.range(1000, 9001, 40).selectExpr(
        "id AS line_hash", "explode(sequence(id * 10000 + 1, id * 10001)) AS site"
    )
    assert sorted(collect_tuples(find_boilerplate_lines(lines_df, 5000))) == [
        (n,) for n in range(5000, 9001, 40)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [], ", source string")).isEmpty()
