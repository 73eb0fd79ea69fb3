"""Tests that quality metrics match brute-force counts and each rule rejects the text it targets."""

from __future__ import annotations

import re
from collections import Counter

from starwright.llm.quality import (
    RULES,
    QualityRule,
    evaluate_quality,
    filter_by_quality,
)
from starwright.llm.queries import quality_verdicts
from tests.comparing import row_multiset, collect_tuples
from tests.llm.corpora import documents, edge_case_rows, generate_prose, provided

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORDS = generate_prose(0).split()

# Synthetic low-quality texts derived from clean prose, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repetitive": " ".join(WORDS + WORDS[:60]),
    "word_length": " ".join(word if len(word) < 4 else word * 3 for word in WORDS),
    "symbols": " ".join(word if len(word) < 4 else f"#{word}" for word in WORDS),
    "letterless_words": " ".join(f"{word} {1000 + n}" for n, word in enumerate(WORDS)),
    "capitals": generate_prose(0).upper(),
    "stop_words": " ".join(word for word in WORDS if len(word) > 3),
    "repeated_lines": generate_prose(0) + "\nok" * 20,
    "repeated_line_chars": generate_prose(0, 60) + ("\n" + "x" * 50) * 6,
    "bullet_lines": "- " + generate_prose(0).replace("\n", "\n- "),
    "ellipsis_lines": generate_prose(0).replace("\n", "... \n"),
}


def brute_force_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_edge_case_metrics_match_brute_force(spark):
    repetitive_texts = ["a a a", "a a a a", "x\n\nx\n \n \nx ", "b c " * 99_999]
    rows = [*edge_case_rows(), *enumerate(repetitive_texts, 60)]
    metrics_df = evaluate_quality(documents(spark, rows)).select(BASE_COLUMNS)
    assert row_multiset(metrics_df) == Counter(
        brute_force_quality_metrics(*row) for row in rows
    )


def test_each_rule_rejects_violations_and_boundary_value_passes(spark):
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]
    docs_df = documents(
        spark, enumerate([" ".join(WORDS[:50]), *LOW_QUALITY_TEXTS.values()])
    )
    failed_rules = dict(
        collect_tuples(evaluate_quality(docs_df).select("doc_id", "failed_rules"))
    )
    assert failed_rules == dict(
        enumerate([[], *([name] for name in LOW_QUALITY_TEXTS)])
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and collect_tuples(
        filtered_df.select("doc_id")
    ) == [(0,)]


def test_custom_rules_replace_defaults(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "a"), (3, None)])
    assert (
        filter_by_quality(docs_df, [QualityRule("long", "n_words", at_most=1)]).count()
        == 2
    )
    assert filter_by_quality(docs_df, []).count() == 3


def test_report_matches_brute_force_metrics_and_labels(spark, tables):
    data_dir = tables("sf0.01")
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, data_dir).collect()
    }
    for doc in provided(data_dir):
        row = rows_by_id[doc["doc_id"]]
        assert row[: len(BASE_COLUMNS)] == brute_force_quality_metrics(
            doc["doc_id"], doc["text"]
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    for label in provided(data_dir, "labels"):
        row = rows_by_id[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
