"""Tests for matching license names at any position and fuzzy matching of license notices."""

from __future__ import annotations

import re
from collections import Counter

from starwright.llm.license_templates import NAMES, NOTICES
from starwright.llm.licenses import WORD, scan_licenses
from starwright.llm.queries import license_mentions
from tests.llm.corpora import documents, edge_case_rows, generate_prose, provided


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD, (text or "").encode().lower().decode())


def find_phrase_matches(text: str | None, names=NAMES) -> tuple[tuple[int, str], ...]:
    words = tokenize(text)
    phrases = [(tokenize(name.text), name.label) for name in names]
    return tuple(
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start] == phrase[0] and words[start : start + len(phrase)] == phrase
    )


def test_finds_all_license_name_occurrences_in_edge_cases(spark):
    # Synthetic license mentions and near misses.
    mentions = [
        (
            60,
            "MIT_license; mit\nLICENSE (Apache-License) mit licenses transmit license mit",
        ),
        (60, "GNU Lesser General Public License"),
        (61, "general public mit general license public MİT license mit licenseé"),
        (None, generate_prose(0, 50_000) + " apache license" * 2000),
    ]
    rows = edge_case_rows() + mentions + mentions[:1]
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple((match.start, match.label) for match in row.matches),
        )
        for row in scan_licenses(documents(spark, rows)).collect()
    ]
    assert Counter(actual) == Counter(
        (i, len(tokenize(text)), find_phrase_matches(text)) for i, text in rows
    )


def test_edited_notice_matches_as_one_span_and_fragments_do_not_match(spark):
    notice = tokenize(NOTICES[0].text)
    # Deliberately corrupted copies.
    edited = [
        *notice[:10],
        "two",
        "more",
        *notice[10:20],
        "other",
        *notice[21:35],
        *notice[36:],
    ]
    scrambled = [
        word
        for start in range(0, 48, 12)
        for word in notice[start + 6 :][:6] + notice[start:][:6]
    ]
    texts = [
        [generate_prose(0), *edited, generate_prose(1)],
        notice * 2,
        notice[:25],
        scrambled,
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    actual = {
        row.doc_id: [
            (m.label, m.start, m.end, round(m.similarity, 6)) for m in row.matches
        ]
        for row in scan_licenses(docs_df).collect()
    }
    notice_length = len(notice)
    assert actual == {
        0: [("mit", 100, 100 + len(edited), round(1 - 4 / notice_length, 6))],
        1: [("mit", 0, notice_length, 1), ("mit", notice_length, 2 * notice_length, 1)],
        2: [],
        3: [],
    }


def test_report_includes_positions_of_base_license_names(spark, tables):
    rows_by_id = {
        row.doc_id: row for row in license_mentions(spark, tables("sf0.01")).collect()
    }
    assert any(row.n_base for row in rows_by_id.values())
    for doc in provided(tables("sf0.01")):
        base_matches, all_matches = find_phrase_matches(
            doc["text"], NAMES[:3]
        ), find_phrase_matches(doc["text"])
        starts = [start for start, _ in base_matches] or [None]
        labels = (
            ",".join(sorted({label for _, label in matches}))
            for matches in (base_matches, all_matches)
        )
        expected = (
            len(tokenize(doc["text"])),
            len(base_matches),
            starts[0],
            starts[-1],
            *labels,
        )
        assert rows_by_id[doc["doc_id"]][1:] == (*expected, bool(all_matches))


def test_handles_empty_documents_or_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert scan_licenses(documents(spark, [(1, "mit license")]), []).collect() == [
        (1, 2, [])
    ]
