"""Tests that each pipeline stage drops the expected documents and that the rest are packed."""

from __future__ import annotations

import pytest

import corpus_pipeline
from starwright.session import materialize
from tests.comparing import collect_tuples
from tests.llm.corpora import documents, generate_prose

ROWS = [
    (1, None, "en"),
    (2, "", "en"),
    (3, "12 34 " * 50, None),
    (4, generate_prose(4, 20), "en"),
    (5, generate_prose(5).replace(" ", " | "), "en"),
    (6, generate_prose(6), "en"),
    (7, generate_prose(6), None),
    (7, generate_prose(6), None),
    (8, generate_prose(8), "en"),
    (9, generate_prose(8) + " and more", "en"),
    (10, generate_prose(10, 60_000), None),
    (None, generate_prose(11), "en"),
]

# Document IDs remaining after each filter; 0 represents the null ID.
EXPECTED_IDS_BY_STAGE = {
    "language_id": [0, 4, 5, 6, 7, 7, 8, 9, 10],
    "quality_rules": [0, 6, 7, 7, 8, 9, 10],
    "exact_dedup": [0, 7, 8, 9, 10],
    "near_dedup": [0, 7, 8, 10],
}


def ids(df) -> list[int]:
    return sorted(doc_id or 0 for (doc_id,) in collect_tuples(df.select("doc_id")))


def test_each_filter_drops_expected_rows_and_preserves_schema(spark):
    input_df = docs_df = documents(spark, ROWS, ", lang string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        assert (ids(docs_df), docs_df.dtypes) == (
            EXPECTED_IDS_BY_STAGE[name],
            input_df.dtypes,
        )


@pytest.mark.parametrize(
    ("rows", "packed"), [(ROWS, EXPECTED_IDS_BY_STAGE["near_dedup"]), ([], [])]
)
def test_run_packs_documents_that_pass_all_filters(spark, tmp_path, rows, packed):
    documents(spark, rows, ", lang string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert ids(corpus_pipeline.run(spark, str(tmp_path)).where("start = 0")) == packed


def test_cli_writes_full_length_sequences_except_last(spark, tmp_path):
    documents(spark, ROWS, ", lang string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    target = str(tmp_path / "sequences")
    corpus_pipeline.main(["--source", str(tmp_path), "--target", target])
    sequences = spark.read.parquet(target).orderBy("sequence_id").collect()
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {1024}
    packed_ids = {doc_id or 0 for sequence in sequences for doc_id in sequence.doc_ids}
    assert sorted(packed_ids) == EXPECTED_IDS_BY_STAGE["near_dedup"]
