"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source directory.
Cheap filters run first to reduce shuffle volume in later stages.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starwright.llm.corpus import read_table
from starwright.llm.exact_dedup import drop_exact_duplicates
from starwright.llm.language_id import filter_by_language, train_language_model
from starwright.llm.lattice import PieceTrie
from starwright.llm.near_dedup import drop_near_duplicates
from starwright.llm.packing import assemble_sequences, pack_documents
from starwright.llm.quality import filter_by_quality
from starwright.llm.queries import BPE_TOKENIZER, WORD_PIECES, piece_checksums
from starwright.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from starwright.session import build_session, materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents and drop texts that clearly match none."""
    model = train_language_model(
        docs, PieceTrie.load(resolve_tokenizer_path(WORD_PIECES))
    )
    return filter_by_language(docs, model)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or not prose."""
    return filter_by_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the highest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks packed into 1024-token sequences, each chunk with its ids."""
    chunks = pack_documents(
        docs, Vocabulary.load(resolve_tokenizer_path(BPE_TOKENIZER))
    )
    return piece_checksums(chunks)


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each in the shared scratch directory.

    The first stage drops null and empty texts, and the third drops duplicate rows. Long texts are
    not truncated, extra columns pass through until packing, and empty input gives empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a folder's documents into training sequences of 1024 tokens, stored as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--source", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--target", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args(arguments)
    assemble_sequences(run(build_session(), args.source)).write.parquet(args.target)


if __name__ == "__main__":
    main()
