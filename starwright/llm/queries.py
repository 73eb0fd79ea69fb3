"""Predefined report queries, each applying one operator to a full table in a source directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from starwright.llm.bpe import decode_tokens, encode_documents
from starwright.llm.chat import format_conversations, read_conversations
from starwright.llm.chat_digests import digest_conversations
from starwright.llm.corpus import read_table
from starwright.llm.exact_dedup import mark_exact_duplicates
from starwright.llm.language_id import identify_languages, train_language_model
from starwright.llm.lattice import PieceTrie
from starwright.llm.license_templates import TEMPLATES
from starwright.llm.licenses import scan_licenses
from starwright.llm.line_dedup import remove_boilerplate
from starwright.llm.near_dedup import mark_near_duplicates
from starwright.llm.packing import pack_documents
from starwright.llm.quality import evaluate_quality
from starwright.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules
from starwright.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from starwright.sources.tables import literal_table

BPE_TOKENIZER = "byte_bpe_50k.json"
BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_PIECES = "piece_bpe_32k.model"

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# License names whose match positions are reported separately from other matches.
BASE_LICENSES = ("MIT License", "Apache License", "General Public License")

# Quality rules whose failures are reported separately.
BASE_RULES = ["too_short", "repetitive"]


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Report the retained document and the size of each document's exact-duplicate group."""
    return mark_exact_duplicates(read_table(spark, source, "documents"))


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents transitively at 75% Jaccard similarity of their five-word shingles."""
    return mark_near_duplicates(read_table(spark, source, "documents"))


def texts_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text without lines that appear in ten or more sources."""
    return remove_boilerplate(read_table(spark, source, "documents"))


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Report the position of each document piece in the 1024-token training sequences."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(BPE_TOKENIZER))
    pieces = pack_documents(read_table(spark, source, "documents"), vocabulary)
    return piece_checksums(pieces).drop("ids")


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Return packed pieces with a CRC32 checksum of their token IDs."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Train a language classifier on a 75% split and predict the language of every document."""
    docs = read_table(spark, source, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(
        docs.where(~is_held_out), PieceTrie.load(resolve_tokenizer_path(WORD_PIECES))
    )
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    return evaluate_url_rules(read_table(spark, source, "pages"), rules)


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded bytes."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(BPE_RANKS))
    encoded = encode_documents(read_table(spark, source, "documents"), vocabulary)
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_mentions(spark: SparkSession, source: str) -> DataFrame:
    """List the licenses each document names or quotes, with match positions for `BASE_LICENSES`."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_indices = [
        i for i, template in enumerate(TEMPLATES) if template.text in BASE_LICENSES
    ]
    base_matches = F.filter("matches", lambda match: match.template.isin(base_indices))
    return scan_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality metrics, pass/fail status and failed rules."""
    return evaluate_quality(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(BASE_RULES)).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations as prefix trees, read them back and return digests of the results."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(BPE_RANKS))
    trees = format_conversations(turns, vocabulary)
    return digest_conversations(read_conversations(trees, vocabulary))
