"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

from __future__ import annotations

import base64
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm.bpe import decode_tokens, encode_documents
from starwright.llm.queries import BPE_RANKS, BPE_TOKENIZER, token_round_trip
from starwright.llm.vocabulary import Vocabulary, pre_tokenize, resolve_tokenizer_path
from tests.building import make_df
from tests.comparing import row_multiset, collect_tuples
from tests.llm.corpora import documents, edge_case_rows, provided

PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def encode():
    lines = map(
        bytes.split, resolve_tokenizer_path(BPE_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text(" \n\u00a0\u3000'stdmrevlé7½!|😀") | st.text(), max_size=5))
def test_pre_tokenize_matches_reference_regex(texts):
    actual = pre_tokenize(pa.array(texts, pa.string())).cast(pa.list_(pa.string()))
    assert actual.to_pylist() == [
        regex.findall(PRE_TOKENIZER_PATTERN, text) for text in texts
    ]


@pytest.mark.parametrize("layout", [{}, {"block_bytes": 1500}, {"shards": 1}], ids=str)
def test_edge_cases_match_tiktoken_and_round_trip(spark, vocabulary, encode, layout):
    encoded_df = encode_documents(
        documents(spark, edge_case_rows()), vocabulary, **layout
    )
    actual = [
        (i, tuple(ids), text)
        for i, ids, text in collect_tuples(decode_tokens(encoded_df, vocabulary))
    ]
    expected = [
        (i, tuple(encode(text or "")), (text or "").encode())
        for i, text in edge_case_rows()
    ]
    assert Counter(actual) == Counter(expected)


def test_shard_count_is_capped_with_many_shuffle_partitions(spark, vocabulary, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000000")
    encode_documents(documents(session, [(1, "one")]), vocabulary).explain()
    assert regex.search(
        r"shufflepartitionidpassthrough\(.*, 4096\)", capsys.readouterr().out
    )


def test_report_digests_match_tiktoken(spark, tables, encode):
    def build_expected_row(doc: dict) -> tuple:
        ids = encode(doc["text"])
        texts = " ".join(map(str, ids)), doc["text"]
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    data_dir = tables("sf0.01")
    assert row_multiset(token_round_trip(spark, data_dir)) == Counter(
        map(build_expected_row, provided(data_dir))
    )


def test_decode_skips_null_ids_and_raises_on_unknown_ids(spark, vocabulary):
    df = make_df(
        spark, "token_ids array<int>, decoded int", [(None, 0), ([64, None, 65], 0)]
    )
    assert collect_tuples(decode_tokens(df, vocabulary).select("decoded")) == [
        (b"",),
        (b"ab",),
    ]
    with pytest.raises(Exception, match="out of bounds"):
        decode_tokens(
            make_df(spark, "token_ids array<int>", [([60_000],)]), vocabulary
        ).collect()


def test_both_file_formats_load_same_vocabulary(vocabulary):
    assert (
        Vocabulary.load(resolve_tokenizer_path(BPE_TOKENIZER)).token_bytes
        == vocabulary.token_bytes
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert decode_tokens(
        encode_documents(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()
