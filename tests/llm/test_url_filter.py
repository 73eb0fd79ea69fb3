"""Tests that the longest matching URL rule applies, regardless of Bloom filter false positives."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from starwright.llm.queries import URL_RULES
from starwright.llm.url_filter import (
    BlockedBloomFilter,
    drop_blocked_urls,
    evaluate_url_rules,
)
from tests.building import make_df
from tests.comparing import row_multiset
from tests.llm.corpora import with_conflicting_columns

LONG_PATH = "/es/" + "x/" * 50_000

# Synthetic URLs with their expected host, path, matching rule and verdict.
CASES = [
    (
        "http://A.Example.COM/en/1?x#y",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "x://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://example.com?u=http://a.net/fr/", "example.com", "", None, "allow"),
    ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
    ("http://net" + LONG_PATH, "net", LONG_PATH, "net/es/", "block"),
    ("http://tie.org/abc", "tie.org", "/abc", "tie.org/a", "block"),
    ("http://whole.org", "whole.org", "", "whole.org", "block"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
EXTRA_RULES = [
    ("TIE.org", "/a", "allow"),
    ("tie.org", "/a", "block"),
    ("whole.org", None, "block"),
    (None, "/", "block"),
    ("", "", "block"),
    ("notexample.com", "/", None),
    *((f"host{n}.com", "/en/", "block") for n in range(500)),
]


@pytest.fixture
def rules(spark):
    return make_df(
        spark, "host string, path string, verdict string", [*URL_RULES, *EXTRA_RULES]
    )


@pytest.fixture
def pages(spark):
    rows = [(page_id, case[0]) for case in CASES for page_id in (1, 1, None)]
    return with_conflicting_columns(make_df(spark, "page_id long, url string", rows))


@pytest.mark.parametrize(
    "bits_per_rule", [16, 0], ids=["roomy filter", "saturated filter"]
)
def test_applies_longest_matching_rule_to_each_row(pages, rules, bits_per_rule):
    expected = Counter(
        (page_id, *case[1:]) for case in CASES for page_id in (1, 1, None)
    )
    assert (
        row_multiset(evaluate_url_rules(pages, rules, bits_per_rule=bits_per_rule))
        == expected
    )


def test_drops_blocked_rows_and_preserves_schema(pages, rules):
    allowed_df = drop_blocked_urls(pages, rules)
    assert allowed_df.dtypes == pages.dtypes
    assert row_multiset(allowed_df.select("url")) == {
        case[:1]: 3 for case in CASES if case[-1] == "allow"
    }


def test_handles_empty_pages_or_rules(pages, rules):
    assert evaluate_url_rules(pages.limit(0), rules).isEmpty()
    verdicts_df = evaluate_url_rules(pages, rules.limit(0), default="block").select(
        "rule", "verdict"
    )
    assert row_multiset(verdicts_df) == {(None, "block"): 3 * len(CASES)}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key = xxhash64("id")
    bloom = BlockedBloomFilter.of(spark.range(20_000), key, bits_per_key=16)
    assert bloom.possible_hits(spark.range(20_000), key).count() == 20_000
    assert 0 < bloom.possible_hits(spark.range(20_000, 220_000), key).count() < 600
