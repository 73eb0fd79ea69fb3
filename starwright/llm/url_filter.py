"""URL filtering against a rule list of any size, with a blocked Bloom filter as a prefilter.

Each rule is a canonical URL: a lowercase host and a path prefix. Each page's URL is expanded into
the candidate rule keys that could match it. The Bloom filter discards nearly all candidates before
the shuffle, and an exact hash join with the rule list removes the false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from starwright.functions.search import literal_array
from starwright.llm.corpus import ascii_lower, coalesce_empty_string
from starwright.session import materialize

ALLOW, BLOCK = "allow", "block"

# The filter is broadcast, so it is capped at 2**20 blocks of 64 bytes. That allows 16 bits per rule
# for 33 million rules; beyond that, the only cost is more false positives reaching the join.
MAX_BLOCKS = 1 << 20

_BLOCK_WORDS = 8
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RULE_KEY_COLUMNS = ["rule_host", "rule_path"]


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bits_per_rule: float = 16
) -> DataFrame:
    """Match each `url` against the rules; return `page_id`, `host`, `path`, `rule` and `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path ends before `?` or `#`.
    `rules` has the columns `host`, `path` and `verdict`. A rule matches its host and all subdomains
    if its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken
    by longest host, then `block`. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. Rules without a host or verdict
    are ignored, and a null rule path is treated as empty. Rows with null or duplicate ids are
    evaluated normally, and empty input produces empty output.
    """
    parsed_urls = pages.select("page_id", _parse_url().alias("address"))
    matches = _find_best_rules(parsed_urls, rules, bits_per_rule)
    # A single rule may match most pages, so the matches must never be broadcast.
    return parsed_urls.join(matches.hint("merge"), "address", "left").select(
        "page_id",
        "address.*",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def drop_blocked_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop rows blocked by their best matching rule, as defined by `evaluate_url_rules`."""
    matches = _find_best_rules(
        pages.select(_parse_url().alias("address")), rules, bits_per_rule=16
    )
    blocked = matches.where(col("verdict") == BLOCK)
    return pages.join(blocked, _parse_url() == blocked["address"], "left_anti")


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Bloom filter with blocks of eight 64-bit words. A key sets one bit per word in one block."""

    blocks: DataFrame
    block_count: int

    @staticmethod
    def of(df: DataFrame, key: Column, bits_per_key: float) -> BlockedBloomFilter:
        """Build a filter from the keys in `df`, which must be 64-bit hashes."""
        block_count = min(
            int(df.count() * bits_per_key) // (64 * _BLOCK_WORDS) + 1, MAX_BLOCKS
        )
        words = array(*(bit_or(mask) for mask in _bloom_bit_masks(key)))
        blocks = df.groupBy(pmod(key, lit(block_count)).alias("block")).agg(
            words.alias("words")
        )
        return BlockedBloomFilter(blocks, block_count)

    def possible_hits(self, df: DataFrame, key: Column) -> DataFrame:
        """Return rows whose key is in the filter, plus some false positives, without a shuffle."""
        words = self.blocks["words"]
        bit_checks = [
            words[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bloom_bit_masks(key))
        ]
        in_block = pmod(key, lit(self.block_count)) == self.blocks["block"]
        return df.join(
            broadcast(self.blocks), reduce(and_, bit_checks, in_block), "left_semi"
        )


def _bloom_bit_masks(key: Column) -> list[Column]:
    """Return a single-bit mask per word of the key's block, each from six bits of a second hash."""
    shifts = (
        shiftright(xxhash64(key), 6 * word_index) for word_index in range(_BLOCK_WORDS)
    )
    one = lit(1).cast("long")
    return [
        call_function("shiftleft", one, shift.bitwiseAND(63).cast("int"))
        for shift in shifts
    ]


def _parse_url() -> Column:
    url = coalesce_empty_string("url")
    host = ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))
    return struct(
        host.alias("host"), regexp_extract(url, _HOST_AND_PATH, 2).alias("path")
    )


def _find_best_rules(
    parsed_urls: DataFrame, rules: DataFrame, bits_per_rule: float
) -> DataFrame:
    """Return the best `rule` and its `verdict` for each distinct `address` that has a match."""
    normalized_rules = (
        rules.where((col("host") != "") & col("verdict").isNotNull())
        .groupBy(
            ascii_lower(col("host")).alias("rule_host"),
            coalesce_empty_string("path").alias("rule_path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    normalized_rules = materialize(normalized_rules, "url-rules")
    key = xxhash64(*_RULE_KEY_COLUMNS)
    bloom = BlockedBloomFilter.of(normalized_rules, key, bits_per_rule)
    candidates = bloom.possible_hits(
        _expand_candidate_keys(parsed_urls, normalized_rules), key
    )

    rule = concat(*_RULE_KEY_COLUMNS).alias("rule")
    best_rule = F.max(
        struct(F.length(rule), F.length("rule_host"), rule, "verdict")
    ).alias("best")
    matches = (
        candidates.join(normalized_rules.hint("shuffle_hash"), _RULE_KEY_COLUMNS)
        .groupBy("address")
        .agg(best_rule)
    )
    return materialize(
        matches.select("address", "best.rule", "best.verdict"), "url-matches"
    )


def _expand_candidate_keys(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into host suffixes and path prefixes of the lengths found in the rules."""

    def count_labels(host: Column) -> Column:
        return size(split(host, r"\."))

    label_counts, path_lengths = rules.agg(
        collect_set(count_labels(col("rule_host"))), collect_set(F.length("rule_path"))
    ).first()
    host = col("address.host")
    path = col("address.path")
    suffixes = transform(
        F.filter(
            literal_array(label_counts, "int"),
            lambda count: count <= count_labels(host),
        ),
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    prefixes = transform(
        F.filter(
            literal_array(path_lengths, "int"), lambda length: length <= F.length(path)
        ),
        lambda length: left(path, length),
    )
    hosts = parsed_urls.select("address", explode(suffixes).alias("rule_host"))
    return hosts.withColumn("rule_path", explode(prefixes))
