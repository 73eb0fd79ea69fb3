"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starwright.llm.corpus import coalesce_empty_string

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"

# Common English, French, German and Spanish stop words, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for with as was on be by this are from at have not
    de la le les et un une des du en que est pour dans qui sur avec par au pas ne il
    der die das und den von zu mit ist im für nicht ein eine sich auf als dem auch
    el y los las se del por con no una su para es al lo como
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the metric `measure`, or on its ratio to the metric `per`.

    Ratios are compared by cross-multiplication, so 0/0 satisfies any bounds.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, metrics: Column) -> Column:
        """Check whether a text's metrics struct violates this rule."""
        value = metrics[self.measure]
        denominator = metrics[self.per] if self.per else lit(1)
        too_low = (
            lit(False) if self.at_least is None else value < denominator * self.at_least
        )
        too_high = (
            lit(False) if self.at_most is None else value > denominator * self.at_most
        )
        return too_low | too_high


# Rule types follow Rae et al., "Scaling Language Models" (2021), appendix A.
RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repetitive", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("letterless_words", "n_letterless_words", per="n_words", at_most=0.3),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.03),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.6),
    QualityRule("repeated_line_chars", "dup_line_chars", per="line_chars", at_most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics for its full text, `failed_rules` and `kept`.

    Words are delimited by ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines
    that duplicate an earlier line, and `n_repeat_words` counts words covered by a word trigram that
    occurs more than once in the text.

    Null text has no words, and bounds are inclusive. Rows with null or duplicate IDs are evaluated
    normally. Empty input returns no rows. Runs in O(n log n) time for a text of n words.
    """
    evaluation = inline(
        array(_evaluate_rules(coalesce_empty_string("text"), rules, stop_words))
    )
    return docs.select("doc_id", evaluation).select(
        "doc_id",
        "measures.*",
        "failed_rules",
        (size("failed_rules") == 0).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass all quality rules, as defined by `evaluate_quality`."""
    return docs.where(
        size(
            _evaluate_rules(coalesce_empty_string("text"), rules, stop_words)[
                "failed_rules"
            ]
        )
        == 0
    )


def _evaluate_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def apply_rules(metrics: Column) -> Column:
        rule_names = array(
            *(when(rule.is_broken(metrics), rule.name) for rule in rules)
        )
        failed_rules = array_compact(rule_names.cast("array<string>"))
        return struct(metrics.alias("measures"), failed_rules.alias("failed_rules"))

    text_parts = struct(
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    return _let(
        _let(
            text_parts,
            lambda parts: _compute_text_metrics(
                text, parts.words, parts.lines, stop_words
            ),
        ),
        apply_rules,
    )


def _compute_text_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_chars(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    metrics = {
        "n_words": size(words),
        "word_chars": count_chars(words),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_stop_words": count_if(
            words, lambda word: word.isin(_case_variants(stop_words))
        ),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
        "n_lines": size(lines),
        "line_chars": count_chars(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
        "n_bullet_lines": count_if(lines, lambda line: line.rlike(r"^\s*[-*•]\s")),
        "n_ellipsis_lines": count_if(lines, _ends_in_ellipsis),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _case_variants(words: Collection[str]) -> list[str]:
    return sorted(
        {
            variant
            for word in words
            for variant in (word, word.capitalize(), word.upper())
        }
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting by hash finds the few candidates; sorting those by text rules out hash collisions.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def encode_key(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - 3)
    candidates = _filter_duplicates_by_key(
        transform(starts, encode_key), lambda key: shiftright(key, 32)
    )
    duplicates = _filter_duplicates_by_key(
        transform(candidates, decode_key), lambda trigram: trigram.words
    )
    covered_positions = transform(
        duplicates, lambda trigram: sequence(trigram.start, trigram.start + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return items whose key occurs more than once. `key` must be the items' leading sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return _let(sort_array(items), keep_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark would otherwise recompute it inside each lambda."""
    return transform(array(value), body)[0]
